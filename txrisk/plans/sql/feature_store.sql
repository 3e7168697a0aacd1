-- Current feature store: per transaction id, the map of its latest load
-- (last entry of a repeated name, then null and NaN values dropped),
-- the load time and the number of loads.
WITH latest AS (
    SELECT transaction_id, arg_max_null(features, loaded_at) AS feats, max(loaded_at) AS updated_at,
           count(*) AS n_loads
    FROM feature_loads GROUP BY 1
), entries AS (
    SELECT transaction_id, unnest(feats).name AS name, unnest(feats).value AS value,
           generate_subscripts(feats, 1) AS pos FROM latest
), last_entry AS (
    SELECT transaction_id, name, arg_max_null(value, pos) AS value FROM entries WHERE name IS NOT NULL GROUP BY 1, 2
), maps AS (
    SELECT transaction_id, map_from_entries(list((name, value))) AS features FROM last_entry
    WHERE value IS NOT NULL AND NOT (value::VARCHAR IN ('nan', '-nan')) GROUP BY 1
)
SELECT l.transaction_id, coalesce(m.features, MAP {}) AS features, l.updated_at, l.n_loads
FROM latest l LEFT JOIN maps m USING (transaction_id)
