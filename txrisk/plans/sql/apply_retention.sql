-- Keep or archive every raw transaction (90 days) and audit line (7 calendar years)
-- as of the current date; records without a date are kept.
WITH t AS (
    SELECT transaction_id,
        CASE WHEN regexp_full_match(timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN make_timestamp(epoch_us(TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                         THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)))::DATE END AS d
    FROM txn_raw
), a AS (
    SELECT path, TRY_CAST(regexp_extract(path, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 2) || '-'
                          || regexp_extract(path, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 3) || '-'
                          || regexp_extract(path, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 4) AS DATE) AS d
    FROM audit_lines
)
SELECT 'txn_raw' AS source_table, transaction_id AS record_key, d AS record_date,
       CASE WHEN d < current_date - INTERVAL 90 DAY THEN 'archive' ELSE 'keep' END AS bucket FROM t
UNION ALL
SELECT 'audit_lines', path, d, CASE WHEN d < current_date - INTERVAL 7 YEAR THEN 'archive' ELSE 'keep' END FROM a
