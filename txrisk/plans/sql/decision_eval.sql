-- Confusion counts, precision, recall and F1 of replayed decisions per source
-- (block, flag and escalate predict fraud). Needs the view replay_decisions.
WITH c AS (
    SELECT dataset_source,
           count(*) FILTER (WHERE decision IN ('block', 'flag', 'escalate') AND label = 1) AS tp,
           count(*) FILTER (WHERE decision IN ('block', 'flag', 'escalate') AND label = 0) AS fp,
           count(*) FILTER (WHERE decision NOT IN ('block', 'flag', 'escalate') AND label = 0) AS tn,
           count(*) FILTER (WHERE decision NOT IN ('block', 'flag', 'escalate') AND label = 1) AS fn
    FROM replay_decisions WHERE label IN (0, 1) GROUP BY dataset_source
), p AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p
