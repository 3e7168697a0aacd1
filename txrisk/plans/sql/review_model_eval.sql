-- Outages, readability, agreement with fraud labels and median latency of each review model.
WITH labels AS (
    SELECT transaction_id, arg_max_null(label, rid) AS label
    FROM (SELECT *, row_number() OVER () AS rid FROM txn_raw) GROUP BY 1
), readable AS (
    SELECT DISTINCT r.reply, p.parse_failed, p.decision
    FROM (SELECT *, row_number() OVER () AS n FROM review_replies) r
    JOIN (SELECT *, row_number() OVER () AS n FROM parse_verdicts) p USING (n)
), j AS (
    SELECT r.model, r.latency_ms, l.label, p.decision <> 'approve' AS fraud,
           CASE WHEN r.reply IS NULL OR r.reply IN ('', 'LLM unavailable') THEN 'outage'
                WHEN p.parse_failed THEN 'unreadable' ELSE 'verdict' END AS kind
    FROM review_replies r LEFT JOIN readable p ON p.reply = r.reply LEFT JOIN labels l USING (transaction_id)
), n AS (
    SELECT model, count(*) AS replies, count(*) FILTER (WHERE kind = 'outage') AS outages,
           count(*) FILTER (WHERE kind = 'unreadable') AS unreadable,
           count(*) FILTER (WHERE kind = 'verdict' AND (label IS NULL OR label NOT IN (0, 1))) AS unlabelled,
           count(*) FILTER (WHERE kind = 'verdict' AND fraud AND label = 1) AS tp,
           count(*) FILTER (WHERE kind = 'verdict' AND fraud AND label = 0) AS fp,
           count(*) FILTER (WHERE kind = 'verdict' AND NOT fraud AND label = 0) AS tn,
           count(*) FILTER (WHERE kind = 'verdict' AND NOT fraud AND label = 1) AS fn,
           median(latency_ms) FILTER (WHERE latency_ms::VARCHAR NOT IN ('nan', '-nan')) AS median_latency_ms
    FROM j GROUP BY model
)
SELECT model, replies, outages, unreadable, unlabelled, tp, fp, tn, fn, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       median_latency_ms
FROM n
