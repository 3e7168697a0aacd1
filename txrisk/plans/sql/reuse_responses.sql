-- Per review request: the latest usable reply of its transaction and model given within the hour before it.
WITH asked AS (SELECT row_number() OVER () AS rid, * FROM review_requests),
answered AS (
    SELECT a.rid, max({'replied_at': r.replied_at, 'reply': r.reply}) AS best
    FROM asked a JOIN review_replies r ON r.transaction_id = a.transaction_id AND r.model = a.model
        AND r.reply IS NOT NULL AND r.reply <> '' AND r.reply <> 'LLM unavailable'
        AND r.replied_at <= a.requested_at AND r.replied_at > a.requested_at - INTERVAL 3600 SECOND
    GROUP BY a.rid
)
SELECT a.transaction_id, a.model, a.requested_at, b.rid IS NOT NULL AS hit, b.best.reply AS reply, b.best.replied_at AS replied_at
FROM asked a LEFT JOIN answered b USING (rid)
