-- Current stored reply per (transaction_id, model): the latest storable one.
SELECT transaction_id, model, arg_max(reply, replied_at) AS reply, max(replied_at) AS replied_at,
       arg_max(latency_ms, replied_at) AS latency_ms
FROM review_replies
WHERE reply IS NOT NULL AND reply <> '' AND reply <> 'LLM unavailable'
GROUP BY transaction_id, model
