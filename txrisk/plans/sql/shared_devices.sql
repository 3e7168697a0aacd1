-- Devices used by two or more distinct customers in the transaction gold rows.
-- Needs the view transaction_gold (transaction_gold.sql).
SELECT device_id, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen
FROM transaction_gold
WHERE device_id IS NOT NULL AND device_id <> '' AND customer_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT customer_id) >= 2
