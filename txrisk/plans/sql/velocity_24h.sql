-- Per valid row: the customer's rows with time in (t - 24 h, t], by brute-force self-join.
WITH v AS (SELECT * FROM valid_transactions)
SELECT a.transaction_id, a.customer_id, make_timestamp(a.us) AS transaction_timestamp, count(*) AS tx_count_24h
FROM v a JOIN v b ON a.customer_id = b.customer_id AND b.us > a.us - 86400000000 AND b.us <= a.us
GROUP BY a.rid, a.transaction_id, a.customer_id, a.us
