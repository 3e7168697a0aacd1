-- Amount statistics per (scenario_type, label) of the transaction gold rows.
-- Needs the view transaction_gold (transaction_gold.sql).
SELECT scenario_type, label, count(*) AS cnt, round(avg(amount), 2) AS avg_amount,
       round(min(amount), 2) AS min_amount, round(max(amount), 2) AS max_amount
FROM transaction_gold GROUP BY ALL
