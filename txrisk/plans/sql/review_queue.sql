-- Review candidates (stage 4) in event order with their rank; the first 50 are admitted.
-- Needs the view decision_rows (decision_rows.sql).
SELECT transaction_id, make_timestamp(us) AS transaction_timestamp, rule_risk_score AS risk_score,
       row_number() OVER (ORDER BY us, transaction_id) AS rank,
       row_number() OVER (ORDER BY us, transaction_id) <= 50 AS admitted
FROM decision_rows WHERE stages = 4
