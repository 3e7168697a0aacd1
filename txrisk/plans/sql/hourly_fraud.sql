-- Fraud by UTC hour of the card gold rows. Needs the view card_gold.
SELECT hour_of_day, count(*) AS total_tx, coalesce(sum(label), 0)::BIGINT AS fraud_tx,
       round(coalesce(sum(label), 0) / count(*), 6) AS fraud_rate
FROM card_gold GROUP BY hour_of_day ORDER BY hour_of_day
