-- Overall fraud rate of the card gold rows. Needs the view card_gold (card_gold.sql).
SELECT count(*) AS total_transactions, coalesce(sum(label), 0)::BIGINT AS fraud_count,
       (count(*) - coalesce(sum(label), 0))::BIGINT AS legit_count,
       round(coalesce(sum(label), 0) / count(*), 6) AS fraud_rate
FROM card_gold WHERE dataset_source = 'kaggle'
