-- Transactions and fraud per UTC date of the card gold rows. Needs the view card_gold.
SELECT transaction_date, count(*) AS total_tx, coalesce(sum(label), 0)::BIGINT AS fraud_tx
FROM card_gold GROUP BY transaction_date ORDER BY transaction_date
