-- The 1000 rows with the smallest (transaction_id, time, amount) per dataset source of the
-- card and transaction gold rows. Needs the views card_gold and transaction_gold.
WITH both_sources AS (
    SELECT dataset_source, transaction_id, transaction_timestamp, Amount AS amount, label FROM card_gold
    UNION ALL
    SELECT dataset_source, transaction_id, transaction_timestamp, amount, label FROM transaction_gold
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_source ORDER BY transaction_id, transaction_timestamp, amount) AS rn
    FROM both_sources
)
SELECT dataset_source, transaction_id, transaction_timestamp, amount, label FROM ranked WHERE rn <= 1000
