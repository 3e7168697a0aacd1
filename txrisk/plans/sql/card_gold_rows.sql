-- The 39 columns of the card gold table. Needs the view card_gold (card_gold.sql).
SELECT transaction_id, transaction_date, transaction_timestamp, Time, Amount, normalised_amount, log_amount,
       hour_of_day, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20,
       V21, V22, V23, V24, V25, V26, V27, V28,
       [V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20,
        V21, V22, V23, V24, V25, V26, V27, V28, normalised_amount, hour_of_day::DOUBLE] AS features,
       label, dataset_source
FROM card_gold
