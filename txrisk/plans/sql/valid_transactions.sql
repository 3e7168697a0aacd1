-- Raw transactions that pass the scoring-request contract with refunds allowed,
-- with parsed UTC time (epoch microseconds), defaults applied and a row number.
-- Used as the first step of the reference queries over transactions.
WITH parsed AS (
    SELECT *, row_number() OVER () AS rid,
        CASE WHEN regexp_full_match(timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN epoch_us(TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                         THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ))
        END AS us
    FROM txn_raw
)
SELECT rid, transaction_id, customer_id, merchant_id, amount,
       coalesce(currency, 'EUR') AS currency, country, coalesce(channel, 'online') AS channel,
       device_id, us, label, scenario_type, coalesce(dataset_source, 'live') AS dataset_source
FROM parsed
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
  AND amount IS NOT NULL AND NOT (amount::VARCHAR IN ('nan', '-nan'))
  AND country IS NOT NULL AND length(country) <= 3
  AND (currency IS NULL OR length(currency) <= 3)
  AND (label IS NULL OR label IN (0, 1))
  AND (dataset_source IS NULL OR dataset_source IN ('kaggle', 'synthetic', 'live'))
  AND (scenario_type IS NULL OR scenario_type IN
       ('legitimate', 'card_testing', 'account_takeover', 'merchant_fraud', 'velocity_attack'))
  AND us IS NOT NULL
