-- Transaction gold rows: finite amount and parsed time, z-scored and log amount, UTC hour.
WITH p AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN epoch_us(TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                         THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS us
    FROM txn_raw
), g AS (SELECT * FROM p WHERE amount IS NOT NULL AND NOT (amount::VARCHAR IN ('nan', '-nan')) AND NOT isinf(amount) AND us IS NOT NULL),
stats AS (SELECT avg(amount) AS m, CASE WHEN stddev_samp(amount) IS NULL OR stddev_samp(amount) = 0 THEN 1
                                        ELSE stddev_samp(amount) END AS sd FROM g)
SELECT transaction_id, customer_id, merchant_id, amount, (amount - m) / sd AS normalised_amount,
       ln(1 + abs(amount)) AS log_amount, currency, country, channel, device_id,
       make_timestamp(us)::DATE AS transaction_date, make_timestamp(us) AS transaction_timestamp,
       ((us // 3600000000) % 24)::INT AS hour_of_day,
       [amount, (amount - m) / sd, ln(1 + abs(amount)), ((us // 3600000000) % 24)::DOUBLE] AS features,
       label, scenario_type, dataset_source
FROM g CROSS JOIN stats
