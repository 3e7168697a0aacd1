-- Every raw transaction with the ordered list of contract checks it fails
-- (refunds rejected) and whether it is valid.
WITH p AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts
    FROM txn_raw
), e AS (
    SELECT transaction_id, list_filter([
        CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
        CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
        CASE WHEN merchant_id IS NULL THEN 'missing_merchant_id' END,
        CASE WHEN amount IS NULL OR (amount::VARCHAR IN ('nan', '-nan')) THEN 'missing_amount' END,
        CASE WHEN amount < 0 THEN 'negative_amount' END,
        CASE WHEN country IS NULL THEN 'missing_country' END,
        CASE WHEN length(country) > 3 THEN 'long_country' END,
        CASE WHEN length(currency) > 3 THEN 'long_currency' END,
        CASE WHEN label IS NOT NULL AND label NOT IN (0, 1) THEN 'bad_label' END,
        CASE WHEN dataset_source IS NOT NULL AND dataset_source NOT IN ('kaggle', 'synthetic', 'live') THEN 'bad_source' END,
        CASE WHEN scenario_type IS NOT NULL AND scenario_type NOT IN
             ('legitimate', 'card_testing', 'account_takeover', 'merchant_fraud', 'velocity_attack') THEN 'bad_scenario' END,
        CASE WHEN ts IS NULL THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS errors
    FROM p
)
SELECT transaction_id, errors, len(errors) = 0 AS is_valid FROM e
