-- Decisions with the deployed service's wiring: refunds rejected, no hour rule, no
-- stored features, constant context (only amount >= 5000 can fail a policy).
WITH p AS (
    SELECT *, row_number() OVER () AS rid,
        CASE WHEN regexp_full_match(timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN epoch_us(TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                         THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS us
    FROM txn_raw
), v AS (
    SELECT * FROM p
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
      AND amount IS NOT NULL AND NOT (amount::VARCHAR IN ('nan', '-nan')) AND amount >= 0
      AND country IS NOT NULL AND length(country) <= 3 AND (currency IS NULL OR length(currency) <= 3)
      AND (label IS NULL OR label IN (0, 1))
      AND (dataset_source IS NULL OR dataset_source IN ('kaggle', 'synthetic', 'live'))
      AND (scenario_type IS NULL OR scenario_type IN
           ('legitimate', 'card_testing', 'account_takeover', 'merchant_fraud', 'velocity_attack'))
      AND us IS NOT NULL
), stats AS (SELECT avg(amount) AS m, CASE WHEN stddev_samp(amount) IS NULL OR stddev_samp(amount) = 0
                                           THEN 1 ELSE stddev_samp(amount) END AS sd FROM v),
s AS (
    SELECT v.rid, v.transaction_id, v.amount >= 5000 AS failed,
      least(greatest(0.0::DOUBLE
        + CASE WHEN amount > 5000 THEN 0.35::DOUBLE WHEN amount > 2000 THEN 0.20::DOUBLE
               WHEN amount > 0 AND amount < 1 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN coalesce(channel, 'online') = 'atm' THEN 0.05::DOUBLE
               WHEN coalesce(channel, 'online') = 'online' THEN 0.02::DOUBLE ELSE 0.0::DOUBLE END,
        0.0::DOUBLE), 1.0::DOUBLE) AS t_score,
      least(greatest(0.0::DOUBLE
        + CASE WHEN amount > 5000 THEN 0.30::DOUBLE WHEN amount > 2000 THEN 0.15::DOUBLE
               WHEN amount > 0 AND amount < 1 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN (amount - m) / sd > 3 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END, 0.0::DOUBLE), 1.0::DOUBLE) AS r_score
    FROM v CROSS JOIN stats
)
SELECT rid, transaction_id,
       CASE WHEN t_score < 0.3 THEN 'approve' WHEN r_score >= 0.7 AND failed THEN 'escalate'
            WHEN r_score >= 0.8 THEN 'block' WHEN failed OR r_score >= 0.5 THEN 'flag' ELSE 'approve' END AS decision,
       CASE WHEN t_score < 0.3 THEN t_score ELSE r_score END AS risk_score,
       CASE WHEN t_score < 0.3 THEN 'low' WHEN r_score >= 0.8 THEN 'critical' WHEN r_score >= 0.6 THEN 'high'
            WHEN r_score >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN t_score < 0.3 THEN 'triage-v1' WHEN r_score >= 0.7 AND failed THEN 'investigation-v1'
            ELSE 'rules-v1' END AS model_version,
       t_score AS triage_score, CASE WHEN t_score < 0.3 THEN NULL ELSE failed END AS any_failed, false AS llm_used,
       CASE WHEN t_score < 0.3 THEN 1 WHEN r_score >= 0.7 AND failed THEN 4 ELSE 3 END AS stages
FROM s
