-- Decisions of all card and transaction gold rows as the replay makes them (without
-- card ids): card rows with their own V features and the constant context, transaction
-- rows with stored features and brute-force history over the valid transaction gold
-- rows; both use the gold z-score. Rows failing the request contract are api_error.
-- Needs the views card_gold, transaction_gold and feature_store.
WITH cards AS (
    SELECT 'kaggle' AS out_source, 'unknown' AS out_scenario, label AS out_label, Amount AS amount, 'online' AS channel,
           hour_of_day AS hr, V14 AS v14, V17 AS v17, V12 AS v12, V10 AS v10, V3 AS v3,
           CASE WHEN normalised_amount IS NULL OR normalised_amount = 0 THEN NULL ELSE normalised_amount END AS ze,
           (Amount >= 5000) AS failed,
           (label IS NOT NULL AND label NOT IN (0, 1)) OR Amount IS NULL OR (Amount::VARCHAR IN ('nan', '-nan')) AS invalid
    FROM card_gold
), g AS (
    SELECT row_number() OVER () AS rid, *, epoch_us(transaction_timestamp) AS us FROM transaction_gold
), gv AS (
    SELECT *, NOT (transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
        AND country IS NOT NULL AND length(country) <= 3 AND (currency IS NULL OR length(currency) <= 3)
        AND (label IS NULL OR label IN (0, 1))
        AND (dataset_source IS NULL OR dataset_source IN ('kaggle', 'synthetic', 'live'))
        AND (scenario_type IS NULL OR scenario_type IN
             ('legitimate', 'card_testing', 'account_takeover', 'merchant_fraud', 'velocity_attack'))) AS invalid
    FROM g
), v AS (SELECT * FROM gv WHERE NOT invalid),
vel AS (SELECT a.rid, count(*) AS n FROM v a JOIN v b ON a.customer_id = b.customer_id
        AND b.us > a.us - 86400000000 AND b.us <= a.us GROUP BY 1),
hist AS (SELECT a.rid, bool_or(b.country IS NOT NULL AND b.country <> '') AS has_c,
                bool_or(b.country = a.country AND b.country <> '') AS known_c,
                bool_or(b.device_id IS NOT NULL AND b.device_id <> '') AS has_d, bool_or(b.device_id = a.device_id) AS known_d
         FROM v a JOIN v b ON a.customer_id = b.customer_id AND b.us < a.us GROUP BY 1),
txns AS (
    SELECT gv.dataset_source AS out_source, gv.scenario_type AS out_scenario, gv.label AS out_label, gv.amount,
           coalesce(gv.channel, 'online') AS channel, gv.hour_of_day AS hr,
           f.features['V14'] AS v14, f.features['V17'] AS v17, f.features['V12'] AS v12, f.features['V10'] AS v10,
           f.features['V3'] AS v3,
           CASE WHEN gv.normalised_amount IS NULL OR gv.normalised_amount = 0 THEN f.features['normalised_amount']
                ELSE gv.normalised_amount END AS ze,
           (coalesce(vel.n, 0) > 10 OR (coalesce(has_c, false) AND NOT coalesce(known_c, false))
            OR (gv.device_id IS NOT NULL AND gv.device_id <> '' AND coalesce(has_d, false) AND NOT coalesce(known_d, false))
            OR gv.amount >= 5000) AS failed,
           gv.invalid
    FROM gv LEFT JOIN feature_store f USING (transaction_id) LEFT JOIN vel USING (rid) LEFT JOIN hist USING (rid)
), x AS (SELECT * FROM cards UNION ALL SELECT * FROM txns),
s AS (
    SELECT *,
      least(greatest(0.0::DOUBLE
        + CASE WHEN amount > 5000 THEN 0.35::DOUBLE WHEN amount > 2000 THEN 0.20::DOUBLE
               WHEN amount > 0 AND amount < 1 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN amount < 0 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN hr BETWEEN 0 AND 5 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN channel = 'atm' THEN 0.05::DOUBLE WHEN channel = 'online' THEN 0.02::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v14 < -5 THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v17 < -5 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END, 0.0::DOUBLE), 1.0::DOUBLE) AS t_score,
      least(greatest(0.0::DOUBLE
        + CASE WHEN amount > 5000 THEN 0.30::DOUBLE WHEN amount > 2000 THEN 0.15::DOUBLE
               WHEN amount > 0 AND amount < 1 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN ze > 3 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v14 < -5 THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v17 < -5 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v12 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v10 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v3 < -5 THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END, 0.0::DOUBLE), 1.0::DOUBLE) AS r_score
    FROM x
)
SELECT out_source AS dataset_source, out_scenario AS scenario_type, out_label AS label,
       CASE WHEN invalid THEN 'api_error' WHEN t_score < 0.3 THEN 'approve'
            WHEN r_score >= 0.7 AND failed THEN 'escalate' WHEN r_score >= 0.8 THEN 'block'
            WHEN failed OR r_score >= 0.5 THEN 'flag' ELSE 'approve' END AS decision,
       CASE WHEN invalid THEN 0.0 WHEN t_score < 0.3 THEN t_score ELSE r_score END AS risk_score,
       CASE WHEN invalid THEN 'unknown' WHEN t_score < 0.3 THEN 'low' WHEN r_score >= 0.8 THEN 'critical'
            WHEN r_score >= 0.6 THEN 'high' WHEN r_score >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level,
       false AS llm_used
FROM s
