-- Reference formulation of the decision cascade, written as brute force:
-- the 24-hour count and the earlier countries and devices come from
-- self-joins of the valid rows of each customer. Keeps the row number, time
-- (epoch microseconds) and rule risk score next to the decision columns.
-- Needs the view valid_transactions (valid_transactions.sql) and feature_loads.
WITH v AS (SELECT * FROM valid_transactions),
stats AS (SELECT avg(amount) AS m, CASE WHEN stddev_samp(amount) IS NULL OR stddev_samp(amount) = 0
                                        THEN 1 ELSE stddev_samp(amount) END AS sd FROM v),
latest AS (SELECT transaction_id, arg_max_null(features, loaded_at) AS feats FROM feature_loads GROUP BY 1),
entries AS (SELECT transaction_id, unnest(feats).name AS name, unnest(feats).value AS value,
                   generate_subscripts(feats, 1) AS pos FROM latest),
last_entry AS (SELECT transaction_id, name, arg_max_null(value, pos) AS value FROM entries
               WHERE name IS NOT NULL GROUP BY 1, 2),
feat AS (SELECT transaction_id,
                max(CASE WHEN name = 'V14' THEN value END) AS v14, max(CASE WHEN name = 'V17' THEN value END) AS v17,
                max(CASE WHEN name = 'V12' THEN value END) AS v12, max(CASE WHEN name = 'V10' THEN value END) AS v10,
                max(CASE WHEN name = 'V3' THEN value END) AS v3,
                max(CASE WHEN name = 'normalised_amount' THEN value END) AS fz
         FROM last_entry WHERE value IS NOT NULL AND NOT (value::VARCHAR IN ('nan', '-nan')) GROUP BY 1),
vel AS (SELECT a.rid, count(*) AS n FROM v a JOIN v b ON a.customer_id = b.customer_id
        AND b.us > a.us - 86400000000 AND b.us <= a.us GROUP BY 1),
hist AS (SELECT a.rid,
                bool_or(b.country IS NOT NULL AND b.country <> '') AS has_c,
                bool_or(b.country = a.country AND b.country <> '') AS known_c,
                bool_or(b.device_id IS NOT NULL AND b.device_id <> '') AS has_d,
                bool_or(b.device_id = a.device_id) AS known_d
         FROM v a JOIN v b ON a.customer_id = b.customer_id AND b.us < a.us GROUP BY 1),
x AS (
    SELECT v.*, (v.amount - stats.m) / stats.sd AS z, feat.*,
           coalesce(vel.n, 0) AS n, coalesce(hist.has_c, false) AS has_c, coalesce(hist.known_c, false) AS known_c,
           coalesce(hist.has_d, false) AS has_d, coalesce(hist.known_d, false) AS known_d,
           ((v.us // 3600000000) % 24) AS hr
    FROM v CROSS JOIN stats LEFT JOIN feat USING (transaction_id)
    LEFT JOIN vel USING (rid) LEFT JOIN hist USING (rid)
),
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
      CASE WHEN z IS NULL OR z = 0 THEN fz ELSE z END AS ze
    FROM x
),
r AS (
    SELECT *,
      least(greatest(0.0::DOUBLE
        + CASE WHEN amount > 5000 THEN 0.30::DOUBLE WHEN amount > 2000 THEN 0.15::DOUBLE
               WHEN amount > 0 AND amount < 1 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN ze > 3 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v14 < -5 THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v17 < -5 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v12 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v10 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN v3 < -5 THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END, 0.0::DOUBLE), 1.0::DOUBLE) AS r_score,
      (n > 10
       OR (has_c AND NOT known_c)
       OR (device_id IS NOT NULL AND device_id <> '' AND has_d AND NOT known_d)
       OR amount >= 5000) AS failed
    FROM s
)
SELECT rid, us, r_score AS rule_risk_score, transaction_id,
       CASE WHEN t_score < 0.3 THEN 'approve' WHEN r_score >= 0.7 AND failed THEN 'escalate'
            WHEN r_score >= 0.8 THEN 'block' WHEN failed OR r_score >= 0.5 THEN 'flag' ELSE 'approve' END AS decision,
       CASE WHEN t_score < 0.3 THEN t_score ELSE r_score END AS risk_score,
       CASE WHEN t_score < 0.3 THEN 'low' WHEN r_score >= 0.8 THEN 'critical' WHEN r_score >= 0.6 THEN 'high'
            WHEN r_score >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN t_score < 0.3 THEN 'triage-v1' WHEN r_score >= 0.7 AND failed THEN 'investigation-v1'
            ELSE 'rules-v1' END AS model_version,
       t_score AS triage_score,
       CASE WHEN t_score < 0.3 THEN NULL ELSE failed END AS any_failed,
       false AS llm_used,
       CASE WHEN t_score < 0.3 THEN 1 WHEN r_score >= 0.7 AND failed THEN 4 ELSE 3 END AS stages
FROM r
