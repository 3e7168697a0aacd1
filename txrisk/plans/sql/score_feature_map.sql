-- Risk score of each stored feature map alone. Needs the view feature_store.
WITH f AS (
    SELECT transaction_id, coalesce(features['amount'], features['Amount'], 0.0) AS amount,
           features['normalised_amount'] AS z, features['V14'] AS v14, features['V17'] AS v17,
           features['V12'] AS v12, features['V10'] AS v10, features['V3'] AS v3
    FROM feature_store
)
SELECT transaction_id,
  least(greatest(0.0::DOUBLE
    + CASE WHEN amount > 5000 THEN 0.30::DOUBLE WHEN amount > 2000 THEN 0.15::DOUBLE
           WHEN amount > 0 AND amount < 1 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN z > 3 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN v14 < -5 THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN v17 < -5 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN v12 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN v10 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN v3 < -5 THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END, 0.0::DOUBLE), 1.0::DOUBLE) AS risk_score
FROM f
