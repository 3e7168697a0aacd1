-- For each unresolved case, the five nearest resolved cases of other transactions by the features V1 to V28.
-- Needs the views case_status and feature_store.
WITH res AS (
    SELECT case_id, max((updated_at, replace(lower(trim(status)), ' ', '_') = 'resolved_fraud')) AS r
    FROM case_updates WHERE replace(lower(trim(status)), ' ', '_') IN ('resolved_fraud', 'resolved_legit') GROUP BY 1
), vec AS (
    SELECT transaction_id, [CASE WHEN isfinite(features['V' || i]) THEN features['V' || i] ELSE 0 END FOR i IN range(1, 29)] AS v
    FROM feature_store WHERE len(list_filter(range(1, 29), lambda i: features['V' || i] IS NOT NULL)) > 0
), c AS (
    SELECT k.case_id, k.transaction_id, res.r[2] AS fraud, vec.v
    FROM case_status k JOIN vec USING (transaction_id) LEFT JOIN res USING (case_id)
), pairs AS (
    SELECT a.case_id, b.case_id AS similar_case_id, b.fraud, list_distance(a.v::DOUBLE[], b.v::DOUBLE[]) AS distance
    FROM c a JOIN c b ON a.fraud IS NULL AND b.fraud IS NOT NULL AND a.transaction_id <> b.transaction_id
)
SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY distance, similar_case_id) AS rank, similar_case_id,
       CASE WHEN fraud THEN 'fraud' ELSE 'legit' END AS outcome, distance
FROM pairs QUALIFY rank <= 5
