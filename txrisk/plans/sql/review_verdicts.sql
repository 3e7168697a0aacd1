-- Verdict of every review candidate (budget 50) from the latest reply of the review
-- model given at or after the transaction time. Needs the view decision_rows.
WITH c AS (
    SELECT rid, transaction_id, us, rule_risk_score,
           row_number() OVER (ORDER BY us, transaction_id) AS rank FROM decision_rows WHERE stages = 4
), a AS (
    SELECT c.rid, arg_max_null(r.reply, r.replied_at) AS answer, max(r.replied_at) AS answered_at
    FROM c JOIN review_replies r ON r.transaction_id = c.transaction_id AND r.model = 'reviewer-large-1'
         AND epoch_us(r.replied_at) >= c.us
    WHERE c.rank <= 50 GROUP BY c.rid
), j AS (
    SELECT c.*, a.answer, a.answered_at,
           CASE WHEN json_valid(a.answer) THEN a.answer::JSON END AS v FROM c LEFT JOIN a USING (rid)
), t AS (
    SELECT *, json_type(v) AS vt, json_type(v, '$.decision') AS dt, json_type(v, '$.confidence') AS ct,
           json_type(v, '$.reasoning') AS rtype,
           rank > 50 AS gated,
           rank <= 50 AND (answered_at IS NULL OR answer IS NULL OR answer = '' OR answer = 'LLM unavailable') AS outage
    FROM j
), p AS (
    SELECT *, coalesce(vt = 'OBJECT' AND (dt IS NULL OR dt <> 'NULL')
                 AND (ct IS NULL OR ct IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR (ct = 'VARCHAR' AND TRY_CAST(v ->> '$.confidence' AS DOUBLE) IS NOT NULL)), false) AS readable
    FROM t
)
SELECT transaction_id, rule_risk_score AS risk_score,
    CASE WHEN gated OR outage OR NOT readable THEN 'escalate'
         WHEN lower(v ->> '$.decision') IN ('approve', 'flag', 'block', 'escalate') THEN lower(v ->> '$.decision')
         ELSE 'escalate' END AS decision,
    CASE WHEN gated OR outage OR NOT readable OR ct IS NULL THEN 0.0
         ELSE TRY_CAST(v ->> '$.confidence' AS DOUBLE) END AS confidence,
    CASE WHEN gated THEN 'LLM call gated — escalating to human review'
         WHEN outage THEN 'Review model unavailable — escalating to human review'
         WHEN NOT readable THEN 'LLM response parse failed — escalating. Raw: ' || left(coalesce(answer, ''), 200)
         WHEN rtype IS NULL THEN 'No reasoning provided' ELSE v ->> '$.reasoning' END AS reasoning,
    NOT gated AND NOT outage AS llm_used, gated, 'investigation-v1' AS model_version,
    NOT gated AND NOT outage AND NOT readable AS parse_failed, outage
FROM p
