-- Decision, confidence and reasoning of every raw review-model reply.
WITH j AS (
    SELECT *, CASE WHEN json_valid(reply) THEN reply::JSON END AS v FROM review_replies
), t AS (
    SELECT *, json_type(v) AS vt, json_type(v, '$.decision') AS dt, json_type(v, '$.confidence') AS ct,
           json_type(v, '$.reasoning') AS rt FROM j
), c AS (
    SELECT *,
        coalesce(vt = 'OBJECT' AND (dt IS NULL OR dt <> 'NULL')
                 AND (ct IS NULL OR ct IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR (ct = 'VARCHAR' AND TRY_CAST(v ->> '$.confidence' AS DOUBLE) IS NOT NULL)), false) AS readable
    FROM t
)
SELECT transaction_id, model, replied_at,
    CASE WHEN readable AND lower(v ->> '$.decision') IN ('approve', 'flag', 'block', 'escalate')
         THEN lower(v ->> '$.decision') ELSE 'escalate' END AS decision,
    CASE WHEN NOT readable OR ct IS NULL THEN 0.0 ELSE TRY_CAST(v ->> '$.confidence' AS DOUBLE) END AS confidence,
    CASE WHEN NOT readable THEN 'LLM response parse failed — escalating. Raw: ' || left(coalesce(reply, ''), 200)
         WHEN rt IS NULL THEN 'No reasoning provided'
         ELSE v ->> '$.reasoning' END AS reasoning,
    NOT readable AS parse_failed
FROM c
