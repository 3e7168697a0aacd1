-- Failure flag, counts and summary sentence of the four policy verdicts of every valid row,
-- with point-in-time history (brute-force self-joins).
WITH v AS (SELECT * FROM valid_transactions),
vel AS (SELECT a.rid, count(*) AS n FROM v a JOIN v b ON a.customer_id = b.customer_id
        AND b.us > a.us - 86400000000 AND b.us <= a.us GROUP BY 1),
hist AS (SELECT a.rid, bool_or(b.country IS NOT NULL AND b.country <> '') AS has_c, bool_or(b.country = a.country AND b.country <> '') AS known_c,
                bool_or(b.device_id IS NOT NULL AND b.device_id <> '') AS has_d, bool_or(b.device_id = a.device_id) AS known_d
         FROM v a JOIN v b ON a.customer_id = b.customer_id AND b.us < a.us GROUP BY 1),
p AS (
    SELECT v.transaction_id,
        CASE WHEN coalesce(n, 0) > 10 THEN 'fail' WHEN coalesce(n, 0) > 7 THEN 'warn' ELSE 'pass' END AS pv,
        CASE WHEN NOT coalesce(has_c, false) THEN 'warn' WHEN NOT coalesce(known_c, false) THEN 'fail' ELSE 'pass' END AS pg,
        CASE WHEN device_id IS NULL OR device_id = '' THEN 'warn' WHEN NOT coalesce(has_d, false) THEN 'warn'
             WHEN NOT coalesce(known_d, false) THEN 'fail' ELSE 'pass' END AS pd,
        CASE WHEN amount >= 5000 THEN 'fail' WHEN amount >= 2000 THEN 'warn' ELSE 'pass' END AS pa
    FROM v LEFT JOIN vel USING (rid) LEFT JOIN hist USING (rid)
), c AS (
    SELECT *, (pv = 'fail')::INT + (pg = 'fail')::INT + (pd = 'fail')::INT + (pa = 'fail')::INT AS n_fail,
              (pv = 'warn')::INT + (pg = 'warn')::INT + (pd = 'warn')::INT + (pa = 'warn')::INT AS n_warn
    FROM p
)
SELECT transaction_id, n_fail, n_warn, n_fail > 0 AS any_failed,
    coalesce(nullif(concat_ws('; ',
        CASE WHEN n_fail > 0 THEN n_fail || ' policy FAIL: ' || concat_ws(', ',
            CASE WHEN pv = 'fail' THEN 'velocity_24h' END, CASE WHEN pg = 'fail' THEN 'geo_mismatch' END,
            CASE WHEN pd = 'fail' THEN 'device_mismatch' END, CASE WHEN pa = 'fail' THEN 'amount_threshold' END) END,
        CASE WHEN n_warn > 0 THEN n_warn || ' policy WARN: ' || concat_ws(', ',
            CASE WHEN pv = 'warn' THEN 'velocity_24h' END, CASE WHEN pg = 'warn' THEN 'geo_mismatch' END,
            CASE WHEN pd = 'warn' THEN 'device_mismatch' END, CASE WHEN pa = 'warn' THEN 'amount_threshold' END) END),
        ''), 'All policies passed') AS summary
FROM c
