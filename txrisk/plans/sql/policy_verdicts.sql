-- Verdict, threshold and observed value of each of the four policies of every valid row,
-- with point-in-time history (brute-force self-joins).
WITH v AS (SELECT * FROM valid_transactions),
vel AS (SELECT a.rid, count(*) AS n FROM v a JOIN v b ON a.customer_id = b.customer_id
        AND b.us > a.us - 86400000000 AND b.us <= a.us GROUP BY 1),
hist AS (SELECT a.rid, bool_or(b.country IS NOT NULL AND b.country <> '') AS has_c, bool_or(b.country = a.country AND b.country <> '') AS known_c,
                bool_or(b.device_id IS NOT NULL AND b.device_id <> '') AS has_d, bool_or(b.device_id = a.device_id) AS known_d
         FROM v a JOIN v b ON a.customer_id = b.customer_id AND b.us < a.us GROUP BY 1),
p AS (
    SELECT v.transaction_id, coalesce(n, 0) AS n, v.amount,
        CASE WHEN coalesce(n, 0) > 10 THEN 'fail' WHEN coalesce(n, 0) > 7 THEN 'warn' ELSE 'pass' END AS pv,
        CASE WHEN NOT coalesce(has_c, false) THEN 'warn' WHEN NOT coalesce(known_c, false) THEN 'fail' ELSE 'pass' END AS pg,
        CASE WHEN device_id IS NULL OR device_id = '' THEN 'warn' WHEN NOT coalesce(has_d, false) THEN 'warn'
             WHEN NOT coalesce(known_d, false) THEN 'fail' ELSE 'pass' END AS pd,
        CASE WHEN amount >= 5000 THEN 'fail' WHEN amount >= 2000 THEN 'warn' ELSE 'pass' END AS pa
    FROM v LEFT JOIN vel USING (rid) LEFT JOIN hist USING (rid)
)
SELECT transaction_id, 'velocity_24h' AS policy_name, pv AS verdict, 10.0 AS threshold, n::DOUBLE AS observed_value FROM p
UNION ALL SELECT transaction_id, 'geo_mismatch', pg, NULL, NULL FROM p
UNION ALL SELECT transaction_id, 'device_mismatch', pd, NULL, NULL FROM p
UNION ALL SELECT transaction_id, 'amount_threshold', pa, 2000.0, amount FROM p
