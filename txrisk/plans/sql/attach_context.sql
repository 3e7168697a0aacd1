-- One row per distinct transaction id with the customer of its first row in table
-- order and that customer's current profile, or the defaults (count 1, empty lists).
-- Needs the view profile_refresh (profile_refresh.sql).
WITH t AS (SELECT transaction_id, customer_id, row_number() OVER () AS rn FROM txn_raw),
f AS (SELECT transaction_id, arg_min_null(customer_id, rn) AS customer_id FROM t
      WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT f.transaction_id, f.customer_id, coalesce(p.tx_count_24h, 1) AS tx_count_24h,
       coalesce(p.usual_countries, []::VARCHAR[]) AS usual_countries,
       coalesce(p.known_devices, []::VARCHAR[]) AS known_devices
FROM f LEFT JOIN profile_refresh p ON f.customer_id = p.customer_id
