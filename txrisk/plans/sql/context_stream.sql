-- Final context per customer over all valid rows: latest time, rows in the 24 hours
-- up to it, and sorted distinct non-empty countries and devices.
WITH v AS (SELECT * FROM valid_transactions),
last AS (SELECT customer_id, max(us) AS last_us FROM v GROUP BY 1)
SELECT l.customer_id, make_timestamp(l.last_us) AS last_seen,
       count(*) FILTER (WHERE v.us > l.last_us - 86400000000 AND v.us <= l.last_us) AS tx_count_24h,
       coalesce(list_sort(list_distinct(list(v.country) FILTER (WHERE v.country IS NOT NULL AND v.country <> ''))), []) AS usual_countries,
       coalesce(list_sort(list_distinct(list(v.device_id) FILTER (WHERE v.device_id IS NOT NULL AND v.device_id <> ''))), []) AS known_devices
FROM last l JOIN v USING (customer_id)
GROUP BY l.customer_id, l.last_us
