-- Outcomes, agreement with labels and median hours to resolution of the cases of each analyst.
WITH labels AS (
    SELECT transaction_id, arg_max_null(label, rid) AS label
    FROM (SELECT *, row_number() OVER () AS rid FROM txn_raw) GROUP BY 1
), u AS (
    SELECT case_id, updated_at, replace(lower(trim(status)), ' ', '_') AS s FROM case_updates
), o AS (
    SELECT case_id, min(updated_at) AS opened,
           max((updated_at, s = 'resolved_fraud')) FILTER (WHERE s IN ('resolved_fraud', 'resolved_legit')) AS res
    FROM u WHERE s IN ('open', 'under_review', 'resolved_fraud', 'resolved_legit', 'closed') GROUP BY 1
), c AS (
    SELECT k.assigned_to, o.res[2] AS fraud, (epoch_us(o.res[1]) - epoch_us(o.opened)) / 3600000000.0 AS hours, l.label
    FROM case_status k LEFT JOIN o USING (case_id) LEFT JOIN labels l ON l.transaction_id = k.transaction_id
)
SELECT assigned_to, count(*) AS cases, count(*) FILTER (WHERE fraud) AS fraud, count(*) FILTER (WHERE NOT fraud) AS legit,
       count(*) FILTER (WHERE fraud IS NULL) AS unresolved,
       count(*) FILTER (WHERE fraud IS NOT NULL AND label IN (0, 1)) AS labelled,
       count(*) FILTER (WHERE label IN (0, 1) AND fraud = (label = 1)) AS agreed, median(hours) AS median_hours
FROM c GROUP BY assigned_to
