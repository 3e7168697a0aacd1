-- Current status of each case from its distinct updates, with invalid updates and illegal steps.
WITH d AS (SELECT DISTINCT * FROM case_updates),
n AS (
    SELECT *, CASE WHEN replace(lower(trim(status)), ' ', '_') IN
                        ('open', 'under_review', 'resolved_fraud', 'resolved_legit', 'closed')
                   THEN replace(lower(trim(status)), ' ', '_') END AS s
    FROM d
), r AS (
    SELECT *, CASE s WHEN 'open' THEN 0 WHEN 'under_review' THEN 1 WHEN 'resolved_fraud' THEN 2
                     WHEN 'resolved_legit' THEN 2 WHEN 'closed' THEN 3 END AS rk FROM n
), steps AS (
    SELECT *, lag(s) OVER (PARTITION BY case_id ORDER BY updated_at, rk) AS prev FROM r WHERE s IS NOT NULL
), agg AS (
    SELECT case_id,
           count(*) FILTER (WHERE prev IS NOT NULL AND prev <> s AND NOT (
               (prev = 'open' AND s = 'under_review') OR (prev = 'under_review' AND s IN ('resolved_fraud', 'resolved_legit'))
               OR (prev IN ('resolved_fraud', 'resolved_legit') AND s = 'closed'))) AS illegal_steps,
           arg_max(transaction_id, (updated_at, rk)) AS transaction_id, arg_max(s, (updated_at, rk)) AS status,
           max(updated_at) AS updated_at
    FROM steps GROUP BY case_id
), counts AS (
    SELECT case_id, count(*) AS n_updates, count(*) FILTER (WHERE s IS NULL) AS invalid_updates,
           arg_max(assigned_to, (updated_at, coalesce(rk, -1))) FILTER (WHERE assigned_to IS NOT NULL) AS assigned_to,
           min(transaction_id) AS any_txn
    FROM r GROUP BY case_id
)
SELECT c.case_id, coalesce(a.transaction_id, c.any_txn) AS transaction_id, a.status, a.updated_at, c.assigned_to,
       c.n_updates, c.invalid_updates, coalesce(a.illegal_steps, 0) AS illegal_steps
FROM counts c LEFT JOIN agg a USING (case_id)
