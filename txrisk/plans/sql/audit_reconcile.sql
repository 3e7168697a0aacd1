-- Expected events of each transaction's decision (its last valid row in table order)
-- against the distinct valid events logged for it. Needs the views decision_rows and checked_events.
WITH d AS (SELECT transaction_id, arg_max(stages, rid) AS expected FROM decision_rows GROUP BY 1),
l AS (SELECT transaction_id, count(DISTINCT event_id) AS logged FROM checked_events
      WHERE is_valid AND transaction_id IS NOT NULL GROUP BY 1)
SELECT transaction_id, d.expected::INT AS expected_events, coalesce(l.logged, 0) AS logged_events,
       CASE WHEN d.expected IS NULL THEN 'missing_decision' WHEN coalesce(l.logged, 0) = 0 THEN 'missing_in_log'
            WHEN l.logged = d.expected THEN 'match' ELSE 'mismatch' END AS status
FROM d FULL JOIN l USING (transaction_id)
