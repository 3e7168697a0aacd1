-- Transactions by scenario and their decisions with the deployed service's wiring and with the full cascade.
-- Needs the views valid_transactions, decision_rows and service_decisions.
WITH last AS (
    SELECT v.*, d.decision AS after FROM valid_transactions v JOIN (SELECT rid, decision FROM decision_rows) d USING (rid)
    QUALIFY row_number() OVER (PARTITION BY v.transaction_id ORDER BY v.rid DESC) = 1
)
SELECT scenario_type, coalesce(s.decision, 'rejected') AS before, after, count(*) AS transactions,
       count(*) FILTER (WHERE label = 1) AS fraud, sum(amount) AS amount
FROM last LEFT JOIN (SELECT rid, decision FROM service_decisions) s USING (rid) GROUP BY 1, 2, 3
