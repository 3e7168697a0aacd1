-- Per attack (charges of one scenario and entity less than 24 hours apart): amounts, first stop, loss before it.
-- Needs the views valid_transactions and decision_rows.
WITH last AS (
    SELECT v.*, d.decision FROM valid_transactions v JOIN (SELECT rid, decision FROM decision_rows) d USING (rid)
    QUALIFY row_number() OVER (PARTITION BY v.transaction_id ORDER BY v.rid DESC) = 1
), charges AS (
    SELECT scenario_type, CASE WHEN scenario_type = 'merchant_fraud' THEN merchant_id ELSE customer_id END AS entity_id, us, amount, decision
    FROM last WHERE label = 1 AND amount > 0 AND scenario_type IN ('card_testing', 'account_takeover', 'merchant_fraud', 'velocity_attack')
), marked AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY scenario_type, entity_id ORDER BY us) > 86400000000, true) AS starts FROM charges
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY scenario_type, entity_id ORDER BY us) AS attack FROM marked
), stops AS (
    SELECT *, min(us) FILTER (WHERE decision <> 'approve') OVER (PARTITION BY scenario_type, entity_id, attack) AS stop FROM numbered
)
SELECT scenario_type, entity_id, make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at, count(*) AS charges,
       sum(amount) AS amount, make_timestamp(min(stop)) AS stopped_at,
       coalesce(sum(amount) FILTER (WHERE stop IS NULL OR us < stop), 0) AS lost_before
FROM stops GROUP BY scenario_type, entity_id, attack
