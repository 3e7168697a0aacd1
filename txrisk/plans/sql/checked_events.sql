-- Parsed audit events with the ordered list of record-contract checks they fail.
-- Needs the view audit_log (audit_log.sql).
WITH e AS (
    SELECT *, list_filter([
        CASE WHEN trace_id IS NULL THEN 'missing_trace_id' END,
        CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
        CASE WHEN agent_name IS NULL THEN 'missing_agent_name' END,
        CASE WHEN action IS NULL THEN 'missing_action' END,
        CASE WHEN decision IS NOT NULL AND decision NOT IN ('approve', 'flag', 'block', 'escalate') THEN 'bad_decision' END,
        CASE WHEN risk_score IS NOT NULL AND (risk_score < 0 OR risk_score > 1) THEN 'bad_risk_score' END,
        CASE WHEN latency_ms < 0 THEN 'bad_latency' END,
        CASE WHEN policy_result IS NOT NULL AND policy_result NOT IN ('pass', 'fail', 'warn') THEN 'bad_policy_result' END,
        CASE WHEN dataset_source IS NOT NULL AND dataset_source NOT IN ('kaggle', 'synthetic', 'live') THEN 'bad_source' END,
        CASE WHEN scenario_type IS NOT NULL AND scenario_type NOT IN
             ('legitimate', 'card_testing', 'account_takeover', 'merchant_fraud', 'velocity_attack') THEN 'bad_scenario' END,
        CASE WHEN event_time IS NULL THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS errors
    FROM audit_log
)
SELECT *, len(errors) = 0 AS is_valid FROM e
