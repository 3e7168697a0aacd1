-- One row per trace of the valid audit events; rows sharing an event_id are one event.
-- Needs the view checked_events (checked_events.sql).
WITH ev AS (
    SELECT trace_id, event_id, min(transaction_id) AS transaction_id, min(event_time) AS event_time,
           min(agent_name) AS agent_name, arg_max_null(decision, event_time) AS decision, max(risk_score) AS risk_score,
           bool_or(llm_used) AS llm_used
    FROM checked_events WHERE is_valid GROUP BY trace_id, event_id
)
SELECT trace_id, min(transaction_id) AS transaction_id, count(event_id) AS n_events,
       list(agent_name ORDER BY event_time, event_id) AS agents,
       min(event_time) AS first_at, max(event_time) AS last_at,
       arg_max(decision, (event_time, event_id)) FILTER (WHERE decision IS NOT NULL) AS final_decision,
       max(risk_score) AS max_risk_score, coalesce(bool_or(llm_used), false) AS llm_used
FROM ev GROUP BY trace_id
