-- The decision columns of every valid transaction (reasons aside).
-- Needs the view decision_rows (decision_rows.sql).
SELECT transaction_id, decision, risk_score, risk_level, model_version, triage_score, any_failed, llm_used, stages
FROM decision_rows
