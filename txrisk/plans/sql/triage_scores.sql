-- Triage score and early exit of every valid row. Needs the view decision_rows.
SELECT transaction_id, triage_score, triage_score < 0.3 AS early_exit FROM decision_rows
