-- Verdicts of the budgeted review candidates. Needs the view review_verdicts.
SELECT transaction_id, risk_score, decision, confidence, reasoning, llm_used, gated, model_version
FROM review_verdicts
