-- Rule risk score and level of every valid row. Needs the view decision_rows.
SELECT transaction_id, rule_risk_score AS risk_score,
       CASE WHEN rule_risk_score >= 0.8 THEN 'critical' WHEN rule_risk_score >= 0.6 THEN 'high'
            WHEN rule_risk_score >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level
FROM decision_rows
