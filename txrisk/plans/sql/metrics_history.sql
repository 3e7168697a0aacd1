-- Past evaluation runs with the headline metrics, newest first.
SELECT model_version, dataset, pr_auc, roc_auc, fraud_precision, fraud_recall, f1_weighted, tp, fp, tn, fn, evaluated_at
FROM eval_history ORDER BY evaluated_at DESC
