-- The rule risk score as a fraud classifier on card gold rows: exact PR and ROC areas
-- with one point per distinct score, and confusion counts at the cut 0.5.
-- Needs the view card_gold (card_gold.sql).
WITH s AS (
    SELECT label, least(greatest(0.0::DOUBLE
        + CASE WHEN Amount > 5000 THEN 0.30::DOUBLE WHEN Amount > 2000 THEN 0.15::DOUBLE
               WHEN Amount > 0 AND Amount < 1 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN normalised_amount > 3 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN V14 < -5 THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN V17 < -5 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN V12 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN V10 < -5 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
        + CASE WHEN V3 < -5 THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END, 0.0::DOUBLE), 1.0::DOUBLE) AS score
    FROM card_gold
), g AS (
    SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY 1
), c AS (
    SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
           sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g
), pts AS (
    SELECT score, tp / P AS tpr, fp / N AS fpr, tp / (tp + fp) AS prec FROM c
), lagged AS (
    SELECT *, coalesce(lag(tpr) OVER (ORDER BY score DESC), 0.0) AS tpr0,
              coalesce(lag(fpr) OVER (ORDER BY score DESC), 0.0) AS fpr0,
              coalesce(lag(prec) OVER (ORDER BY score DESC), first(prec) OVER (ORDER BY score DESC)) AS prec0
    FROM pts
), auc AS (
    SELECT sum((tpr - tpr0) * (prec + prec0) / 2) AS pr_auc, sum((fpr - fpr0) * (tpr + tpr0) / 2) AS roc_auc FROM lagged
), cm AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
           count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM s
)
SELECT n, pr_auc, roc_auc, tp, fp, tn, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS fraud_precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS fraud_recall
FROM cm CROSS JOIN auc
