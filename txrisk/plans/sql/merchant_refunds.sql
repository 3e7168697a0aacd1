-- Charges, refunds, amounts and refunded share per merchant of the transaction gold rows.
-- Needs the view transaction_gold (transaction_gold.sql).
WITH a AS (
    SELECT merchant_id, count(*) FILTER (WHERE amount > 0) AS charges, count(*) FILTER (WHERE amount < 0) AS refunds,
           coalesce(sum(amount::DECIMAL(30, 8)) FILTER (WHERE amount > 0), 0) AS charged,
           coalesce(sum(-amount::DECIMAL(30, 8)) FILTER (WHERE amount < 0), 0) AS refunded
    FROM transaction_gold WHERE merchant_id IS NOT NULL GROUP BY 1
)
SELECT merchant_id, charges, refunds, round(charged, 2)::DOUBLE AS charged_amount,
       round(refunded, 2)::DOUBLE AS refunded_amount,
       CASE WHEN charged = 0 THEN NULL ELSE round(refunded / charged, 4)::DOUBLE END AS refund_share
FROM a
