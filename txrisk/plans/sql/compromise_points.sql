-- Per merchant: customers with a visit, those whose first fraud came within 30 days after one, and the number expected.
-- Needs the view valid_transactions.
WITH first_fraud AS (SELECT customer_id, min(us) AS fraud FROM valid_transactions WHERE label = 1 GROUP BY 1),
pairs AS (
    SELECT merchant_id, customer_id, coalesce(bool_or(fraud > us AND fraud - us <= 30 * 86400000000), false) AS victim
    FROM valid_transactions LEFT JOIN first_fraud USING (customer_id) WHERE label = 0 GROUP BY 1, 2
), base AS (
    SELECT avg(victim::INT) AS share FROM (SELECT customer_id, bool_or(victim) AS victim FROM pairs GROUP BY 1)
)
SELECT merchant_id, count(*) AS customers, count(*) FILTER (WHERE victim) AS victims, count(*) * any_value(share) AS expected,
       count(*) FILTER (WHERE victim) - count(*) * any_value(share) AS excess
FROM pairs CROSS JOIN base GROUP BY 1
