-- Totals per day and currency over the current row of each transaction whose time parses and whose amount is finite.
-- Needs the view current_transactions.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN epoch_us(TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                         THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS us
    FROM current_transactions
)
SELECT make_timestamp(us)::DATE AS transaction_date, upper(trim(coalesce(currency, 'EUR'))) AS currency, count(*) AS transactions,
       count(*) FILTER (WHERE label = 1) AS fraud, sum(greatest(amount, 0)) AS charged, sum(greatest(-amount, 0)) AS refunded
FROM parsed WHERE us IS NOT NULL AND isfinite(amount) GROUP BY 1, 2
