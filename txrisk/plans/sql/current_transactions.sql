-- Current version of each transaction id: of its distinct rows, the one that first appeared last.
WITH numbered AS (SELECT *, row_number() OVER () AS rid FROM txn_raw),
versions AS (
    SELECT * EXCLUDE (rid), min(rid) AS first_rid, count(*) AS n FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (first_rid, n), count(*) OVER (PARTITION BY transaction_id) AS n_versions,
       (sum(n) OVER (PARTITION BY transaction_id))::BIGINT AS n_deliveries
FROM versions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY first_rid DESC) = 1
