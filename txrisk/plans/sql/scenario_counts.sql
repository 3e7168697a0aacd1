-- Rows per (scenario_type, label) of every raw transaction.
SELECT scenario_type, label, count(*) AS n_rows FROM txn_raw GROUP BY ALL ORDER BY scenario_type, label
