-- Null count of each V column of the raw card rows (NaN is not null), and the total.
WITH p AS (
SELECT 'V1' AS "column", count(*) FILTER (WHERE V1 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V2' AS "column", count(*) FILTER (WHERE V2 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V3' AS "column", count(*) FILTER (WHERE V3 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V4' AS "column", count(*) FILTER (WHERE V4 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V5' AS "column", count(*) FILTER (WHERE V5 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V6' AS "column", count(*) FILTER (WHERE V6 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V7' AS "column", count(*) FILTER (WHERE V7 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V8' AS "column", count(*) FILTER (WHERE V8 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V9' AS "column", count(*) FILTER (WHERE V9 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V10' AS "column", count(*) FILTER (WHERE V10 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V11' AS "column", count(*) FILTER (WHERE V11 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V12' AS "column", count(*) FILTER (WHERE V12 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V13' AS "column", count(*) FILTER (WHERE V13 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V14' AS "column", count(*) FILTER (WHERE V14 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V15' AS "column", count(*) FILTER (WHERE V15 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V16' AS "column", count(*) FILTER (WHERE V16 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V17' AS "column", count(*) FILTER (WHERE V17 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V18' AS "column", count(*) FILTER (WHERE V18 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V19' AS "column", count(*) FILTER (WHERE V19 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V20' AS "column", count(*) FILTER (WHERE V20 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V21' AS "column", count(*) FILTER (WHERE V21 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V22' AS "column", count(*) FILTER (WHERE V22 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V23' AS "column", count(*) FILTER (WHERE V23 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V24' AS "column", count(*) FILTER (WHERE V24 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V25' AS "column", count(*) FILTER (WHERE V25 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V26' AS "column", count(*) FILTER (WHERE V26 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V27' AS "column", count(*) FILTER (WHERE V27 IS NULL) AS null_count FROM card_raw
UNION ALL SELECT 'V28' AS "column", count(*) FILTER (WHERE V28 IS NULL) AS null_count FROM card_raw
)
SELECT "column", null_count FROM p
UNION ALL SELECT 'total', sum(null_count)::BIGINT FROM p
