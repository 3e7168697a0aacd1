-- Card gold rows: complete rows, surrogate id (SHA-256 of Time, Amount, V1 and V2 as
-- Java-style double text joined by '|'), event time from the Time offset, z-scored
-- amount, log amount and UTC hour. DuckDB prints the same shortest digits as Java but
-- switches to exponent form at other magnitudes, so the text is rebuilt from its digits.
WITH kept AS (
    SELECT * FROM card_raw
    WHERE NOT (V1 IS NULL OR (V1::VARCHAR IN ('nan', '-nan')) OR V2 IS NULL OR (V2::VARCHAR IN ('nan', '-nan')) OR V3 IS NULL OR (V3::VARCHAR IN ('nan', '-nan')) OR V4 IS NULL OR (V4::VARCHAR IN ('nan', '-nan'))
        OR V5 IS NULL OR (V5::VARCHAR IN ('nan', '-nan')) OR V6 IS NULL OR (V6::VARCHAR IN ('nan', '-nan')) OR V7 IS NULL OR (V7::VARCHAR IN ('nan', '-nan')) OR V8 IS NULL OR (V8::VARCHAR IN ('nan', '-nan'))
        OR V9 IS NULL OR (V9::VARCHAR IN ('nan', '-nan')) OR V10 IS NULL OR (V10::VARCHAR IN ('nan', '-nan')) OR V11 IS NULL OR (V11::VARCHAR IN ('nan', '-nan')) OR V12 IS NULL OR (V12::VARCHAR IN ('nan', '-nan'))
        OR V13 IS NULL OR (V13::VARCHAR IN ('nan', '-nan')) OR V14 IS NULL OR (V14::VARCHAR IN ('nan', '-nan')) OR V15 IS NULL OR (V15::VARCHAR IN ('nan', '-nan')) OR V16 IS NULL OR (V16::VARCHAR IN ('nan', '-nan'))
        OR V17 IS NULL OR (V17::VARCHAR IN ('nan', '-nan')) OR V18 IS NULL OR (V18::VARCHAR IN ('nan', '-nan')) OR V19 IS NULL OR (V19::VARCHAR IN ('nan', '-nan')) OR V20 IS NULL OR (V20::VARCHAR IN ('nan', '-nan'))
        OR V21 IS NULL OR (V21::VARCHAR IN ('nan', '-nan')) OR V22 IS NULL OR (V22::VARCHAR IN ('nan', '-nan')) OR V23 IS NULL OR (V23::VARCHAR IN ('nan', '-nan')) OR V24 IS NULL OR (V24::VARCHAR IN ('nan', '-nan'))
        OR V25 IS NULL OR (V25::VARCHAR IN ('nan', '-nan')) OR V26 IS NULL OR (V26::VARCHAR IN ('nan', '-nan')) OR V27 IS NULL OR (V27::VARCHAR IN ('nan', '-nan')) OR V28 IS NULL OR (V28::VARCHAR IN ('nan', '-nan')))
), stats AS (
    SELECT avg(Amount) AS m, CASE WHEN stddev_samp(Amount) IS NULL OR stddev_samp(Amount) = 0 THEN 1
                                  ELSE stddev_samp(Amount) END AS sd FROM kept
)
SELECT sha256((CASE WHEN Time < 0 OR (Time = 0 AND 1 / Time < 0) THEN '-' ELSE '' END || CASE WHEN abs(Time) = 0 THEN '0.0' WHEN abs(Time) < 0.001 OR abs(Time) >= 10000000 THEN CASE WHEN (abs(Time)::VARCHAR) LIKE '%e%' THEN left(replace(split_part((abs(Time)::VARCHAR), 'e', 1), '.', ''), 1) || '.' || coalesce(nullif(substr(replace(split_part((abs(Time)::VARCHAR), 'e', 1), '.', ''), 2), ''), '0') || 'E' || (split_part((abs(Time)::VARCHAR), 'e', 2)::INT)::VARCHAR WHEN abs(Time) < 1 THEN left(ltrim(split_part((abs(Time)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(ltrim(split_part((abs(Time)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (-(length(split_part((abs(Time)::VARCHAR), '.', 2)) - length(ltrim(split_part((abs(Time)::VARCHAR), '.', 2), '0')) + 1))::VARCHAR ELSE left(rtrim(split_part((abs(Time)::VARCHAR), '.', 1) || split_part((abs(Time)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(split_part((abs(Time)::VARCHAR), '.', 1) || split_part((abs(Time)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (length(split_part((abs(Time)::VARCHAR), '.', 1)) - 1)::VARCHAR END ELSE CASE WHEN (abs(Time)::VARCHAR) LIKE '%e%' THEN NULL WHEN (abs(Time)::VARCHAR) LIKE '%.%' THEN (abs(Time)::VARCHAR) ELSE (abs(Time)::VARCHAR) || '.0' END END) || '|' || (CASE WHEN Amount < 0 OR (Amount = 0 AND 1 / Amount < 0) THEN '-' ELSE '' END || CASE WHEN abs(Amount) = 0 THEN '0.0' WHEN abs(Amount) < 0.001 OR abs(Amount) >= 10000000 THEN CASE WHEN (abs(Amount)::VARCHAR) LIKE '%e%' THEN left(replace(split_part((abs(Amount)::VARCHAR), 'e', 1), '.', ''), 1) || '.' || coalesce(nullif(substr(replace(split_part((abs(Amount)::VARCHAR), 'e', 1), '.', ''), 2), ''), '0') || 'E' || (split_part((abs(Amount)::VARCHAR), 'e', 2)::INT)::VARCHAR WHEN abs(Amount) < 1 THEN left(ltrim(split_part((abs(Amount)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(ltrim(split_part((abs(Amount)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (-(length(split_part((abs(Amount)::VARCHAR), '.', 2)) - length(ltrim(split_part((abs(Amount)::VARCHAR), '.', 2), '0')) + 1))::VARCHAR ELSE left(rtrim(split_part((abs(Amount)::VARCHAR), '.', 1) || split_part((abs(Amount)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(split_part((abs(Amount)::VARCHAR), '.', 1) || split_part((abs(Amount)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (length(split_part((abs(Amount)::VARCHAR), '.', 1)) - 1)::VARCHAR END ELSE CASE WHEN (abs(Amount)::VARCHAR) LIKE '%e%' THEN NULL WHEN (abs(Amount)::VARCHAR) LIKE '%.%' THEN (abs(Amount)::VARCHAR) ELSE (abs(Amount)::VARCHAR) || '.0' END END) || '|' || (CASE WHEN V1 < 0 OR (V1 = 0 AND 1 / V1 < 0) THEN '-' ELSE '' END || CASE WHEN abs(V1) = 0 THEN '0.0' WHEN abs(V1) < 0.001 OR abs(V1) >= 10000000 THEN CASE WHEN (abs(V1)::VARCHAR) LIKE '%e%' THEN left(replace(split_part((abs(V1)::VARCHAR), 'e', 1), '.', ''), 1) || '.' || coalesce(nullif(substr(replace(split_part((abs(V1)::VARCHAR), 'e', 1), '.', ''), 2), ''), '0') || 'E' || (split_part((abs(V1)::VARCHAR), 'e', 2)::INT)::VARCHAR WHEN abs(V1) < 1 THEN left(ltrim(split_part((abs(V1)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(ltrim(split_part((abs(V1)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (-(length(split_part((abs(V1)::VARCHAR), '.', 2)) - length(ltrim(split_part((abs(V1)::VARCHAR), '.', 2), '0')) + 1))::VARCHAR ELSE left(rtrim(split_part((abs(V1)::VARCHAR), '.', 1) || split_part((abs(V1)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(split_part((abs(V1)::VARCHAR), '.', 1) || split_part((abs(V1)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (length(split_part((abs(V1)::VARCHAR), '.', 1)) - 1)::VARCHAR END ELSE CASE WHEN (abs(V1)::VARCHAR) LIKE '%e%' THEN NULL WHEN (abs(V1)::VARCHAR) LIKE '%.%' THEN (abs(V1)::VARCHAR) ELSE (abs(V1)::VARCHAR) || '.0' END END) || '|' || (CASE WHEN V2 < 0 OR (V2 = 0 AND 1 / V2 < 0) THEN '-' ELSE '' END || CASE WHEN abs(V2) = 0 THEN '0.0' WHEN abs(V2) < 0.001 OR abs(V2) >= 10000000 THEN CASE WHEN (abs(V2)::VARCHAR) LIKE '%e%' THEN left(replace(split_part((abs(V2)::VARCHAR), 'e', 1), '.', ''), 1) || '.' || coalesce(nullif(substr(replace(split_part((abs(V2)::VARCHAR), 'e', 1), '.', ''), 2), ''), '0') || 'E' || (split_part((abs(V2)::VARCHAR), 'e', 2)::INT)::VARCHAR WHEN abs(V2) < 1 THEN left(ltrim(split_part((abs(V2)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(ltrim(split_part((abs(V2)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (-(length(split_part((abs(V2)::VARCHAR), '.', 2)) - length(ltrim(split_part((abs(V2)::VARCHAR), '.', 2), '0')) + 1))::VARCHAR ELSE left(rtrim(split_part((abs(V2)::VARCHAR), '.', 1) || split_part((abs(V2)::VARCHAR), '.', 2), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(split_part((abs(V2)::VARCHAR), '.', 1) || split_part((abs(V2)::VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || (length(split_part((abs(V2)::VARCHAR), '.', 1)) - 1)::VARCHAR END ELSE CASE WHEN (abs(V2)::VARCHAR) LIKE '%e%' THEN NULL WHEN (abs(V2)::VARCHAR) LIKE '%.%' THEN (abs(V2)::VARCHAR) ELSE (abs(V2)::VARCHAR) || '.0' END END)) AS transaction_id,
       k.*, Class AS label, 'kaggle' AS dataset_source,
       (Amount - stats.m) / stats.sd AS normalised_amount, ln(1 + Amount) AS log_amount,
       ((1377993600 + trunc(Time)::BIGINT) // 3600 % 24)::INT AS hour_of_day,
       make_timestamp((1377993600 + trunc(Time)::BIGINT) * 1000000) AS transaction_timestamp,
       make_timestamp((1377993600 + trunc(Time)::BIGINT) * 1000000)::DATE AS transaction_date
FROM kept k CROSS JOIN stats
