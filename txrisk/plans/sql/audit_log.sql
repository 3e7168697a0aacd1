-- Typed audit events of the raw log lines that are JSON objects: fields by exact name,
-- absent, null or wrongly typed fields null, reasons an empty list when absent.
WITH j AS (
    SELECT path, line, CASE WHEN json_valid(line) THEN line::JSON END AS v FROM audit_lines
), o AS (SELECT * FROM j WHERE json_type(v) = 'OBJECT')
SELECT path,
    CASE WHEN json_type(v, '$.schema_version') = 'VARCHAR' THEN v ->> '$.schema_version' END AS schema_version,
    CASE WHEN json_type(v, '$.trace_id') = 'VARCHAR' THEN v ->> '$.trace_id' END AS trace_id,
    CASE WHEN json_type(v, '$.event_id') = 'VARCHAR' THEN v ->> '$.event_id' END AS event_id,
    CASE WHEN json_type(v, '$.transaction_id') = 'VARCHAR' THEN v ->> '$.transaction_id' END AS transaction_id,
    CASE WHEN json_type(v, '$.dataset_source') = 'VARCHAR' THEN v ->> '$.dataset_source' END AS dataset_source,
    CASE WHEN json_type(v, '$.agent_name') = 'VARCHAR' THEN v ->> '$.agent_name' END AS agent_name,
    CASE WHEN json_type(v, '$.action') = 'VARCHAR' THEN v ->> '$.action' END AS action,
    CASE WHEN json_type(v, '$.decision') = 'VARCHAR' THEN v ->> '$.decision' END AS decision,
    CASE WHEN json_type(v, '$.risk_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (v ->> '$.risk_score')::DOUBLE END AS risk_score,
    CASE WHEN json_type(v, '$.reasons') IS NULL THEN []::VARCHAR[]
         WHEN json_type(v, '$.reasons') = 'ARRAY' THEN json_extract_string(v, '$.reasons[*]') END AS reasons,
    CASE WHEN json_type(v, '$.scenario_type') = 'VARCHAR' THEN v ->> '$.scenario_type' END AS scenario_type,
    CASE WHEN json_type(v, '$.model_version') = 'VARCHAR' THEN v ->> '$.model_version' END AS model_version,
    CASE WHEN json_type(v, '$.policy_result') = 'VARCHAR' THEN v ->> '$.policy_result' END AS policy_result,
    CASE WHEN json_type(v, '$.llm_used') = 'BOOLEAN' THEN (v ->> '$.llm_used')::BOOLEAN END AS llm_used,
    CASE WHEN json_type(v, '$.prompt_hash') = 'VARCHAR' THEN v ->> '$.prompt_hash' END AS prompt_hash,
    CASE WHEN json_type(v, '$.latency_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (v ->> '$.latency_ms')::DOUBLE END AS latency_ms,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_full_match(v ->> '$.timestamp',
             '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN make_timestamp(epoch_us(TRY_CAST(CASE WHEN regexp_matches(v ->> '$.timestamp', '(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN v ->> '$.timestamp' ELSE (v ->> '$.timestamp') || 'Z' END AS TIMESTAMPTZ))) END AS event_time
FROM o
