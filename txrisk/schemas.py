"""Declared schemas of the engine's inputs and outputs.

Inputs are read with these schemas rather than inferred, so a file with a
missing or retyped column fails loudly or yields nulls in a known shape.
Personal columns carry ``{"pii": true}`` in their field metadata; the
pseudonymise operator hashes exactly the fields so marked.
"""

from __future__ import annotations

from pyspark.sql import types as T

from txrisk.config import CARD_FEATURES

PII = {"pii": True}

CARD_SCHEMA = T.StructType(
    [T.StructField("Time", T.DoubleType())]
    + [T.StructField(name, T.DoubleType()) for name in CARD_FEATURES]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType(), metadata=PII),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device_id", T.StringType(), metadata=PII),
    T.StructField("timestamp", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("scenario_type", T.StringType()),
    T.StructField("dataset_source", T.StringType()),
])

TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTION_SCHEMA.fields)

# The 12-column layout with the time already parsed, as generated data uses it.
TIMED_TRANSACTION_COLUMNS = tuple(
    "transaction_timestamp" if c == "timestamp" else c for c in TRANSACTION_COLUMNS
)

FEATURE_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

FEATURE_LOADS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(FEATURE_ENTRY)),
])

CUSTOMER_PROFILES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), metadata=PII),
    T.StructField("usual_countries", T.ArrayType(T.StringType())),
    T.StructField("known_devices", T.ArrayType(T.StringType())),
    T.StructField("tx_count_24h", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

REVIEW_REPLIES_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("latency_ms", T.DoubleType()),
])

REVIEW_REQUESTS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

AUDIT_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
])

CASE_UPDATES_SCHEMA = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("assigned_to", T.StringType()),
    T.StructField("resolution_notes", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ATTACK_PLANS_SCHEMA = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("base_time", T.TimestampType()),
    T.StructField("num_events", T.IntegerType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("home_device", T.StringType()),
])

METRICS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("model_version", "dataset", "split", "evaluated_at")]
    + [T.StructField(c, T.LongType()) for c in ("test_size", "train_size", "tp", "fp", "tn", "fn")]
    + [T.StructField(c, T.DoubleType()) for c in (
        "pr_auc", "roc_auc", "precision_weighted", "recall_weighted", "f1_weighted",
        "fraud_precision", "fraud_recall")]
)

# One audit event as written to and read from the JSON-lines log.
AUDIT_EVENT_JSON_SCHEMA = T.StructType([
    T.StructField("schema_version", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("dataset_source", T.StringType()),
    T.StructField("agent_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("decision", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("scenario_type", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("policy_result", T.StringType()),
    T.StructField("llm_used", T.BooleanType()),
    T.StructField("prompt_hash", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

POLICY_RESULT = T.StructType([
    T.StructField("policy_name", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("observed_value", T.DoubleType()),
    T.StructField("details", T.StringType()),
])


def pii_columns(schema: T.StructType) -> list[str]:
    """Names of the fields marked personal in ``schema``."""
    return [f.name for f in schema.fields if (f.metadata or {}).get("pii")]
