"""Replay: score labelled gold rows of both sources through the decision cascade.

Card rows and transaction rows are aligned by name into one layout, checked
against the scoring-request contract, and decided in one plan: card rows
with their own anonymised features and the constant context (they share one
placeholder customer, so history would put the whole card table in one
window partition), transaction rows with stored features and point-in-time
history. Rows that fail the contract stay in the output as ``api_error``.

``score_external`` keeps the option of an outside scorer: a caller-supplied
function applied to Arrow batches per partition at a fixed concurrency.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk import config
from txrisk.config import EngineConfig
from txrisk.operators import context as ctxops
from txrisk.operators.decide import decide_rows, history_context
from txrisk.operators.features import V_COLUMNS
from txrisk.operators.policies import PolicyContext
from txrisk.operators.quality import apply_defaults, error_list, transaction_checks
from txrisk.operators.reports import first_n_per_group

RESULT_COLUMNS = ["transaction_id", "dataset_source", "scenario_type", "label", "decision", "risk_score",
                  "risk_level", "llm_used", "latency_ms", "reasons"]

RESULT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("dataset_source", T.StringType()),
    T.StructField("scenario_type", T.StringType()), T.StructField("label", T.IntegerType()),
    T.StructField("decision", T.StringType()), T.StructField("risk_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()), T.StructField("llm_used", T.BooleanType()),
    T.StructField("latency_ms", T.DoubleType()), T.StructField("reasons", T.StringType()),
])

ALIGNED = ["transaction_id", "customer_id", "merchant_id", "amount", "currency", "country", "channel",
           "device_id", "transaction_timestamp", "label", "scenario_type", "dataset_source",
           "normalised_amount", "own_features", "is_card"]


def align_card_rows(card_gold: DataFrame) -> DataFrame:
    """Card gold rows in the aligned layout, with fillers for the absent columns."""
    names = F.array(*[F.lit(c) for c in V_COLUMNS])
    values = F.array(*[F.col(c) for c in V_COLUMNS])
    return card_gold.select(
        "transaction_id", F.lit("unknown").alias("customer_id"), F.lit("unknown").alias("merchant_id"),
        F.col("Amount").alias("amount"), F.lit("EUR").alias("currency"), F.lit("US").alias("country"),
        F.lit("online").alias("channel"), F.lit(None).cast("string").alias("device_id"),
        "transaction_timestamp", "label", F.lit(None).cast("string").alias("scenario_type"),
        "dataset_source", "normalised_amount", F.map_from_arrays(names, values).alias("own_features"),
        F.lit(True).alias("is_card"))


def align_transaction_rows(txn_gold: DataFrame) -> DataFrame:
    return txn_gold.select(
        *[c for c in ALIGNED if c not in ("own_features", "is_card")],
        F.create_map().cast("map<string,double>").alias("own_features"), F.lit(False).alias("is_card"))


def union_sources(card_gold: DataFrame, txn_gold: DataFrame) -> DataFrame:
    """Both gold tables aligned by name; duplicates kept."""
    return align_card_rows(card_gold).unionByName(align_transaction_rows(txn_gold))


def replay(card_gold: DataFrame, txn_gold: DataFrame, feature_store: DataFrame,
           cfg: EngineConfig = config.DEFAULT_ENGINE) -> DataFrame:
    """One result row per gold row: the decision, or ``api_error`` when the row is invalid."""
    rows = union_sources(card_gold, txn_gold)
    checks = transaction_checks(rows, allow_refunds=True, ts=F.col("transaction_timestamp"))
    rows = rows.withColumn("_errors", error_list(checks))
    out_cols = [F.col(c).alias(f"out_{c}") for c in ("dataset_source", "scenario_type", "label")]
    rows = rows.select("*", *out_cols)
    valid = apply_defaults(rows.filter(F.size("_errors") == 0))

    cards = valid.filter("is_card").withColumn("features", F.col("own_features"))
    card_decided = decide_rows(cards, PolicyContext.stub(), cfg)

    txns, pctx = history_context(valid.filter(~F.col("is_card")).drop("own_features"))
    txn_decided = decide_rows(ctxops.attach_features(txns, feature_store), pctx, cfg)  # maps join last, so no other join moves them

    keep = ["transaction_id", "out_dataset_source", "out_scenario_type", "out_label", "is_card", "decision",
            "risk_score", "risk_level", "llm_used", "reasons"]
    decided = card_decided.select(*keep).unionByName(txn_decided.select(*keep)).withColumn(
        "reasons", F.to_json("reasons"))
    rejected = rows.filter(F.size("_errors") > 0).select(
        "transaction_id", "out_dataset_source", "out_scenario_type", "out_label", "is_card",
        F.lit("api_error").alias("decision"), F.lit(0.0).alias("risk_score"), F.lit("unknown").alias("risk_level"),
        F.lit(False).alias("llm_used"), F.to_json("_errors").alias("reasons"))
    both = decided.unionByName(rejected)
    return both.select(
        "transaction_id", F.col("out_dataset_source").alias("dataset_source"),
        F.when(F.col("is_card"), F.lit("unknown")).otherwise(F.col("out_scenario_type")).alias("scenario_type"),
        F.col("out_label").alias("label"), "decision", "risk_score", "risk_level", "llm_used",
        F.lit(0.0).alias("latency_ms"), "reasons")


def sample_rows(card_gold: DataFrame, txn_gold: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` rows with the smallest (id, time, amount) per dataset source."""
    cards = card_gold.select("dataset_source", "transaction_id", "transaction_timestamp",
                             F.col("Amount").alias("amount"), "label")
    txns = txn_gold.select("dataset_source", "transaction_id", "transaction_timestamp", "amount", "label")
    both = cards.unionByName(txns)
    return first_n_per_group(both, "dataset_source", ["transaction_id", "transaction_timestamp", "amount"], n)


Scorer = Callable[[dict], dict]


REQUEST_COLUMNS = ["transaction_id", "amount", "country", "channel", "device_id", "label", "dataset_source",
                   "scenario_type"]
ANSWER = "decision string, risk_score double, risk_level string, llm_used boolean, reasons array<string>, error string"


def call_scorer(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """Ask ``scorer`` about every row; add its raw answer (JSON), the failure text and the call's time."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            calls = []
            for request in batch.to_dict("records"):
                began, answer, failure = time.perf_counter(), None, None
                try:
                    answer = json.dumps(scorer(request))
                except Exception as problem:  # a failed call is a result, not a failed job
                    failure = f"{type(problem).__name__}: {problem}"
                calls.append((answer, failure, 1000 * (time.perf_counter() - began)))
            yield batch.assign(**dict(zip(("answer", "failure", "latency_ms"), map(list, zip(*calls)))))

    asked = rows.select(*REQUEST_COLUMNS)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema)
    return asked.mapInPandas(ask, f"{schema}, answer string, failure string, latency_ms double")


def score_external(rows: DataFrame, scorer: Scorer, concurrency: int | None = None) -> DataFrame:
    """Score every row with an outside scorer, ``concurrency`` calls at a time (default: one per task).

    A scorer takes a request (``REQUEST_COLUMNS``) and returns a dict with the
    fields of ``ANSWER``. One that holds ``error`` counts as refused
    (``api_error``), an exception as ``request_failed``.
    """
    called = call_scorer(rows.repartition(concurrency) if concurrency else rows, scorer)
    said = called.withColumn("_a", F.from_json("answer", ANSWER))
    outcome = F.when(F.col("failure").isNotNull(), "request_failed").when(F.col("_a.error").isNotNull(), "api_error")
    answered = outcome.isNull()
    value = lambda name, default: F.when(answered, F.coalesce(F.col(f"_a.{name}"), F.lit(default))).otherwise(F.lit(default))
    columns = {
        "decision": F.coalesce(outcome, F.col("_a.decision"), F.lit("error")),
        "risk_score": value("risk_score", 0.0), "risk_level": value("risk_level", "unknown"),
        "llm_used": value("llm_used", False),
        "reasons": F.coalesce("failure", "_a.error", F.to_json("_a.reasons"), F.lit("[]")),
    }
    return said.select(*[columns.get(c, F.col(c)).alias(c) for c in RESULT_COLUMNS])
