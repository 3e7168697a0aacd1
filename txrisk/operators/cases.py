"""Review cases: opening cases for escalations and deriving each case's status.

A case's status follows open → under review → resolved (fraud or legit) →
closed. Updates arrive as raw rows with spelling variants; they are
normalised, exact repeats collapse, and each consecutive pair of valid
updates of a case is checked against the allowed steps. The previous update
of each row comes from a range-partitioned lag, so a case with a huge number
of updates is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions.ids import uuid_like
from txrisk.operators.ordering import ordered_lag
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW

CASE_COLUMNS = ["case_id", "transaction_id", "decision", "risk_score", "risk_level", "status", "assigned_to",
                "resolution_notes", "created_at", "updated_at"]

# Order of the statuses along a case's life; both resolutions share a rank.
STATUS_RANK = {"open": 0, "under_review": 1, "resolved_fraud": 2, "resolved_legit": 2, "closed": 3}

# Allowed (previous, next) steps besides staying in the same status.
ALLOWED_STEPS = [("open", "under_review"), ("under_review", "resolved_fraud"),
                 ("under_review", "resolved_legit"), ("resolved_fraud", "closed"), ("resolved_legit", "closed")]


def case_id_of(transaction_id: Column) -> Column:
    """Stable case id of a transaction."""
    return uuid_like(F.lit("case"), transaction_id)


def new_cases(decided: DataFrame, existing_ids: DataFrame, decisions: tuple[str, ...] = ("escalate",),
              now: Column | None = None) -> DataFrame:
    """One open case per listed-decision transaction with no case yet.

    When a transaction id repeats, its last row in table order gives the values.
    """
    when = F.current_timestamp() if now is None else now
    last = (decided.groupBy("transaction_id")
                  .agg(F.max_by(F.struct("decision", "risk_score", "risk_level"),
                                F.struct(SOURCE_FILE, SOURCE_ROW)).alias("_v"))
                   .filter(F.col("_v.decision").isin(*decisions)))
    fresh = last.join(existing_ids.select("transaction_id").distinct(), "transaction_id", "left_anti")
    return fresh.select(
        case_id_of(F.col("transaction_id")).alias("case_id"), "transaction_id", "_v.decision", "_v.risk_score",
        "_v.risk_level", F.lit("open").alias("status"), F.lit(None).cast("string").alias("assigned_to"),
        F.lit(None).cast("string").alias("resolution_notes"), when.alias("created_at"), when.alias("updated_at"))


def normalised_status(status: Column) -> Column:
    """Trimmed, lower-cased status with spaces as underscores; null when not a known status."""
    s = F.regexp_replace(F.lower(F.trim(status)), " ", "_")
    return F.when(s.isin(*config.CASE_STATUSES), s)


def _rank(status: Column) -> Column:
    expr = None
    for name, r in STATUS_RANK.items():
        expr = F.when(status == name, r) if expr is None else expr.when(status == name, r)
    return expr


def with_status(updates: DataFrame) -> DataFrame:
    """Distinct updates with their normalised status ``_s`` (null when invalid) and its ``_rank``."""
    rows = updates.dropDuplicates().withColumn("_s", normalised_status(F.col("status")))
    return rows.withColumn("_rank", _rank(F.col("_s")))


def assigned_analyst() -> Column:
    """Aggregate over a case's updates: the latest analyst named."""
    return F.max_by("assigned_to", F.when(F.col("assigned_to").isNotNull(),
                                          F.struct("updated_at", F.coalesce("_rank", F.lit(-1)))))


def case_status(updates: DataFrame) -> DataFrame:
    """Current status of every case, with counts of updates, invalid updates and illegal steps."""
    rows = with_status(updates)
    valid = rows.filter(F.col("_s").isNotNull())
    allowed = F.lit(False)
    for a, b in ALLOWED_STEPS:
        allowed = allowed | ((F.col("_prev") == a) & (F.col("_s") == b))
    steps = (ordered_lag(valid, "case_id", ["updated_at", "_rank"], "_s", "_prev")
                  .withColumn("_illegal", F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_s")) & ~allowed)
                  .groupBy("case_id")
                  .agg(F.count_if("_illegal").alias("illegal_steps"),
                       F.max_by(F.struct("transaction_id", "_s", "updated_at"),
                                F.struct("updated_at", "_rank")).alias("_last")))
    counts = rows.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_updates"), F.count_if(F.col("_s").isNull()).alias("invalid_updates"),
        assigned_analyst().alias("assigned_to"),
        F.min("transaction_id").alias("_any_txn"))
    out = counts.join(steps, "case_id", "left")
    return out.select(
        "case_id", F.coalesce(F.col("_last.transaction_id"), F.col("_any_txn")).alias("transaction_id"),
        F.col("_last._s").alias("status"), F.col("_last.updated_at").alias("updated_at"), "assigned_to",
        "n_updates", "invalid_updates", F.coalesce(F.col("illegal_steps"), F.lit(0).cast("long")).alias("illegal_steps"))
