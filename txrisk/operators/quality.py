"""Data contracts: row checks, validation with error codes, profiles and PII hashing.

Validation never drops a row silently: each row gets the ordered list of the
codes it fails (``errors``) and ``is_valid``; callers split valid rows from
the quarantine with a filter. All checks are column expressions evaluated in
one projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions.time import parse_iso_utc


class DataContractError(RuntimeError):
    """Raised when a table fails a check that must stop the job."""


def error_list(checks: list[tuple[str, Column]]) -> Column:
    """Ordered codes of the checks whose condition holds (null counts as false)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks
    ]))


def _not_in(col: Column, values: tuple[str, ...] | tuple[int, ...]) -> Column:
    return col.isNotNull() & ~col.isin(*values)


def transaction_checks(df: DataFrame, allow_refunds: bool = False,
                       ts: Column | None = None) -> list[tuple[str, Column]]:
    """The scoring-request contract as (code, failing condition) pairs, in order.

    Matching is exact: case and blanks count and nothing is trimmed.
    Channel is not checked; a null currency is allowed (it defaults to EUR).
    """
    amount = F.col("amount")
    ts = parse_iso_utc(F.col("timestamp")) if ts is None else ts
    checks = [
        ("missing_transaction_id", F.col("transaction_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_merchant_id", F.col("merchant_id").isNull()),
        ("missing_amount", amount.isNull() | F.isnan(amount)),
    ]
    if not allow_refunds:
        checks.append(("negative_amount", amount < 0))
    checks += [
        ("missing_country", F.col("country").isNull()),
        ("long_country", F.length("country") > 3),
        ("long_currency", F.length("currency") > 3),
        ("bad_label", _not_in(F.col("label"), (0, 1))),
        ("bad_source", _not_in(F.col("dataset_source"), config.DATASET_SOURCES)),
        ("bad_scenario", _not_in(F.col("scenario_type"), config.SCENARIOS)),
        ("bad_timestamp", ts.isNull()),
    ]
    return checks


def validate_transactions(df: DataFrame, allow_refunds: bool = False,
                          ts: Column | None = None) -> DataFrame:
    """Add ``errors`` (ordered failing codes) and ``is_valid`` to raw transactions."""
    return (df.withColumn("errors", error_list(transaction_checks(df, allow_refunds, ts)))
              .withColumn("is_valid", F.size("errors") == 0))


def apply_defaults(df: DataFrame) -> DataFrame:
    """Fill the request defaults: currency EUR, channel online, source live."""
    return df.withColumns({
        "currency": F.coalesce("currency", F.lit(config.DEFAULT_CURRENCY)),
        "channel": F.coalesce("channel", F.lit(config.DEFAULT_CHANNEL)),
        "dataset_source": F.coalesce("dataset_source", F.lit(config.DEFAULT_SOURCE)),
    })


def expect_min_rows(df: DataFrame, min_rows: int) -> int:
    """Row count of ``df``; raises unless it exceeds ``min_rows``."""
    n = df.count()
    if n <= min_rows:
        raise DataContractError(f"expected more than {min_rows} rows, found {n}")
    return n


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Aggregate expressions counting nulls (not NaN) per column."""
    return {c: F.count_if(F.col(c).isNull()) for c in columns}


def expect_not_null(counts: dict[str, int]) -> None:
    """Raise when any of the given null counts is positive."""
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise DataContractError(f"null values in required columns: {bad}")


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with its null count, plus a 'total' row; one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    wide = wide.withColumn("total", reduce(lambda a, b: a + b, [F.col(c) for c in columns]))
    names = list(columns) + ["total"]
    return wide.unpivot([], names, "column", "null_count").select(
        "column", F.col("null_count").cast("long"))


def incomplete(columns: list[str]) -> Column:
    """True when any of ``columns`` is null or NaN."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() | F.isnan(F.col(c)) for c in columns])


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value in every one of ``columns`` (NaN counts as missing)."""
    return df.filter(~incomplete(columns))


def key_collisions(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Total rows, distinct keys and their difference; removes nothing."""
    return (df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("distinct_ids"))
              .withColumn("collisions", F.col("total_rows") - F.col("distinct_ids")))


def audit_event_checks() -> list[tuple[str, Column]]:
    """The audit-event record contract as (code, failing condition) pairs, in order."""
    score = F.col("risk_score")
    return [
        ("missing_trace_id", F.col("trace_id").isNull()),
        ("missing_transaction_id", F.col("transaction_id").isNull()),
        ("missing_agent_name", F.col("agent_name").isNull()),
        ("missing_action", F.col("action").isNull()),
        ("bad_decision", _not_in(F.col("decision"), config.DECISIONS)),
        ("bad_risk_score", score.isNotNull() & ((score < 0) | (score > 1))),
        ("bad_latency", F.col("latency_ms") < 0),
        ("bad_policy_result", _not_in(F.col("policy_result"), config.POLICY_VERDICTS)),
        ("bad_source", _not_in(F.col("dataset_source"), config.DATASET_SOURCES)),
        ("bad_scenario", _not_in(F.col("scenario_type"), config.SCENARIOS)),
        ("bad_timestamp", F.col("event_time").isNull()),
    ]


def validate_records(events: DataFrame) -> DataFrame:
    """Add ``errors`` and ``is_valid`` to parsed audit events."""
    return (events.withColumn("errors", error_list(audit_event_checks()))
                  .withColumn("is_valid", F.size("errors") == 0))


def pseudonymise(df: DataFrame, salt: str, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by the hex SHA-256 of ``salt + '|' + value``; null stays null."""
    return df.withColumns({
        c: F.sha2(F.concat(F.lit(salt), F.lit("|"), F.col(c)), 256) for c in columns
    })
