"""Jobs over review cases and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import cases as cs
from txrisk.operators import outcomes
from txrisk.operators import retention as rt
from txrisk.operators.features import parse_event_time
from txrisk.operators.similar import feature_vector, nearest
from txrisk.plans.transactions import decisions, feature_store, raw_transactions
from txrisk.sources import lake as lk
from txrisk.sources.tables import read_input


def create_cases_job(spark: SparkSession, tables_dir: str, decisions_listed: tuple[str, ...] = ("escalate",)) -> DataFrame:
    """Open a case for each listed-decision transaction that has none, appended to the case table.

    Returns the job's cases for this input: those it opened now or on an
    earlier run, never one per transaction twice.
    """
    lake = lk.lake_for(spark, tables_dir)
    path = lake.path("gold", "cases")
    decided, _ = decisions(spark, tables_dir)
    decided = lk.write_and_read(decided, lake.path("gold", "decisions_for_cases"))
    updates = read_input(spark, tables_dir, "case_updates").select("transaction_id")
    existing = updates
    if lk.table_exists(spark, path):
        existing = existing.unionByName(lk.read_table(spark, path).select("transaction_id"))
    fresh = cs.new_cases(decided, existing, decisions_listed)
    lk.append_table(fresh, path)
    mine = decided.filter(F.col("decision").isin(*decisions_listed)).select("transaction_id").distinct()
    return lk.read_table(spark, path).join(mine, "transaction_id", "left_semi").select(*cs.CASE_COLUMNS)


def case_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every case from its updates, written to a new path."""
    lake = lk.lake_for(spark, tables_dir)
    out = cs.case_status(read_input(spark, tables_dir, "case_updates"))
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return lk.write_and_read(out, lake.path("gold", f"case_status/run={stamp}"))


def case_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How review cases ended per analyst, against the transactions' labels."""
    return outcomes.case_outcomes(read_input(spark, tables_dir, "case_updates"), raw_transactions(spark, tables_dir))


def similar_cases_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each unresolved case, the ``k`` resolved cases with the most similar transactions and how they ended."""
    lake = lk.lake_for(spark, tables_dir)
    store = feature_store(spark, tables_dir).select("transaction_id", feature_vector(F.col("features")).alias("vector"))
    cases = outcomes.judged_cases(read_input(spark, tables_dir, "case_updates")).join(store.filter("vector IS NOT NULL"), "transaction_id")
    outcome = F.when(F.col("_outcome.fraud") == 1, "fraud").when(F.col("_outcome.fraud") == 0, "legit")
    cases = lk.write_and_read(cases.select(F.col("case_id").alias("id"), F.col("transaction_id").alias("owner"), "vector", outcome.alias("outcome")),
                              lake.path("gold", "case_vectors"))
    resolved = cases.filter("outcome IS NOT NULL")
    found = nearest(cases.filter("outcome IS NULL"), resolved, k)
    return found.join(resolved.select(F.col("id").alias("neighbour"), "outcome"), "neighbour").select(
        F.col("id").alias("case_id"), "rank", F.col("neighbour").alias("similar_case_id"), "outcome", "distance")


def apply_retention_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Bucket raw transactions and audit lines into keep and archive as of a date (today by default).

    Kept and archived rows are written to new paths (the audit lines
    compacted to few files a day); nothing is removed.
    """
    lake = lk.lake_for(spark, tables_dir)
    when = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    txn = parse_event_time(read_input(spark, tables_dir, "txn_raw"))
    lines = read_input(spark, tables_dir, "audit_lines")
    tx_bucketed = txn.withColumn("bucket", rt.bucket(F.col("transaction_date"), F.date_sub(when, rt.RAW_DAYS)))
    line_date = rt.audit_path_date(F.col("path"))
    au_bucketed = lines.withColumns({
        "record_date": line_date,
        "bucket": rt.bucket(line_date, F.add_months(when, -12 * rt.AUDIT_YEARS))})
    lk.write_table(tx_bucketed, lake.path("retention", "txn_raw"), ["bucket"])
    lk.write_table(au_bucketed.hint("rebalance", "bucket", "record_date"), lake.path("retention", "audit_lines"),
                   ["bucket", "record_date"])
    buckets = rt.transaction_retention(txn, when).unionByName(rt.audit_retention(lines, when))
    return buckets.select(*rt.RETENTION_COLUMNS)
