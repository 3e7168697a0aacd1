"""Jobs over decided transactions: losses per attack, likely compromise points, differences between decision runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk import __version__, config
from txrisk.operators import attacks
from txrisk.operators import decide as dec
from txrisk.plans.transactions import checked_rows, decisions, valid_rows
from txrisk.session import table_path
from txrisk.sources import lake as lk
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW

RUN_COLUMNS = ["transaction_id", "scenario_type", "label", "amount", "decision", SOURCE_FILE, SOURCE_ROW]


def attack_losses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much money each attack took before the decisions first stopped a charge."""
    decided, _ = decisions(spark, tables_dir)
    written = lk.write_and_read(decided.drop("features", "reasons", "policy_results"), lk.lake_for(spark, tables_dir).path("gold", "decisions_for_losses"))
    return attacks.attack_losses(written)


def compromise_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose customers suffer fraud soon afterwards more often than others."""
    return attacks.compromise_points(valid_rows(spark, tables_dir))


def stored_run(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored decisions of a run over the present inputs: ``service`` (the deployed wiring) or ``cascade``; decides only if there are none."""
    inputs = [table_path(tables_dir, t) for t in ("txn_raw", "feature_loads")]
    fingerprint = lk.inputs_fingerprint(spark, inputs, __version__, config.DEFAULT_ENGINE)
    path = lk.lake_for(spark, tables_dir).path("results", f"decision_runs/{name}/{fingerprint}")
    if lk.finished_versions(spark, path):
        return lk.read_latest(spark, path)
    if name == "service":
        decided = dec.decide_stub_valid(checked_rows(spark, tables_dir, allow_refunds=False)[0])
    else:
        decided, _ = decisions(spark, tables_dir)
    return lk.write_and_read(decided.select(*RUN_COLUMNS), path)


def decision_changes_job(spark: SparkSession, tables_dir: str, before: str = "service", after: str = "cascade") -> DataFrame:
    """Which transactions two stored decision runs decide differently, with the money and fraud involved."""
    return attacks.decision_changes(stored_run(spark, tables_dir, before), stored_run(spark, tables_dir, after))
