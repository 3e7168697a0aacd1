"""Jobs that merge new inputs into the engine's stores and read their current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import context as ctxops
from txrisk.operators import current
from txrisk.session import table_path
from txrisk.sources import lake as lk
from txrisk.sources.stores import COPIES, merge_into_log, with_row_identity
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW, read_input


def _merge(spark: SparkSession, tables_dir: str, table: str, store: str) -> DataFrame:
    lake = lk.lake_for(spark, tables_dir)
    rows = with_row_identity(read_input(spark, tables_dir, table, with_position=True)).drop(SOURCE_FILE, SOURCE_ROW)
    return merge_into_log(spark, lake.path("stores", store), rows)


def feature_store_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feature loads into the feature store; one current map per transaction id."""
    log = _merge(spark, tables_dir, "feature_loads", "feature_loads_log")
    return ctxops.latest_features(log, COPIES)


def profile_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the profile snapshots into the current-profile table; one row per customer."""
    log = _merge(spark, tables_dir, "customer_profiles", "customer_profiles_log")
    return ctxops.latest_profiles(log).select("customer_id", "tx_count_24h", "usual_countries",
                                              "known_devices", "updated_at")


def storable_reply(reply: F.Column) -> F.Column:
    """A reply worth keeping: not null, not empty and not the outage text."""
    return reply.isNotNull() & (reply != "") & (reply != config.OUTAGE_TEXT)


def reply_store(log: DataFrame) -> DataFrame:
    """Current reply per (transaction_id, model): the latest storable one."""
    return (log.filter(storable_reply(F.col("reply")))
               .groupBy("transaction_id", "model")
               .agg(F.max_by(F.struct("reply", "replied_at", "latency_ms"), "replied_at").alias("_r"))
               .select("transaction_id", "model", "_r.reply", "_r.replied_at", "_r.latency_ms"))


def reply_cache_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge review-model replies into the response store, never storing fallbacks."""
    lake = lk.lake_for(spark, tables_dir)
    rows = with_row_identity(read_input(spark, tables_dir, "review_replies", with_position=True))
    rows = rows.filter(storable_reply(F.col("reply"))).drop(SOURCE_FILE, SOURCE_ROW)
    log = merge_into_log(spark, lake.path("stores", "review_replies_log"), rows)
    return reply_store(log)


def current_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly delivered transaction files into the store; one current row per transaction id."""
    store = lk.lake_for(spark, tables_dir).path("stores", "transaction_deliveries")
    rows = current.deliveries(spark, table_path(tables_dir, "txn_raw"))
    return current.current_transactions(current.merge_deliveries(spark, store, rows))
