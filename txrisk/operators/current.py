"""The current transaction table: re-deliveries removed, later corrections applied.

The store keeps, for each delivered file, its distinct rows with their first place and
number. A file already in the store is not added again, so taking in the same files
changes nothing; a file replaced under its name counts as a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txrisk.sources import lake as lk

FILE = ["file_path", "file_modification_time"]


def deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Transaction rows at ``path`` with the file they came in and their place there."""
    place = [F.col(f"_metadata.{name}") for name in [*FILE, "row_index"]]
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path).select(*TRANSACTION_COLUMNS, *place)


def merge_deliveries(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Add the files of ``rows`` that the store does not hold; return the store."""
    if lk.table_exists(spark, store):
        rows = rows.join(lk.read_table(spark, store).select(*FILE).distinct(), FILE, "left_anti")
    fresh = rows.groupBy(*TRANSACTION_COLUMNS, *FILE).agg(F.min("row_index").alias("first_row"), F.count(F.lit(1)).alias("n_rows"))
    lk.append_table(fresh, store)
    return lk.read_table(spark, store)


def current_transactions(store: DataFrame) -> DataFrame:
    """One row per transaction id: the version that first appeared last, with counts of versions and deliveries."""
    versions = store.repartition("transaction_id").groupBy(*TRANSACTION_COLUMNS).agg(
        F.min(F.struct(*FILE, "first_row")).alias("_first"), F.sum("n_rows").alias("_n"))
    latest = versions.groupBy("transaction_id").agg(
        F.max_by(F.struct(*[c for c in TRANSACTION_COLUMNS if c != "transaction_id"]), "_first").alias("_v"),
        F.count(F.lit(1)).alias("n_versions"), F.sum("_n").alias("n_deliveries"))
    return latest.select("transaction_id", "_v.*", "n_versions", "n_deliveries").select(
        *TRANSACTION_COLUMNS, "n_versions", "n_deliveries")
