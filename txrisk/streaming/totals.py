"""Daily transaction totals kept current while files stream in.

What counts is the current row of each transaction: of its distinct rows, the one
that first arrived last. A micro-batch looks up the transactions it changes, and
adds the difference between their new and old rows to the totals. So a correction
takes its old values out again, on whatever day they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions.time import parse_iso_utc, utc_date
from txrisk.schemas import TRANSACTION_COLUMNS
from txrisk.sources import lake as lk
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW
from txrisk.streaming.jobs import BATCH, run_available, stream_input, write_batch

TOTALS = ["transactions", "fraud", "charged", "refunded"]


def versions(rows: DataFrame) -> DataFrame:
    """Distinct rows of each transaction with the place of their first arrival and what they count for."""
    time, amount = parse_iso_utc(F.col("timestamp")), F.col("amount")
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    content = F.sha2(F.to_json(F.struct(*TRANSACTION_COLUMNS)), 256)
    day = F.when(finite, utc_date(time))
    currency = F.coalesce(F.upper(F.trim("currency")), F.lit(config.DEFAULT_CURRENCY))
    return rows.groupBy("transaction_id", content.alias("version")).agg(
        F.min(F.struct(SOURCE_FILE, SOURCE_ROW)).alias("first"),
        F.any_value(F.struct(day.alias("transaction_date"), currency.alias("currency"), "amount", "label")).alias("row"))


def counted(rows: DataFrame, sign: int) -> DataFrame:
    """Daily totals of the current rows in the column ``row``, added or taken out."""
    amount = F.col("row.amount")
    return rows.filter("row.transaction_date IS NOT NULL").groupBy("row.transaction_date", "row.currency").agg(
        (F.count(F.lit(1)) * sign).alias("transactions"), (F.count_if(F.col("row.label") == 1) * sign).alias("fraud"),
        (F.sum(F.greatest(amount, F.lit(0.0))) * sign).alias("charged"), (F.sum(F.greatest(-amount, F.lit(0.0))) * sign).alias("refunded"))


def changes(spark: SparkSession, fresh: DataFrame, known: DataFrame | None) -> DataFrame:
    """How the totals change when the versions ``fresh`` arrive after those in ``known``."""
    after = fresh.groupBy("transaction_id").agg(F.max_by("row", "first").alias("row"))
    if known is None:
        return counted(after, 1)
    before = known.join(after.select("transaction_id"), "transaction_id", "left_semi")
    before = before.groupBy("transaction_id").agg(F.max_by("row", F.struct(BATCH, "first")).alias("row"))
    return counted(after, 1).unionByName(counted(before, -1))


def daily_totals_stream_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Transactions, fraud and amounts per day and currency over everything that has arrived."""
    lake = lk.lake_for(spark, tables_dir)
    versions_path, changes_path = lake.path("stream", "transaction_versions"), lake.path("stream", "daily_total_changes")

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived, known = versions(batch), None
        if lk.table_exists(spark, versions_path):
            known = lk.read_table(spark, versions_path).filter(F.col(BATCH) < batch_id)
            arrived = arrived.join(known, ["transaction_id", "version"], "left_anti")
        write_batch(arrived, batch_id, versions_path)
        fresh = lk.read_table(spark, versions_path).filter(F.col(BATCH) == batch_id)
        write_batch(changes(spark, fresh, known), batch_id, changes_path)

    source = stream_input(spark, tables_dir, "txn_raw", **({"files_per_batch": files_per_batch} if files_per_batch else {}))
    run_available(source.writeStream.foreachBatch(process).option("checkpointLocation", lake.path("_checkpoints", "daily_totals"))
                        .trigger(availableNow=True).start())
    totals = lk.read_table(spark, changes_path).groupBy("transaction_date", "currency").agg(*[F.sum(c).alias(c) for c in TOTALS])
    return totals.filter("transactions > 0")
