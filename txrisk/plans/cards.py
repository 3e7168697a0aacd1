"""Jobs over the anonymised card rows: load check, bronze, silver, gold and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import features as feat
from txrisk.operators import reports as rep
from txrisk.operators.quality import expect_min_rows, expect_not_null, key_collisions, null_profile
from txrisk.schemas import CARD_SCHEMA
from txrisk.session import table_path
from txrisk.sources import lake as lk
from txrisk.sources.files import read_card_csv
from txrisk.sources.tables import read_input

log = logging.getLogger(__name__)

DEFAULT_MIN_CARD_ROWS = 280_000


def card_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "card_raw")


def card_layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(bronze, silver, gold) of the card rows, built lazily and not written."""
    bronze = feat.card_bronze(card_rows(spark, tables_dir), table_path(tables_dir, "card_raw"))
    silver = feat.card_silver(bronze)
    return bronze, silver, feat.card_gold(silver)


def card_gold_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_layers(spark, tables_dir)[2]


def card_load_check_job(spark: SparkSession, tables_dir: str, min_rows: int = DEFAULT_MIN_CARD_ROWS) -> DataFrame:
    """Rows per class of the card table; fails unless it has more than ``min_rows`` rows."""
    rows = card_rows(spark, tables_dir)
    expect_min_rows(rows, min_rows)
    return rep.class_distribution(rows, "Class")


def card_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the card bronze table partitioned by date; report per-date totals after the write."""
    lake = lk.lake_for(spark, tables_dir)
    bronze = feat.card_bronze(card_rows(spark, tables_dir), table_path(tables_dir, "card_raw"))
    path = lake.path("bronze", "cards")
    written = lk.write_and_read(bronze, path, ["transaction_date"])
    lk.write_table(rep.daily_volume(written, "Class"), lake.path("reports", "card_bronze_daily_volume"))
    return written.select(*feat.CARD_BRONZE_COLUMNS)


def card_csv_load_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load headed card CSV files into the bronze table; lines that do not fit go to the quarantine."""
    lake = lk.lake_for(spark, csv_dir)
    accepted, rejected = read_card_csv(spark, csv_dir)
    lk.write_table(rejected, lake.path("quarantine", "card_lines"))
    bronze = feat.card_bronze(accepted, csv_dir).hint("rebalance", "transaction_date")
    return lk.write_and_read(bronze, lake.path("bronze", "cards"), ["transaction_date"]).select(*CARD_SCHEMA.fieldNames())


def card_silver_from_bronze(spark: SparkSession, bronze: DataFrame, lake) -> DataFrame:
    """Check and clean bronze rows into the written silver table.

    One aggregate pass yields the required-column null counts (the job
    fails on any), the null profile of the V columns, the dropped-row count
    and the amount statistics of the kept rows.
    """
    row = bronze.agg(*feat.card_quality_aggregates()).first()
    expect_not_null({c: row[f"null_{c}"] for c in ("Time", "Amount", "Class")})
    profile = {c: row[c] for c in feat.V_COLUMNS}
    log.info("card null profile: %s (total %d); rows dropped: %d of %d", profile, sum(profile.values()),
             row["rows_dropped"], row["rows_in"])
    silver = feat.card_silver(bronze, row["_mean"], row["_sd"])
    written = lk.write_and_read(silver, lake.path("silver", "cards"))
    lk.write_table(rep.silver_profile(written), lake.path("reports", "card_silver_profile"))
    return written


def card_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze then silver card tables, both written; returns silver."""
    lake = lk.lake_for(spark, tables_dir)
    bronze = card_bronze_job(spark, tables_dir)
    return card_silver_from_bronze(spark, bronze, lake).select(*feat.CARD_SILVER_COLUMNS)


def card_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold card tables, all written; reports id collisions and a profile."""
    lake = lk.lake_for(spark, tables_dir)
    silver = card_silver_from_bronze(spark, card_bronze_job(spark, tables_dir), lake)
    gold = lk.write_and_read(feat.card_gold(silver), lake.path("gold", "cards"))
    collisions = key_collisions(gold).first()
    log.info("card ids: %d rows, %d distinct, %d collisions", collisions["total_rows"],
             collisions["distinct_ids"], collisions["collisions"])
    lk.write_table(rep.gold_profile(gold), lake.path("reports", "card_gold_profile"))
    return gold.select(*feat.CARD_GOLD_COLUMNS)


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of each V column of the raw card rows, plus their total."""
    return null_profile(card_rows(spark, tables_dir), feat.V_COLUMNS)


def key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, distinct surrogate ids and collisions of the card gold rows."""
    return key_collisions(card_gold_frame(spark, tables_dir))


def fraud_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.fraud_rate(card_gold_frame(spark, tables_dir))


def amount_stats_by_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.amount_stats_by_label(card_gold_frame(spark, tables_dir))


def hourly_fraud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.hourly_fraud(card_gold_frame(spark, tables_dir))


def daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.daily_volume(card_gold_frame(spark, tables_dir))


def approx_amount_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_amount_median(card_gold_frame(spark, tables_dir))


