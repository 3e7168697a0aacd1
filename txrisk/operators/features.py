"""Layered feature tables: raw → bronze → silver → gold, for cards and transactions.

Each layer is a pure ``DataFrame → DataFrame`` function; writing a layer is the
caller's choice. Whole-table statistics (mean and sample deviation of the
amount) are one aggregate joined back as a broadcast single row, so the
statistics pass and the projection both stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions.ids import sha256_hex
from txrisk.functions.time import parse_iso_utc, utc_date, utc_hour
from txrisk.operators.quality import incomplete

V_COLUMNS = list(config.CARD_FEATURES)


def guarded_deviation(sd: Column) -> Column:
    """Sample deviation, with null or zero replaced by 1."""
    return F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)


def amount_stats(df: DataFrame, value: str) -> DataFrame:
    """One row: mean and sample deviation of ``value``."""
    return df.agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))


def with_zscore(df: DataFrame, value: str, out: str, stats: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = (value - mean) / sample deviation over all rows of ``df``.

    ``stats`` may hold precomputed ``_mean`` and ``_sd``; it is a single row,
    so broadcasting it is bounded whatever the table size.
    """
    stats = amount_stats(df, value) if stats is None else stats
    return (df.crossJoin(F.broadcast(stats))
              .withColumn(out, (F.col(value) - F.col("_mean")) / guarded_deviation(F.col("_sd")))
              .drop("_mean", "_sd"))


# --- transactions -----------------------------------------------------------

TRANSACTION_BRONZE_COLUMNS = [
    "transaction_id", "customer_id", "merchant_id", "amount", "currency", "country", "channel",
    "device_id", "label", "scenario_type", "dataset_source", "transaction_timestamp",
    "transaction_date", "ingestion_timestamp", "source_file",
]

TRANSACTION_GOLD_COLUMNS = [
    "transaction_id", "customer_id", "merchant_id", "amount", "normalised_amount", "log_amount",
    "currency", "country", "channel", "device_id", "transaction_date", "transaction_timestamp",
    "hour_of_day", "features", "label", "scenario_type", "dataset_source",
]


def parse_event_time(df: DataFrame) -> DataFrame:
    """Replace the ISO text ``timestamp`` by ``transaction_timestamp`` and its UTC date."""
    ts = parse_iso_utc(F.col("timestamp"))
    return (df.withColumn("transaction_timestamp", ts)
              .withColumn("transaction_date", utc_date(F.col("transaction_timestamp")))
              .drop("timestamp"))


def add_lineage(df: DataFrame, source_file: Column | str) -> DataFrame:
    """Ingestion time and source file of each row."""
    src = F.lit(source_file) if isinstance(source_file, str) else source_file
    return df.withColumn("ingestion_timestamp", F.current_timestamp()).withColumn("source_file", src)


def transaction_bronze(raw: DataFrame, source_file: Column | str) -> DataFrame:
    """Every raw row with its time parsed, its date and lineage; values unchanged."""
    extra = [c for c in raw.columns if c.startswith("_src_")]
    return add_lineage(parse_event_time(raw), source_file).select(*TRANSACTION_BRONZE_COLUMNS, *extra)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def transaction_gold(bronze: DataFrame) -> DataFrame:
    """Gold features of bronze rows with a finite amount and a parsed time."""
    rows = bronze.filter(finite(F.col("amount")) & F.col("transaction_timestamp").isNotNull())
    gold = with_zscore(rows, "amount", "normalised_amount")
    gold = gold.withColumns({
        "log_amount": F.log1p(F.abs("amount")),
        "hour_of_day": utc_hour(F.col("transaction_timestamp")),
    })
    gold = gold.withColumn("features", F.array(
        F.col("amount"), F.col("normalised_amount"), F.col("log_amount"),
        F.col("hour_of_day").cast("double")))
    extra = [c for c in bronze.columns if c.startswith("_src_")]
    return gold.select(*TRANSACTION_GOLD_COLUMNS, *extra)


# --- cards -------------------------------------------------------------------

CARD_RAW_COLUMNS = ["Time", *V_COLUMNS, "Amount", "Class"]
CARD_BRONZE_COLUMNS = CARD_RAW_COLUMNS + [
    "transaction_date", "transaction_timestamp", "ingestion_timestamp", "source_file", "dataset_source",
]
CARD_SILVER_COLUMNS = ["Time", *V_COLUMNS, "Amount", "transaction_date", "transaction_timestamp",
                       "ingestion_timestamp", "source_file", "dataset_source", "label",
                       "normalised_amount", "log_amount", "hour_of_day"]
CARD_GOLD_COLUMNS = ["transaction_id", "transaction_date", "transaction_timestamp", "Time", "Amount",
                     "normalised_amount", "log_amount", "hour_of_day", *V_COLUMNS, "features",
                     "label", "dataset_source"]


def card_event_time(time_offset: Column) -> Column:
    """2013-09-01 00:00:00 UTC plus the whole seconds of the offset."""
    return F.timestamp_seconds(F.lit(config.CARD_EPOCH_SECONDS) + time_offset.cast("long"))


def card_bronze(raw: DataFrame, source_file: Column | str) -> DataFrame:
    """Raw card rows with event time, date, lineage and source tag."""
    ts = card_event_time(F.col("Time"))
    df = raw.withColumn("transaction_timestamp", ts)
    df = df.withColumn("transaction_date", utc_date(F.col("transaction_timestamp")))
    df = add_lineage(df, source_file).withColumn("dataset_source", F.lit("kaggle"))
    return df.select(*CARD_BRONZE_COLUMNS)


def card_quality_aggregates() -> list[Column]:
    """One-pass checks before silver: required-column nulls, V nulls, drops, kept stats."""
    keep = ~incomplete(V_COLUMNS)
    return ([F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("Time", "Amount", "Class")]
            + [F.count_if(F.col(c).isNull()).alias(c) for c in V_COLUMNS]
            + [F.count(F.lit(1)).alias("rows_in"),
               F.count_if(~keep).alias("rows_dropped"),
               F.avg(F.when(keep, F.col("Amount"))).alias("_mean"),
               F.stddev_samp(F.when(keep, F.col("Amount"))).alias("_sd")])


def card_silver(bronze: DataFrame, mean: float | None = None, sd: float | None = None) -> DataFrame:
    """Complete card rows with label, z-scored amount, log amount and hour.

    ``mean`` and ``sd`` may be given when a quality pass already computed
    them over the kept rows; they then enter the plan as literals.
    """
    kept = bronze.filter(~incomplete(V_COLUMNS)).withColumnRenamed("Class", "label")
    if mean is None:
        silver = with_zscore(kept, "Amount", "normalised_amount")
    else:
        scale = 1.0 if sd is None or sd == 0 else float(sd)
        silver = kept.withColumn("normalised_amount", (F.col("Amount") - F.lit(float(mean))) / F.lit(scale))
    silver = silver.withColumns({
        "log_amount": F.log1p(F.col("Amount")),
        "hour_of_day": utc_hour(F.col("transaction_timestamp")),
    })
    return silver.select(*CARD_SILVER_COLUMNS)


def card_surrogate_id() -> Column:
    """SHA-256 of Time, Amount, V1 and V2 as canonical double text joined by '|'."""
    return sha256_hex(*[F.col(c).cast("string") for c in ("Time", "Amount", "V1", "V2")])


def card_gold(silver: DataFrame) -> DataFrame:
    """Surrogate id, 30-value feature array and the fixed 39-column projection."""
    gold = silver.withColumn("transaction_id", card_surrogate_id())
    gold = gold.withColumn("features", F.array(
        *[F.col(c) for c in V_COLUMNS], F.col("normalised_amount"),
        F.col("hour_of_day").cast("double")))
    return gold.withColumn("dataset_source", F.lit("kaggle")).select(*CARD_GOLD_COLUMNS)
