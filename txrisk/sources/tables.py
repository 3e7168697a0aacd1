"""Readers of the engine's input tables with their declared schemas.

Raw tables can repeat rows exactly, so a row's content is not an identity.
``with_position`` adds the row's place in its source (file path and row index
inside the file): stable across re-runs and task retries, independent of
partitioning, and the meaning of "table order" wherever a job needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk import schemas
from txrisk.session import pin_settings, table_path

SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"

DECLARED = {
    "txn_raw": schemas.TRANSACTION_SCHEMA,
    "card_raw": schemas.CARD_SCHEMA,
    "feature_loads": schemas.FEATURE_LOADS_SCHEMA,
    "customer_profiles": schemas.CUSTOMER_PROFILES_SCHEMA,
    "review_replies": schemas.REVIEW_REPLIES_SCHEMA,
    "review_requests": schemas.REVIEW_REQUESTS_SCHEMA,
    "audit_lines": schemas.AUDIT_LINES_SCHEMA,
    "case_updates": schemas.CASE_UPDATES_SCHEMA,
    "attack_plans": schemas.ATTACK_PLANS_SCHEMA,
    "eval_history": schemas.METRICS_SCHEMA,
}


def read_path(spark: SparkSession, path: str, schema: T.StructType | None = None,
              with_position: bool = False) -> DataFrame:
    """Scan Parquet at ``path`` with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                       F.col("_metadata.row_index").alias(SOURCE_ROW))
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it has fewer partitions than cores.

    A table stored as one file with one row group scans in a single task, and
    everything up to the first shuffle (parsing, validation, writing) would run
    on one core. Large tables have many splits and are returned unchanged, so
    this adds a shuffle only where the input is small.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without RDD access plan the scan as it is
    return df.repartition(cores) if splits < cores else df


def read_input(spark: SparkSession, tables_dir: str, name: str,
               with_position: bool = False) -> DataFrame:
    """Scan the input table ``name`` of ``tables_dir`` with its declared schema."""
    pin_settings(spark)
    return read_path(spark, table_path(tables_dir, name), DECLARED.get(name), with_position)


def table_order(df: DataFrame) -> F.Column:
    """Sort key of a row's place in its source table."""
    return F.struct(F.col(SOURCE_FILE), F.col(SOURCE_ROW))


def row_key(df: DataFrame | None = None) -> F.Column:
    """Unique, stable text key of a source row."""
    return F.concat_ws("#", F.col(SOURCE_FILE), F.col(SOURCE_ROW).cast("string"))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(SOURCE_FILE, SOURCE_ROW)
