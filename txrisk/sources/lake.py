"""Writing and reading the engine's own tables in the lake.

Tables are Parquet folders, compressed with Zstandard because ids and texts
fill most of them. ``write_table`` publishes a new version of a table
in a folder of its own, so a frame that still reads an earlier version stays
valid whatever runs meanwhile; ``read_latest`` reads the newest version.
``append_table`` adds rows and admits new columns, which readers merge. Where a
job needs written rows again it reads its own version back, which also cuts the
lineage of long plans. ``superseded_versions`` lists the versions the owner of the lake may delete.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import Lake


def lake_for(spark: SparkSession, tables_dir: str) -> Lake:
    """The lake of the jobs that read ``tables_dir``: one namespace per input set."""
    base = Lake.for_session(spark)
    name = os.path.basename(tables_dir.rstrip("/")) or "inputs"
    digest = hashlib.sha256(os.path.abspath(tables_dir).encode()).hexdigest()[:8]
    return Lake(f"{base.root}/{name}-{digest}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``path``; return the version's folder."""
    version = f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the finished versions of the table at ``path``, oldest first; none if there is no table."""
    if not table_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(str(f.getPath()) for f in fs.listStatus(jpath))
    return [v for v in versions if table_exists(spark, f"{v}/_SUCCESS")]


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the table at ``path``."""
    return spark.read.parquet(finished_versions(spark, path)[-1])


def superseded_versions(spark: SparkSession, path: str, keep: int = 2, min_age: dt.timedelta = dt.timedelta(days=1)) -> list[str]:
    """Versions that the owner of the lake may delete: all but the newest ``keep`` that a newer one replaced ``min_age`` ago.

    A reader holds the version that was newest when it started, so ``min_age`` must exceed the longest job.
    """
    versions = finished_versions(spark, path)
    written = [int(v.rsplit("/v", 1)[1].split("-")[0]) for v in versions]  # nanoseconds
    oldest_reader = time.time_ns() - int(min_age.total_seconds() * 1e9)
    return [v for v, replaced in zip(versions[:-keep], written[1:]) if replaced <= oldest_reader]


def inputs_fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A digest of the files at ``paths`` (name, size, time of change) and of ``settings``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(F.count("h"), F.sum("h")).first()
    return hashlib.sha256(repr((*found, *settings)).encode()).hexdigest()[:16]


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path`` (created when absent)."""
    writer = df.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake table, merging the schemas of appended parts."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the written rows."""
    return df.sparkSession.read.parquet(write_table(df, path, partition_by))
