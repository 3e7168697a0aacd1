"""Session settings the engine relies on, and where its tables live.

All time arithmetic in the engine is UTC. Jobs pin the session time zone to
UTC before they build plans, so day and hour boundaries never depend on the
machine that runs the driver. They also lower the limit on the size of generated
methods: the JVM never compiles one over 8,000 bytes, and the scoring rules, run
as one such method, take more than twice as long.

Tables the jobs write go under a *lake* root. The root is taken from the
session setting ``spark.txrisk.lake`` when present, else it is a ``txrisk``
folder inside ``spark.sql.warehouse.dir``. On a cluster both point at shared
storage. Lineage cuts use ``DataFrame.checkpoint()`` under the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAKE_SETTING = "spark.txrisk.lake"
CHECKPOINT_SETTING = "spark.checkpoint.dir"

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
LARGEST_COMPILED_METHOD = 8000

# Settings a job relies on for correct and scalable plans.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def pin_settings(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep generated methods small enough to be compiled; returns the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if int(spark.conf.get(METHOD_LIMIT_SETTING)) > LARGEST_COMPILED_METHOD:
        spark.conf.set(METHOD_LIMIT_SETTING, str(LARGEST_COMPILED_METHOD))
    return spark


def build_session(app_name: str = "txrisk", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return pin_settings(builder.getOrCreate())


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, named by ``spark.checkpoint.dir``.

    Where the setting is missing, a session on one machine gets a temporary
    folder; on a cluster the executors could not see it, so that is an error.
    """
    named = spark.conf.get(CHECKPOINT_SETTING, None)
    if named:
        return named
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-checkpoints-"))
    return context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    folder = checkpoint_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class Lake:
    """Locations of the tables the engine writes, by layer and name."""

    root: str

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Lake":
        root = spark.conf.get(LAKE_SETTING, None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/txrisk"
        return cls(root.rstrip("/"))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table ``name`` stored as Parquet in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
