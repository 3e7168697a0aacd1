"""Structured Streaming jobs: incremental ingest, customer context state, streaming decisions.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived since its checkpoint and stops, so a scheduler can run it as an
incremental batch. Exactly-once output comes from the file sink's commit log,
or, for ``foreachBatch`` sinks, from writing each micro-batch into its own
``_batch`` partition with dynamic overwrite: a replayed batch replaces its
own earlier attempt and nothing else.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import audit as au
from txrisk.operators import context as ctxops
from txrisk.operators import decide as dec
from txrisk.operators.features import add_lineage, parse_event_time, TRANSACTION_BRONZE_COLUMNS
from txrisk.functions.time import utc_date
from txrisk.operators.policies import PolicyContext
from txrisk.plans.transactions import feature_store
from txrisk.sources import lake as lk
from txrisk.sources.tables import DECLARED, SOURCE_FILE, SOURCE_ROW
from txrisk.session import pin_settings, table_path

BATCH = "_batch"

# Most files of a micro-batch. Rows count as earlier or later by their own time, so how files are grouped does not matter.
FILES_PER_BATCH = 64


def stream_input(spark: SparkSession, tables_dir: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the files of input table ``name`` (a file ``name.parquet`` or a folder of that name)."""
    pin_settings(spark)
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.readStream.schema(DECLARED[name]).option("maxFilesPerTrigger", files_per_batch)
    if os.path.isdir(path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir)
    return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                     F.col("_metadata.row_index").alias(SOURCE_ROW))


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into its own partition; a retry replaces only that partition."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH, *(partition_by or [])).parquet(path))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return lk.read_table(spark, path).drop(BATCH) if lk.table_exists(spark, path) else None


def run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- ingest -----------------------------------------------------------------------------


def transaction_ingest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly arrived raw transaction files to the bronze table; returns the bronze table."""
    lake = lk.lake_for(spark, tables_dir)
    src = stream_input(spark, tables_dir, "txn_raw")
    bronze = add_lineage(parse_event_time(src), F.col(SOURCE_FILE)).select(*TRANSACTION_BRONZE_COLUMNS)
    out = lake.path("bronze", "transactions_stream")
    q = (bronze.writeStream.format("parquet").option("path", out)
               .option("checkpointLocation", lake.path("_checkpoints", "transaction_ingest"))
               .partitionBy("transaction_date").outputMode("append").trigger(availableNow=True).start())
    run_available(q)
    return spark.read.parquet(out).select(*TRANSACTION_BRONZE_COLUMNS)


def audit_ingest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse newly arrived audit lines into the audit table and quarantine; returns the audit table."""
    lake = lk.lake_for(spark, tables_dir)
    events_path = lake.path("silver", "audit_events_stream")
    quarantine_path = lake.path("quarantine", "audit_lines_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        events, quarantine = au.read_audit_log(batch)
        write_batch(events.select(*au.LOG_COLUMNS), batch_id, events_path)
        write_batch(quarantine.drop(SOURCE_FILE, SOURCE_ROW), batch_id, quarantine_path)

    q = (stream_input(spark, tables_dir, "audit_lines").writeStream.foreachBatch(process)
         .option("checkpointLocation", lake.path("_checkpoints", "audit_ingest"))
         .trigger(availableNow=True).start())
    run_available(q)
    return read_batches(spark, events_path).select(*au.LOG_COLUMNS)


# --- customer context as state ---------------------------------------------------------------

# Micro-batches after which the context state is written out whole, so readers need only what came later.
SNAPSHOT_EVERY = 50
CONTEXT_VALUES = {"country": "usual_countries", "device": "known_devices"}


def context_entries(rows: DataFrame) -> DataFrame:
    """What valid rows add to their customers' context: counts per instant, and each country and device seen.

    Columns: ``customer_id, kind`` (time, country or device), ``value, at, n``. An entry never grows: a busy
    customer has more entries, which any number of tasks can hold.
    """
    present = lambda c: F.when(F.col(c) != "", F.col(c))
    entry = lambda kind, value, at: F.struct(F.lit(kind).alias("kind"), value.alias("value"), at.alias("at"))
    none = F.lit(None)
    entries = F.array(entry("time", none.cast("string"), F.col("transaction_timestamp")),
                      entry("country", present("country"), none.cast("timestamp")),
                      entry("device", present("device_id"), none.cast("timestamp")))
    found = rows.select("customer_id", F.inline(entries)).filter("kind = 'time' OR value IS NOT NULL")
    return found.groupBy("customer_id", "kind", "value", "at").agg(F.count(F.lit(1)).alias("n"))


def current_entries(entries: DataFrame) -> DataFrame:
    """The entries that still matter: every value once, and the instants within 24 hours of the customer's latest."""
    merged = entries.groupBy("customer_id", "kind", "value", "at").agg(F.sum("n").alias("n"))
    latest = merged.groupBy(F.col("customer_id").alias("_who")).agg(F.max("at").alias("last_seen"))
    recent = F.col("at").isNull() | (F.col("at") > F.col("last_seen") - F.expr("INTERVAL 24 HOURS"))
    return merged.join(latest, F.col("customer_id").eqNullSafe(F.col("_who"))).filter(recent).drop("_who", "last_seen")


def context_state(spark: SparkSession, entries_path: str, snapshots_path: str, until: int | None = None) -> DataFrame:
    """Current entries after the micro-batch ``until`` (default: the last): the newest snapshot and the batches after it."""
    entries = lk.read_table(spark, entries_path)
    if until is not None:
        entries = entries.filter(F.col(BATCH) <= until)
    if lk.table_exists(spark, snapshots_path):
        snapshots = lk.read_table(spark, snapshots_path)
        usable = snapshots if until is None else snapshots.filter(F.col(BATCH) < until)
        newest = usable.agg(F.max(BATCH)).first()[0]
        if newest is not None:
            entries = entries.filter(F.col(BATCH) > newest).unionByName(snapshots.filter(F.col(BATCH) == newest))
    return current_entries(entries.drop(BATCH))


def context_stream_job(spark: SparkSession, tables_dir: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Keep each customer's context current as valid transactions stream in; returns the final state.

    The state is a table: each micro-batch adds its entries, and from time to time the entries that
    still matter are written as a snapshot.
    """
    lake = lk.lake_for(spark, tables_dir)
    entries_path, snapshots_path = lake.path("stream", "context_entries"), lake.path("stream", "context_snapshots")

    def process(batch: DataFrame, batch_id: int) -> None:
        valid, _ = dec.split_valid(batch)
        write_batch(context_entries(valid), batch_id, entries_path)
        if (batch_id + 1) % snapshot_every == 0:
            write_batch(context_state(spark, entries_path, snapshots_path, batch_id), batch_id, snapshots_path)

    q = (stream_input(spark, tables_dir, "txn_raw").writeStream.foreachBatch(process)
         .option("checkpointLocation", lake.path("_checkpoints", "context_stream"))
         .trigger(availableNow=True).start())
    run_available(q)
    state = context_state(spark, entries_path, snapshots_path)
    lists = {out: F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("value")))) for kind, out in CONTEXT_VALUES.items()}
    return state.groupBy("customer_id").agg(F.max("at").alias("last_seen"), F.sum(F.when(F.col("kind") == "time", F.col("n"))).alias("tx_count_24h"),
                                            *[values.alias(out) for out, values in lists.items()])


# --- streaming decisions ------------------------------------------------------------------------

HISTORY_COLUMNS = ["customer_id", "transaction_timestamp", "country", "device_id"]


def arrived_amounts(spark: SparkSession, tables_dir: str, path: str, cfg: config.EngineConfig) -> tuple[float | None, float]:
    """Mean and deviation of the valid amounts that have arrived, merged from kept statistics and unseen files.

    ``path`` keeps one row per set of files: their latest time of change, number, mean and squared deviations.
    """
    raw = spark.read.schema(DECLARED["txn_raw"]).parquet(table_path(tables_dir, "txn_raw"))
    changed = F.col("_metadata.file_modification_time")
    raw = raw.select("*", changed.alias("_changed"))
    seen = lk.read_table(spark, path).agg(F.max("changed")).first()[0] if lk.table_exists(spark, path) else None
    if seen is not None:
        raw = raw.filter(changed > seen)
    valid, _ = dec.split_valid(raw, allow_refunds=cfg.allow_refunds)
    new = valid.agg(F.max("_changed").alias("changed"), F.count("amount").alias("n"), F.avg("amount").alias("mean"),
                    (F.var_pop("amount") * F.count("amount")).alias("squares"))
    lk.append_table(new.filter("n > 0"), path)
    parts = [r.asDict() for r in lk.read_table(spark, path).collect()]  # a row per run that brought files
    n = sum(p["n"] for p in parts)
    if not n:
        return None, 1.0
    mean = sum(p["mean"] * p["n"] for p in parts) / n
    squares = sum(p["squares"] + p["n"] * (p["mean"] - mean) ** 2 for p in parts)
    return mean, math.sqrt(squares / (n - 1)) if n > 1 and squares > 0 else 1.0


def decide_stream_job(spark: SparkSession, tables_dir: str, cfg: config.EngineConfig = config.DEFAULT_ENGINE) -> DataFrame:
    """Validate, decide and audit transactions as they arrive; returns all decisions so far.

    Amounts are compared with those of all valid rows that have arrived when the
    run starts; each run reads only files it has not seen and merges their
    statistics with the kept ones. Each micro-batch sees its own rows and what
    earlier batches left: their rows of the last day (enough for the 24-hour
    count, read by date partition) and first-seen tables of (customer, country)
    and (customer, device), to which a batch appends only new pairs and earlier
    times. Earlier output is never revised, so rows decided in earlier runs keep
    the statistics of their time.
    """
    lake = lk.lake_for(spark, tables_dir)
    used_path = lake.path("stream", "batch_statistics")
    current = arrived_amounts(spark, tables_dir, lake.path("stream", "amount_statistics"), cfg)
    store = feature_store(spark, tables_dir)
    paths = {name: lake.path("stream", name)
             for name in ("decisions", "recent", "first_country", "first_device", "rejected", "audit")}

    def earlier(name: str, batch_id: int, customers: DataFrame) -> DataFrame | None:
        if not lk.table_exists(spark, paths[name]):
            return None
        return (lk.read_table(spark, paths[name]).filter(F.col(BATCH) < batch_id).drop(BATCH)
                  .join(customers, "customer_id", "left_semi"))

    def statistics(batch_id: int) -> tuple[float, float]:
        """Mean and deviation for a micro-batch: noted on its first attempt, so a repeated one decides alike."""
        if not lk.table_exists(spark, used_path) or lk.read_table(spark, used_path).filter(F.col(BATCH) == batch_id).isEmpty():
            write_batch(spark.createDataFrame([current], "mean double, deviation double"), batch_id, used_path)
        return tuple(lk.read_table(spark, used_path).filter(F.col(BATCH) == batch_id).select("mean", "deviation").first())

    def process(batch: DataFrame, batch_id: int) -> None:
        mean, deviation = statistics(batch_id)
        valid, rejected = dec.split_valid(batch, allow_refunds=cfg.allow_refunds,
                                          keep=lambda checked: lk.write_and_read(checked, lake.path("stream", f"_current/{batch_id}")))
        write_batch(rejected.drop(SOURCE_FILE), batch_id, paths["rejected"])
        customers = valid.select("customer_id").distinct()
        oldest = valid.agg(F.min("transaction_timestamp")).first()[0]
        rows = valid.withColumn("_new", F.lit(True))
        recent = earlier("recent", batch_id, customers)
        if recent is not None and oldest is not None:
            cut = oldest - dt.timedelta(days=1)
            recent = recent.filter((F.col("transaction_date") >= cut.date()) & (F.col("transaction_timestamp") > cut))
            rows = rows.unionByName(recent.select(*HISTORY_COLUMNS, F.lit(False).alias("_new")),
                                    allowMissingColumns=True)
        firsts = None
        fc_old, fd_old = earlier("first_country", batch_id, customers), earlier("first_device", batch_id, customers)
        if fc_old is not None and fd_old is not None:
            firsts = (fc_old, fd_old)
        rows = rows.withColumn("normalised_amount", (F.col("amount") - F.lit(mean)) / F.lit(deviation))
        with_count = ctxops.velocity_24h(rows, first_times={"_fc": "country", "_fd": "device_id"})
        flagged = ctxops.history_flags(with_count, earlier=firsts)
        pctx = PolicyContext.from_flags(F.col("tx_count_24h"))
        decided = dec.decide_rows(ctxops.attach_features(flagged.filter("_new"), store), pctx, cfg).drop("_new")
        write_batch(decided, batch_id, paths["decisions"])
        written = lk.read_table(spark, paths["decisions"]).filter(F.col(BATCH) == batch_id).drop(BATCH)
        write_batch(au.audit_events(written), batch_id, paths["audit"])
        write_batch(valid.select(*HISTORY_COLUMNS, utc_date(F.col("transaction_timestamp")).alias("transaction_date")),
                    batch_id, paths["recent"], ["transaction_date"])
        write_batch(ctxops.first_seen_updates(valid, "country", fc_old), batch_id, paths["first_country"])
        write_batch(ctxops.first_seen_updates(valid, "device_id", fd_old), batch_id, paths["first_device"])

    q = (stream_input(spark, tables_dir, "txn_raw").writeStream.foreachBatch(process)
         .option("checkpointLocation", lake.path("_checkpoints", "decide_stream"))
         .trigger(availableNow=True).start())
    run_available(q)
    return read_batches(spark, paths["decisions"]).select(*dec.DECISION_COLUMNS)

