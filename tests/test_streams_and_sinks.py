"""Streams equal batch across a restart; stores merge idempotently; sinks round-trip."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from txrisk.functions.time import parse_iso_utc
from txrisk.operators import context as ctxops
from txrisk.operators.decide import DECISION_COLUMNS
from txrisk.plans import  stores, transactions as tx
from txrisk.schemas import TRANSACTION_SCHEMA
from txrisk.sources import lake as lk
from txrisk.sources.stores import COPIES, merge_into_log, with_row_identity
from txrisk.sources.tables import read_input
from txrisk.streaming import jobs as st
from txrisk.streaming import totals


def _chunks_by_time(spark, tables_dir, parts):
    """Raw rows sorted by parsed time, cut into parts at instants where the time changes."""
    raw = spark.read.schema(TRANSACTION_SCHEMA).parquet(os.path.join(tables_dir, "txn_raw.parquet"))
    pdf = (raw.withColumn("_t", parse_iso_utc(F.col("timestamp"))).orderBy(F.col("_t").asc_nulls_first())
              .toPandas())
    times = pdf["_t"].tolist()
    pdf = pdf.drop(columns=["_t"])
    cuts, n = [0], len(pdf)
    for k in range(1, parts):
        i = k * n // parts
        while 0 < i < n and times[i] == times[i - 1]:
            i += 1
        cuts.append(i)
    cuts.append(n)
    return [pdf.iloc[a:b] for a, b in zip(cuts, cuts[1:])]


@pytest.fixture()
def arriving(spark, sf_small):
    """A table folder whose txn_raw arrives as time-ordered files; yields (folder, add_next_file)."""
    folder = tempfile.mkdtemp(prefix="txrisk-arrivals-")
    os.makedirs(os.path.join(folder, "txn_raw.parquet"))
    shutil.copy(os.path.join(sf_small, "feature_loads.parquet"), os.path.join(folder, "feature_loads.parquet"))
    chunks = _chunks_by_time(spark, sf_small, 3)
    schema = pq.read_schema(os.path.join(sf_small, "txn_raw.parquet"))
    state = {"next": 0}

    def add_next():
        i = state["next"]
        path = os.path.join(folder, "txn_raw.parquet", f"part-{i:03d}.parquet")
        import pyarrow as pa
        pq.write_table(pa.Table.from_pandas(chunks[i], schema=schema, preserve_index=False), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
        state["next"] += 1

    yield folder, add_next


def test_decide_stream_equals_batch(spark, arriving):
    folder, add_next = arriving
    for _ in range(3):
        add_next()
    streamed = st.decide_stream_job(spark, folder)
    batch = tx.decide_job(spark, folder)
    assert_same_rows(rows_of(streamed, DECISION_COLUMNS), rows_of(batch, DECISION_COLUMNS), label="stream vs batch")
    restarted = st.decide_stream_job(spark, folder)
    assert_same_rows(rows_of(restarted, DECISION_COLUMNS), rows_of(batch, DECISION_COLUMNS), label="restart")


def test_decide_stream_never_revises_output(spark, arriving):
    folder, add_next = arriving
    add_next()
    add_next()
    def frozen(df):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows_of(df, DECISION_COLUMNS)}

    first = frozen(st.decide_stream_job(spark, folder))
    add_next()
    later_df = st.decide_stream_job(spark, folder)
    later = rows_of(later_df, DECISION_COLUMNS)
    assert first <= frozen(later_df)
    assert len(later) == tx.decide_job(spark, folder).count()


def test_ingest_stream_equals_bronze(spark, arriving):
    folder, add_next = arriving
    add_next()
    st.transaction_ingest_stream_job(spark, folder)
    add_next()
    add_next()
    streamed = st.transaction_ingest_stream_job(spark, folder)
    bronze, _ = tx.transaction_layers(spark, folder)
    cols = [c for c in bronze.columns if c not in ("ingestion_timestamp", "source_file")]
    assert_same_rows(rows_of(streamed, cols), rows_of(bronze, cols), label="ingest")
    again = st.transaction_ingest_stream_job(spark, folder)
    assert again.count() == streamed.count()


def test_later_files_are_scored_with_current_statistics(spark, arriving):
    folder, add_next = arriving
    path = lk.lake_for(spark, folder).path("stream", "test_statistics")
    for _ in range(3):
        add_next()
        mean, deviation = st.arrived_amounts(spark, folder, path, st.config.DEFAULT_ENGINE)
        want = tx.valid_rows(spark, folder).agg(F.avg("amount"), F.stddev_samp("amount")).first()
        assert (mean, deviation) == pytest.approx(tuple(want), rel=1e-9)
    assert st.arrived_amounts(spark, folder, path, st.config.DEFAULT_ENGINE) == (mean, deviation)


def test_daily_totals_take_corrections_out_again(spark):
    # Transactions made up for the test: a correction on another day, a repeat of the old row, a late row and one that no longer counts.
    row = lambda i, amount, day, label=0, currency="eur ": (i, "c", "m", amount, currency, "DE", "pos", None, f"2024-01-0{day}T10:00:00Z", label, None, "live")
    files = [[row("a", 10.0, 1), row("b", 5.0, 1), row("a", 10.0, 1), row("d", 7.0, 3)],
             [row("a", 12.5, 2, 1), row("c", -4.0, 1, currency=None), row("d", float("nan"), 3)], [row("a", 10.0, 1), row("b", 5.0, 1)]]
    folder = tempfile.mkdtemp(prefix="txrisk-totals-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/txn_raw.parquet")
        got = {(str(r["transaction_date"]), r["currency"]): tuple(r)[2:] for r in totals.daily_totals_stream_job(spark, folder).collect()}
    assert got == {("2024-01-01", "EUR"): (2, 0, 5.0, 4.0), ("2024-01-02", "EUR"): (1, 1, 12.5, 0.0)}


def test_context_stream_final_state(spark, arriving):
    folder, add_next = arriving
    for _ in range(3):  # a run, a micro-batch and a snapshot for each file
        add_next()
        streamed = st.context_stream_job(spark, folder, snapshot_every=1)
    assert_same_rows(rows_of(st.context_stream_job(spark, folder), streamed.columns), rows_of(streamed, streamed.columns), label="restart")
    state = {r["customer_id"]: r for r in streamed.collect()}
    valid = tx.valid_rows(spark, folder)
    last = valid.groupBy("customer_id").agg(F.max("transaction_timestamp").alias("last"))
    counted = (valid.join(last, "customer_id")
                    .filter((F.col("transaction_timestamp") > F.col("last") - F.expr("INTERVAL 24 HOURS"))
                            & (F.col("transaction_timestamp") <= F.col("last")))
                    .groupBy("customer_id").count().collect())
    assert len(state) == last.count()
    for r in counted:
        assert state[r["customer_id"]]["tx_count_24h"] == r["count"]


def test_feature_store_merge_is_idempotent_and_order_free(spark, sf_mid, scratch):
    loads = with_row_identity(read_input(spark, sf_mid, "feature_loads", with_position=True)).drop(
        "_src_file", "_src_row")
    a, b = loads.randomSplit([0.5, 0.5], seed=7)
    one, two = os.path.join(scratch, "log-ab"), os.path.join(scratch, "log-ba")
    merge_into_log(spark, one, a)
    merge_into_log(spark, one, b)
    merge_into_log(spark, two, b)
    merge_into_log(spark, two, a)
    again = merge_into_log(spark, one, loads)
    cols = ["transaction_id", "features", "updated_at", "n_loads"]
    assert_same_rows(rows_of(ctxops.latest_features(again, COPIES), cols),
                     rows_of(ctxops.latest_features(lk.read_table(spark, two), COPIES), cols), label="merge order")
    first = rows_of(stores.feature_store_upsert_job(spark, sf_mid), cols)
    second = rows_of(stores.feature_store_upsert_job(spark, sf_mid), cols)
    assert_same_rows(first, second, label="re-merge")
