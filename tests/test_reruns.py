"""Jobs that run again: nothing is logged, asked or replayed twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from txrisk.operators import investigate as inv
from txrisk.operators import model as ml
from txrisk.plans import replay, review
from txrisk.sources import lake as lk


def copied(source):
    """A copy of the tables in ``source``, with a lake of its own."""
    folder = tempfile.mkdtemp(prefix="txrisk-reruns-")
    for name in ("txn_raw", "card_raw", "feature_loads", "review_replies"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    return folder


@pytest.fixture(scope="module")
def tables(sf_small):
    return copied(sf_small)


def logged_ids(spark, log):
    return [r["event_id"] for r in spark.read.schema("event_id string").json(log).collect()]


def test_reports_read_finished_results(spark, tables, monkeypatch):
    results = replay.replay_job(spark, tables)
    want = {r["decision"]: r["count"] for r in results.groupBy("decision").count().collect()}

    def again(*_):
        raise AssertionError("replayed again")

    monkeypatch.setattr(replay, "replay_frame", again)
    assert {r["decision"]: r["cnt"] for r in replay.decision_share_job(spark, tables).collect()} == want
    assert replay.scenario_accuracy_job(spark, tables).count() > 0 and replay.replay_summary_job(spark, tables).count() > 0
    os.utime(os.path.join(tables, "txn_raw.parquet"), (1e9, 1e9))  # a new file under the old name
    with pytest.raises(AssertionError, match="replayed again"):
        replay.decision_share_job(spark, tables)


def test_a_second_run_calls_nobody(spark, sf_mid):
    tables = copied(sf_mid)

    def responder(request):
        return f'{{"decision": "block", "reasoning": "{len(request["prompt"])}"}}'

    def nobody(request):
        raise AssertionError("called again")

    first = {r["transaction_id"]: r for r in review.batch_infer_job(spark, tables, responder).collect()}
    second = review.batch_infer_job(spark, tables, nobody).collect()
    assert first and all(r["called"] and not r["failed"] for r in first.values())
    assert all(not r["called"] and r["reply"] == first[r["transaction_id"]]["reply"] for r in second) and len(second) == len(first)


def test_failed_calls_are_not_stored(spark):
    def fails(request):
        if request["prompt"] == "a":
            raise ValueError("no answer")
        return "" if request["prompt"] == "b" else "fine"

    asked = spark.createDataFrame([(p, p) for p in "abc"], "cache_key string, prompt string")
    got = {r["cache_key"]: (r["reply"], r["failed"]) for r in inv.batch_infer(asked, fails).collect()}
    assert got == {"a": ("LLM unavailable", True), "b": ("LLM unavailable", True), "c": ("fine", False)}


def test_replies_of_a_busy_transaction_over_many_partitions(spark):
    # Requests and replies made up for the test: one transaction is asked and answered thousands of times.
    t0 = F.lit("2024-01-01").cast("timestamp")
    at = lambda s: t0 + F.make_dt_interval(secs=s)
    asked = spark.range(3000).select(F.lit("t").alias("transaction_id"), F.lit("m").alias("model"), at(F.col("id") * 10).alias("requested_at"))
    replies = spark.range(0, 3000, 500).select(F.lit("t").alias("transaction_id"), F.lit("m").alias("model"),
                                               F.when(F.col("id") != 1000, F.col("id").cast("string")).alias("reply"), at(F.col("id") * 10).alias("replied_at"))
    got = inv.reuse_responses(asked, replies, ttl_seconds=3600, partitions=7).collect()
    start = min(r["requested_at"] for r in got)
    for r in got:
        i = int((r["requested_at"] - start).total_seconds()) // 10
        last = i // 500 * 500 if i // 500 != 2 else 500
        assert (r["hit"], r["reply"]) == ((True, str(last)) if i - last < 360 else (False, None))


def test_superseded_versions_respect_readers(spark, scratch):
    path = f"{scratch}/versions"
    written = [lk.write_table(spark.range(i + 1), path) for i in range(4)]
    names = lambda found: [v.rsplit("/", 1)[1] for v in found]
    assert lk.superseded_versions(spark, path) == []
    assert names(lk.superseded_versions(spark, path, keep=1, min_age=dt.timedelta(0))) == names(written[:3])
    assert lk.read_latest(spark, path).count() == 4


def test_curve_areas_of_a_continuous_score(spark):
    rows = spark.range(4000).select(F.rand(3).alias("score"), F.col("id"))
    rows = rows.select("score", (F.col("score") + F.rand(4) > 1.2).cast("int").alias("label"))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    areas = ml.score_curve_aucs(rows, partitions=9).first()
    assert areas["roc_auc"] == pytest.approx(ml.auc(rows, "areaUnderROC"), abs=1e-9)
    assert areas["pr_auc"] == pytest.approx(ml.auc(rows, "areaUnderPR"), abs=1e-9)
    assert_same_rows(rows_of(ml.score_curve_aucs(rows.filter("label = 1")), ["roc_auc"]), [(None,)])
