"""Jobs side by side, ordering over many partitions, stores, cases and outside scorers."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txrisk.operators.cases import new_cases
from txrisk.operators.ordering import global_rank, ordered_lag
from txrisk.operators.quality import DataContractError, expect_min_rows
from txrisk.operators.replay import REQUEST_COLUMNS, score_external
from txrisk.plans import cards, transactions
from txrisk.sources.stores import merge_into_log, with_row_identity


def test_frames_stay_valid_while_other_jobs_run(spark, sf_small):
    jobs = [transactions.velocity_24h_job, transactions.triage_job, transactions.validate_transactions_job,
            cards.card_bronze_job, cards.card_silver_job, transactions.run_policies_job]
    frames = [job(spark, sf_small) for job in jobs]
    assert all(f.count() > 0 for f in frames)


def test_ranks_and_lags_over_many_rows(spark):
    rows = spark.range(200_000).select(
        F.pmod(F.xxhash64("id"), F.lit(50_000)).alias("t"), "id", (F.col("id") % 3).alias("k"), F.repeat(F.lit("x"), 40).alias("pad"))
    ranked = global_rank(rows, ["t", "id"], partitions=8)
    low, high, distinct = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert (low, high, distinct) == (1, 200_000, 200_000)
    lagged = ordered_lag(rows, "k", ["t", "id"], "id", "before", partitions=8)
    plain = F.lag("id").over(Window.partitionBy("k").orderBy("t", "id"))
    assert lagged.withColumn("expected", plain).filter(~F.col("before").eqNullSafe(F.col("expected"))).count() == 0


def test_replaced_feed_file_is_merged_in_full(spark, scratch):
    feed = lambda values: with_row_identity(spark.createDataFrame(
        [("feed.csv", i, v) for i, v in enumerate(values)], "_src_file string, _src_row long, v string")).drop("_src_file", "_src_row")
    log = f"{scratch}/replaced-feed"
    merge_into_log(spark, log, feed(["a", "b"]))
    merged = merge_into_log(spark, log, feed(["c", "b"]))
    assert sorted(r["v"] for r in merged.collect()) == ["a", "b", "c"]


def test_repeats_within_a_delivery_count_and_repeated_merges_do_not(spark, scratch):
    feed = lambda values: with_row_identity(spark.createDataFrame([(v,) for v in values], "v string"))
    log = f"{scratch}/repeated-rows"
    copies = lambda: {r["v"]: r["n"] for r in merge_into_log(spark, log, feed(rows)).groupBy("v").agg(F.sum("_copies").alias("n")).collect()}
    rows = ["a", "a", "b"]
    assert copies() == copies() == {"a": 2, "b": 1}
    rows = ["a", "a", "a", "b", "c"]  # the feed has grown
    assert copies() == copies() == {"a": 3, "b": 1, "c": 1}


def test_the_last_row_decides_whether_a_case_opens(spark):
    rows = spark.createDataFrame([("t1", "escalate", 0), ("t1", "approve", 1), ("t2", "approve", 2), ("t2", "escalate", 3)],
                                 "transaction_id string, decision string, _src_row long")
    rows = rows.select("*", F.lit("f").alias("_src_file"), F.lit(0.5).alias("risk_score"), F.lit("high").alias("risk_level"))
    none = spark.createDataFrame([], "transaction_id string")
    assert [r["transaction_id"] for r in new_cases(rows, none).collect()] == ["t2"]


def test_outside_scorer_answers_refusals_and_exceptions(spark):
    def scorer(request):
        if request["amount"] > 2:
            raise ValueError("no")
        return {"error": "refused"} if request["amount"] > 1 else {"decision": "approve", "risk_score": 0.1, "reasons": ["r"]}

    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "transaction_id string, amount double")
    rows = rows.select("*", *[F.lit(None).cast("int" if c == "label" else "string").alias(c) for c in REQUEST_COLUMNS[2:]])
    got = {r["transaction_id"]: (r["decision"], r["risk_score"], r["reasons"]) for r in score_external(rows, scorer).collect()}
    assert got == {"a": ("approve", 0.1, '["r"]'), "b": ("api_error", 0.0, "refused"), "c": ("request_failed", 0.0, "ValueError: no")}


def test_too_few_rows_fail(spark):
    with pytest.raises(DataContractError):
        expect_min_rows(spark.range(3), 5)
