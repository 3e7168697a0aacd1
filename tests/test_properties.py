"""Invariants: partitioning changes nothing, generators keep their promises."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from txrisk.operators import context as ctxops
from txrisk.operators import ordering
from txrisk.operators import scenarios as sc
from txrisk.plans import transactions as tx


@pytest.fixture(scope="module")
def valid_small(spark, sf_mid):
    return tx.valid_rows(spark, sf_mid)


def test_velocity_independent_of_partitioning(valid_small):
    cols = ["_src_row", "tx_count_24h"]
    base = rows_of(ctxops.velocity_24h(valid_small, partitions=1), cols)
    other = rows_of(ctxops.velocity_24h(valid_small.repartition(7), partitions=13), cols)
    assert_same_rows(other, base, label="13 partitions")


def test_velocity_of_a_customer_with_most_rows_in_one_hour(spark):
    # Transactions made up for the test: 60% of the rows are one customer's within an hour.
    start = F.lit("2024-01-02 10:00:00").cast("timestamp")
    busy = spark.range(30_000).select(F.lit("busy").alias("customer_id"), (start + F.make_dt_interval(secs=F.col("id") / 10)).alias("transaction_timestamp"),
                                      (F.col("id") + 1).alias("want"))
    late = spark.range(1).select(F.lit("busy"), (start + F.expr("INTERVAL 1 DAY 10 SECONDS")), F.lit(30_000 - 101 + 1).cast("long"))
    rest = spark.range(20_000).select((F.col("id") % 5000).cast("string"), (start + F.make_dt_interval(hours=F.floor(F.col("id") / 5000) * 13)),
                                      F.when(F.col("id") < 5000, 1).otherwise(2).cast("long"))
    rows = busy.union(late).union(rest)
    counted = ctxops.velocity_24h(rows, partitions=8)
    assert counted.count() == 50_001 and counted.filter("want <> tx_count_24h").count() == 0


def test_running_sums_and_minimums_match_a_window(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("o"), "id",
                                  F.when(F.col("id") % 7 == 0, F.col("id")).alias("m"))
    df = df.withColumn("k", F.when(F.col("k") > 0, F.col("k")))
    whole = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows_of(df.select("k", "o", F.sum("id").over(whole).alias("id"), F.min("m").over(whole).alias("m")), ["k", "o", "id", "m"])
    assert_same_rows(rows_of(ordering.running(df, "k", ["o"], ["id"], ["m"], partitions=9), ["k", "o", "id", "m"]), want)


def test_velocity_counts_same_instant_and_repeats(spark):
    # Transactions made up for the test.
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [("a", t0), ("a", t0), ("a", t0 + dt.timedelta(hours=24)), ("a", t0 + dt.timedelta(hours=23, minutes=59)),
            ("b", t0), ("a", t0 - dt.timedelta(microseconds=1))]
    df = spark.createDataFrame([(str(i), c, t) for i, (c, t) in enumerate(rows)],
                               "id string, customer_id string, transaction_timestamp timestamp")
    got = {r["id"]: r["tx_count_24h"] for r in ctxops.velocity_24h(df).collect()}
    # t0 rows see each other and the row 1 microsecond earlier; t0+24h excludes t0 exactly.
    assert got == {"0": 3, "1": 3, "2": 2, "3": 4, "4": 1, "5": 1}


def test_history_never_reads_later_rows(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("1", "c", "US", "d1", t0), ("2", "c", "GB", "d2", t0), ("3", "c", "FR", "", t0 + dt.timedelta(days=1)),
            ("4", "c", None, "d1", t0 + dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, "id string, customer_id string, country string, device_id string, "
                                     "transaction_timestamp timestamp")
    got = {r["id"]: (r["usual_countries"], r["known_devices"]) for r in ctxops.customer_history(df).collect()}
    assert got["1"] == ([], []) and got["2"] == ([], [])
    assert got["3"] == (["GB", "US"], ["d1", "d2"])
    assert got["4"] == (["FR", "GB", "US"], ["d1", "d2"])
    flags = {r["id"]: r for r in ctxops.history_flags(df).collect()}
    assert not flags["2"]["country_known"] and flags["4"]["device_known"] and not flags["1"]["has_device_history"]


def test_first_seen_updates_keep_the_minimum(spark):
    # Transactions made up for the test: three batches with repeats, late rows,
    # a null customer, null and empty devices.
    t0 = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    batches = [
        [("a", "d1", t0 + 5 * h), ("a", "d1", t0 + 6 * h), ("b", "d2", t0), (None, "d1", t0), ("a", "", t0)],
        [("a", "d1", t0 + 7 * h), ("a", "d3", t0 + 8 * h), ("b", "d2", t0 - h), ("c", None, t0)],
        [("a", "d1", t0 + 2 * h), ("a", "d3", t0 + 9 * h), ("b", "d2", t0 + h), ("c", "d4", t0)],
    ]
    schema = "customer_id string, device_id string, transaction_timestamp timestamp"
    kept = None
    appended = 0
    for batch in batches:
        update = ctxops.first_seen_updates(spark.createDataFrame(batch, schema), "device_id", kept)
        # Materialised as the stream writes it, so later batches read fixed rows.
        update = spark.createDataFrame(update.collect(), update.schema)
        appended += update.count()
        kept = update if kept is None else kept.unionByName(update)
    got = {(r["customer_id"], r["device_id"]): r["t"]
           for r in kept.groupBy("customer_id", "device_id").agg(F.min("_first").alias("t")).collect()}
    every = spark.createDataFrame([row for batch in batches for row in batch], schema)
    want = {(r["customer_id"], r["device_id"]): r["_first"] for r in ctxops.first_seen(every, "device_id").collect()}
    assert got == want
    # Batch 1 adds (a,d1) (b,d2); batch 2 adds (a,d3) and the earlier (b,d2);
    # batch 3 adds the earlier (a,d1) and (c,d4). Repeats and later times add nothing.
    assert appended == 6


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 37).alias("k"), (F.col("id") * 7919 % 1000).alias("v"))
    ranked = ordering.global_rank(df, ["k", "v", "id"], partitions=6)
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    want = [r["id"] for r in df.orderBy("k", "v", "id").collect()]
    assert got == want
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, 5000, 5000)


@pytest.fixture(scope="module")
def plans(spark):
    # Attack plans made up for the test, one per scenario plus an unknown one.
    base = dt.datetime(2024, 1, 3, 10, 0, 0)
    rows = [(1, "card_testing", "cust-1", base, None, "US", "dev-home"),
            (2, "card_testing", "cust-2", base, 0, "US", None),
            (3, "account_takeover", "cust-3", base, None, "NG", "dev-3"),
            (4, "merchant_fraud", "mrc-4", base, 6, None, None),
            (5, "velocity_attack", "cust-5", base, None, "GB", "dev-5"),
            (6, "sim_swap", "cust-6", base, 4, "US", None)]
    return spark.createDataFrame(rows, "plan_id long, scenario string, entity_id string, base_time timestamp, "
                                       "num_events int, home_country string, home_device string")


def test_generators_keep_their_promises(spark, plans):
    ct = sc.card_testing(plans).collect()
    assert len(ct) == 10 and {r["customer_id"] for r in ct} == {"cust-1"}
    assert all(0.5 <= r["amount"] <= 2.0 and r["channel"] == "online" for r in ct)
    assert len({r["device_id"] for r in ct}) == 1 and ct[0]["device_id"] != "dev-home"
    times = sorted(r["transaction_timestamp"] for r in ct)
    assert [(t - times[0]).total_seconds() for t in times] == [30.0 * i for i in range(10)]
    ato = sc.account_takeover(plans).collect()
    assert len(ato) == 3 and len({r["country"] for r in ato}) == 1 and ato[0]["country"] in {"RU", "BR", "CN"}
    assert all(500 <= r["amount"] <= 5000 for r in ato)
    mf = sc.merchant_fraud(plans).collect()
    charges = [r for r in mf if r["amount"] > 0]
    refunds = [r for r in mf if r["amount"] < 0]
    assert len(charges) == 6 and len(refunds) <= 6
    assert {r["customer_id"] for r in refunds} <= {r["customer_id"] for r in charges}
    assert all(r["merchant_id"] == "mrc-4" for r in mf)
    va = sc.velocity_attack(plans).collect()
    assert len(va) == 20 and all(10 <= r["amount"] <= 200 for r in va)
    everything = sc.injected(plans)
    assert everything.count() == everything.select("transaction_id").distinct().count()
    assert sc.skipped_plans(plans).collect()[0]["scenario"] == "sim_swap"


def test_generators_ignore_partitioning(spark, plans):
    cols = ["transaction_id", "customer_id", "merchant_id", "amount", "country", "channel", "device_id",
            "transaction_timestamp"]
    a = rows_of(sc.injected(plans), cols)
    b = rows_of(sc.injected(plans.repartition(5)), cols)
    assert_same_rows(a, b, label="partitioning")


def test_labelled_dataset_counts(spark, plans):
    data = sc.labelled_dataset(spark, plans)
    assert data.count() == 5000 + sc.injected(plans).count()
    bg = sc.background_traffic(spark)
    stats = bg.agg(F.min("amount"), F.max("amount"), F.count_distinct("customer_id")).first()
    assert stats[0] >= 0.5 and stats[1] <= 3000 and stats[2] <= 500


def test_overrides_do_not_change_defaults():
    d = sc.ScenarioDefaults()
    sc.with_overrides(d, card_testing_events=3)
    assert d.card_testing_events == 10


def test_large_plans_expand_in_blocks(spark):
    base = dt.datetime(2024, 1, 3, 10, 0, 0)
    big = sc.EXPANSION_BLOCK * 2 + 5
    plans = spark.createDataFrame([(9, "velocity_attack", "cust-9", base, big, "GB", None)],
                                  "plan_id long, scenario string, entity_id string, base_time timestamp, "
                                  "num_events int, home_country string, home_device string")
    rows = sc.velocity_attack(plans)
    assert rows.count() == big and rows.select("transaction_id").distinct().count() == big


def test_ordered_lag_matches_window_lag(spark):
    from pyspark.sql import Window
    df = spark.range(0, 3000).select((F.when(F.col("id") < 2000, F.lit("hot")).otherwise(
        (F.col("id") % 17).cast("string"))).alias("k"), F.col("id").alias("t"), (F.col("id") * 31 % 97).alias("v"))
    got = rows_of(ordering.ordered_lag(df, "k", ["t"], "v", "prev", partitions=7), ["k", "t", "prev"])
    want = rows_of(df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t"))), ["k", "t", "prev"])
    assert_same_rows(got, want, label="ordered lag")


def test_feature_map_keeps_the_last_of_repeated_names(spark):
    rows = [([("a", 1.0), ("b", None), (None, 2.0), ("c", float("nan")), ("d", 4.0)],),
            ([("a", 1.0), ("b", 2.0), ("a", None), ("b", 3.0)],), ([(None, 1.0), (None, 2.0), ("a", 1.0)],), ([],), (None,)]
    loads = spark.createDataFrame(rows, "entries array<struct<name:string,value:double>>").coalesce(1)
    assert [r[0] for r in loads.select(ctxops.feature_map(loads["entries"])).collect()] == [{"a": 1.0, "d": 4.0}, {"b": 3.0}, {"a": 1.0}, {}, {}]
