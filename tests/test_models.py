"""Models and their parts. All rows are made up for the test unless they come from the tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import fraud_model as fm
from txrisk.operators import model as ml
from txrisk.operators.similar import feature_vector, nearest
from txrisk.plans import model
from txrisk.sources import lake as lk


def test_transaction_model_beats_chance_by_far(spark, sf_mid):
    row = model.train_transaction_model_job(spark, sf_mid).first()
    assert row["test_size"] == sum(row[c] for c in ("tp", "fp", "tn", "fn")) == sum(row[f"rules_{c}"] for c in ("tp", "fp", "tn", "fn"))
    assert row["tp"] + row["fn"] == row["rules_tp"] + row["rules_fn"] and row["train_size"] > row["test_size"] > 0
    assert row["roc_auc"] > 0.9
    assert lk.read_table(spark, lk.lake_for(spark, sf_mid).path("metrics", "transaction_models")).count() >= 1


def test_best_cut_maximises_f1(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.2, 0), (0.1, 0)], "score double, label int")
    assert fm.best_cut(scored) == 0.6
    assert fm.best_cut(scored.filter("label = 0")) >= 0


def test_split_weights_and_baseline(spark):
    rows = spark.range(4000).select("id", F.array(F.col("id") % 100 / 100.0, F.rand(1)).alias("features"), (F.col("id") % 100 > 89).cast("int").alias("label"))
    train, test = ml.hash_split(rows, 0.2, 42, ["id"])
    again = ml.hash_split(rows.repartition(5), 0.2, 42, ["id"])[1]
    ids = {r["id"] for r in test.collect()}
    assert {r["id"] for r in again.collect()} == ids and train.count() + len(ids) == 4000 and abs(len(ids) - 800) < 120
    assert ml.class_weight_of({0: 90, 1: 10}) == 9.0 and ml.class_weight_of({0: 90}) == 1.0
    assert {(r["label"], r["weight"]) for r in ml.with_weights(rows, 9.0).select("label", "weight").distinct().collect()} == {(0, 1.0), (1, 9.0)}
    judged = ml.predict(ml.fit_baseline(ml.with_weights(train, 9.0)), test)
    assert judged.filter((F.col("score") > 0.5).cast("int") != F.col("prediction")).count() == 0
    assert ml.auc(judged, "areaUnderROC") > 0.99


def test_baseline_metrics_row(spark, sf_mid):
    row = model.train_baseline_job(spark, sf_mid).first()
    gold = model.card_gold_frame(spark, sf_mid).count()
    assert (row["model_version"], row["dataset"], row["split"]) == ("lr-baseline-v1", "kaggle_creditcard", "test")
    assert row["train_size"] + row["test_size"] == gold and row["tp"] + row["fp"] + row["tn"] + row["fn"] == row["test_size"]
    assert row["fraud_recall"] == pytest.approx(ml.safe_div(row["tp"], row["tp"] + row["fn"]))
    assert 0 <= row["pr_auc"] <= 1 and 0 <= row["roc_auc"] <= 1


def test_nearest_equals_brute_force(spark, monkeypatch):
    import txrisk.operators.similar as similar
    monkeypatch.setattr(similar, "QUERY_ROWS", 20)
    monkeypatch.setattr(similar, "POOL_ROWS", 30)
    rng = np.random.default_rng(3)
    points = [(f"c{i:03d}", f"t{i % 40}", [float(v) for v in rng.integers(0, 4, 3)]) for i in range(250)]  # many ties
    schema = "id string, owner string, vector array<double>"
    got = nearest(spark.createDataFrame(points[:50], schema), spark.createDataFrame(points[50:], schema), 4).collect()
    want = []
    for q, owner, x in points[:50]:
        found = sorted((math.dist(x, y), p) for p, other, y in points[50:] if other != owner)[:4]
        want += [(q, i + 1, p, d) for i, (d, p) in enumerate(found)]
    assert sorted((r["id"], r["rank"], r["neighbour"], pytest.approx(r["distance"])) for r in got) == sorted(want)
    few = nearest(spark.createDataFrame(points[:2], schema), spark.createDataFrame(points[1:3], schema), 4).collect()
    assert sorted((r["id"], r["neighbour"]) for r in few) == [("c000", "c001"), ("c000", "c002"), ("c001", "c002")]
    assert nearest(spark.createDataFrame([], schema), spark.createDataFrame(points, schema)).count() == 0


def test_feature_vectors(spark):
    rows = spark.createDataFrame([({"V1": 2.0, "V3": float("inf")},), ({"amount": 1.0},), ({},)], "f map<string,double>")
    got = [r["v"] for r in rows.select(feature_vector(F.col("f"), ("V1", "V2", "V3")).alias("v")).collect()]
    assert got == [[2.0, 0.0, 0.0], None, None]


def test_training_parts_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(fm, "ROWS_PER_PART", 100)
    assert fm.in_parts(spark.range(0, 1001, 1, 1), 1001).rdd.getNumPartitions() == 11
    assert fm.in_parts(spark.range(0, 150, 1, 3), 150).rdd.getNumPartitions() == 3
