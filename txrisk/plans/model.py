"""Jobs of the baseline model and of rule-score evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import fraud_model as fm
from txrisk.operators import model as ml
from txrisk.operators import reports as rep
from txrisk.operators.scoring import risk_score
from txrisk.plans.cards import card_gold_frame
from txrisk.plans.transactions import decisions
from txrisk.schemas import METRICS_SCHEMA
from txrisk.sources import lake as lk
from txrisk.sources.tables import read_input

log = logging.getLogger(__name__)

MODEL_VERSION = "lr-baseline-v1"
DATASET = "kaggle_creditcard"


def train_baseline_job(spark: SparkSession, tables_dir: str, gold: DataFrame | None = None) -> DataFrame:
    """Train the class-weighted baseline on card gold, evaluate on the hold-out split.

    ``gold`` may give card gold rows that are already written. Appends one
    metrics row to the metrics table and returns it.
    """
    lake = lk.lake_for(spark, tables_dir)
    if gold is None:
        gold = lk.write_and_read(card_gold_frame(spark, tables_dir), lake.path("gold", "cards_for_training"))
    train, test = ml.hash_split(gold, 0.2, 42, key=["transaction_id", "Time", "Amount", "label"])
    train_counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    test_counts = {r["label"]: r["n"] for r in test.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("class counts: train %s, test %s", train_counts, test_counts)
    fraud_weight = ml.class_weight_of(train_counts)
    model = ml.fit_baseline(ml.with_weights(train, fraud_weight))
    preds = lk.write_and_read(ml.predict(model, test), lake.path("metrics", "baseline_predictions"))
    c = ml.confusion(preds, F.col("prediction") == 1)
    metrics = {
        "model_version": MODEL_VERSION, "dataset": DATASET, "split": "test", "evaluated_at": ml.now_iso(),
        "test_size": sum(test_counts.values()), "train_size": sum(train_counts.values()), **c,
        "pr_auc": ml.auc(preds, "areaUnderPR"), "roc_auc": ml.auc(preds, "areaUnderROC"),
        **ml.weighted_metrics(c),
        "fraud_precision": ml.safe_div(c["tp"], c["tp"] + c["fp"]),
        "fraud_recall": ml.safe_div(c["tp"], c["tp"] + c["fn"]),
    }
    row = spark.createDataFrame([tuple(metrics[f.name] for f in METRICS_SCHEMA.fields)], METRICS_SCHEMA)
    lk.append_table(row, lake.path("metrics", "model_metrics"))
    return row


def train_transaction_model_job(spark: SparkSession, tables_dir: str, split_at: str = "2024-03-01T00:00:00+00:00") -> DataFrame:
    """Train a fraud model on the transactions before ``split_at`` and compare it with the rules on the later ones.

    Stores the model, and appends its metrics row to the metrics table.
    """
    lake = lk.lake_for(spark, tables_dir)
    decided, _ = decisions(spark, tables_dir)
    rows = decided.filter(F.col("label").isin(0, 1)).select(
        fm.inputs().alias("features"), "label", (F.col("decision") != "approve").alias("stopped"),
        (F.col("transaction_timestamp") < F.lit(split_at).cast("timestamp")).alias("train"))
    rows = lk.write_and_read(rows, lake.path("gold", "transaction_model_rows"))
    train, test = rows.filter("train"), rows.filter("NOT train")
    model = fm.fit(train)
    model.save(lake.path("models", f"transactions/{ml.now_iso().replace(':', '')}"))
    cut = fm.best_cut(fm.scores(model, train))
    judged = lk.write_and_read(fm.scores(model, test), lake.path("metrics", "transaction_model_scores"))
    areas = ml.score_curve_aucs(judged)
    counts = judged.agg(F.lit(train.count()).alias("train_size"), F.count(F.lit(1)).alias("test_size"),
                        *[c.alias(f"rules_{n}") for n, c in zip(("tp", "fp", "tn", "fn"), rep.confusion_counts(F.col("stopped"), F.col("label")))],
                        *rep.confusion_counts(F.col("score") >= cut, F.col("label")))
    row = lk.write_and_read(counts.crossJoin(areas), lake.path("metrics", "transaction_model_run"))  # one row each
    lk.append_table(row.withColumn("evaluated_at", F.current_timestamp()), lake.path("metrics", "transaction_models"))
    return row


def rule_score_eval_job(spark: SparkSession, tables_dir: str, cut: float = 0.5) -> DataFrame:
    """The rule-based risk score as a fraud classifier on card gold rows."""
    gold = card_gold_frame(spark, tables_dir)
    feats = {n: F.col(n) for n, _ in config.DEFAULT_ENGINE.risk.feature_weights}
    score, _, _ = risk_score(F.col("Amount"), F.col("normalised_amount"), feats)
    scored = gold.select(score.alias("score"), "label")
    lake = lk.lake_for(spark, tables_dir)
    scored = lk.write_and_read(scored, lake.path("metrics", "rule_scores"))
    aucs = ml.score_curve_aucs(scored)
    counts = scored.agg(F.count(F.lit(1)).alias("n"),
                        *rep.confusion_counts(F.coalesce(F.col("score") >= cut, F.lit(False)), F.col("label")))
    out = counts.crossJoin(aucs)
    return out.select(
        "n", "pr_auc", "roc_auc", "tp", "fp", "tn", "fn",
        F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")),
                   F.lit(0.0)).alias("fraud_precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")),
                   F.lit(0.0)).alias("fraud_recall"))


def metrics_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past evaluation runs, newest first."""
    return rep.metrics_history(read_input(spark, tables_dir, "eval_history"))
