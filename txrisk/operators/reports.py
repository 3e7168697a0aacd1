"""Analytical reports: grouped and global aggregates over gold tables and decisions.

All are plain aggregates that Spark runs as partial (map-side) then final
aggregation, so a hot group never gathers its rows in one task. The exact
median keeps one counter per distinct value per group (not per row); for
amounts in cents that is bounded by the number of distinct cent values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rate(num: Column, den: Column, digits: int) -> Column:
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), digits)


def exact_mean(c: Column | str, digits: int) -> Column:
    """Mean rounded half up to ``digits``, averaged in decimal arithmetic.

    A double sum depends on the order rows are added, so a mean that sits
    exactly on a rounding tie could round either way depending on the
    partitioning; a decimal sum does not.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(col.cast("decimal(30,8)")), digits).cast("double")


def class_distribution(df: DataFrame, label: str = "Class") -> DataFrame:
    """Row count per class value (null is its own class)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))


def fraud_rate(gold: DataFrame, source: str = "kaggle") -> DataFrame:
    """Total, fraud, legit and fraud rate (6 dp) of the rows of one source."""
    agg = (gold.filter(F.col("dataset_source") == source)
               .agg(F.count(F.lit(1)).alias("total_transactions"),
                    F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("fraud_count")))
    return agg.select("total_transactions", "fraud_count",
                      (F.col("total_transactions") - F.col("fraud_count")).alias("legit_count"),
                      _rate(F.col("fraud_count"), F.col("total_transactions"), 6).alias("fraud_rate"))


def amount_stats_by_label(gold: DataFrame, amount: str = "Amount") -> DataFrame:
    """Per label: count, min, mean, max, sample deviation and exact median (2 dp)."""
    a = F.col(amount)
    return gold.groupBy("label").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.round(F.min(a), 2).alias("min_amount"),
        exact_mean(a, 2).alias("avg_amount"),
        F.round(F.max(a), 2).alias("max_amount"),
        F.round(F.stddev_samp(a), 2).alias("std_amount"),
        F.round(F.percentile(a, 0.5), 2).alias("median_amount"))


def approx_amount_median(gold: DataFrame, amount: str = "Amount", accuracy: int = 10_000) -> DataFrame:
    """Per label: exact count and an approximate median (rank error at most 1/accuracy)."""
    return gold.groupBy("label").agg(F.count(F.lit(1)).alias("cnt"),
                                     F.percentile_approx(amount, 0.5, accuracy).alias("approx_median"))


def hourly_fraud(gold: DataFrame) -> DataFrame:
    """Per hour of day present: total, fraud and fraud rate (6 dp), in hour order."""
    agg = gold.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("total_tx"),
                                          F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("fraud_tx"))
    return (agg.withColumn("fraud_rate", _rate(F.col("fraud_tx"), F.col("total_tx"), 6))
               .orderBy("hour_of_day"))


def daily_volume(df: DataFrame, label: str = "label") -> DataFrame:
    """Per date present: total and fraud counts, in date order."""
    return (df.groupBy("transaction_date")
              .agg(F.count(F.lit(1)).alias("total_tx"),
                   F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("fraud_tx"))
              .orderBy("transaction_date"))


def silver_profile(silver: DataFrame) -> DataFrame:
    """Per label: count and means of amount, z-score, log amount and hour."""
    return silver.groupBy("label").agg(
        F.count(F.lit(1)).alias("cnt"), exact_mean("Amount", 2).alias("avg_amount"),
        F.round(F.avg("normalised_amount"), 4).alias("avg_normalised_amount"),
        F.round(F.avg("log_amount"), 4).alias("avg_log_amount"),
        F.round(F.avg("hour_of_day"), 1).alias("avg_hour"))


def gold_profile(gold: DataFrame) -> DataFrame:
    """Per label: count, mean amount, first and last date."""
    return gold.groupBy("label").agg(
        F.count(F.lit(1)).alias("cnt"), exact_mean("Amount", 2).alias("avg_amount"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))


def scenario_counts(bronze: DataFrame) -> DataFrame:
    """Rows per (scenario_type, label), exact text, ordered by scenario then label."""
    return (bronze.groupBy("scenario_type", "label").agg(F.count(F.lit(1)).alias("n_rows"))
                  .orderBy("scenario_type", "label"))


def scenario_amounts(gold: DataFrame) -> DataFrame:
    """Per (scenario_type, label): count, mean, min and max amount (2 dp)."""
    return gold.groupBy("scenario_type", "label").agg(
        F.count(F.lit(1)).alias("cnt"), exact_mean("amount", 2).alias("avg_amount"),
        F.round(F.min("amount"), 2).alias("min_amount"), F.round(F.max("amount"), 2).alias("max_amount"))


def decision_share(results: DataFrame) -> DataFrame:
    """Count and share (4 dp) of each decision, largest first.

    The share's denominator is a window over the grouped counts: one row per
    decision value, so the unpartitioned window sees a handful of rows.
    """
    counts = results.groupBy("decision").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return counts.withColumn("pct", F.round(F.col("cnt") / total, 4)).orderBy(F.desc("cnt"))


def is_correct(decision: Column, label: Column) -> Column:
    """Block on fraud or approve on legit; anything else is wrong."""
    return F.coalesce(((decision == "block") & (label == 1)) | ((decision == "approve") & (label == 0)),
                      F.lit(False))


def scenario_accuracy(results: DataFrame, source: str = "synthetic") -> DataFrame:
    """Per scenario of one source: total, correct and accuracy (4 dp), worst first."""
    agg = (results.filter(F.col("dataset_source") == source)
                  .groupBy("scenario_type")
                  .agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(is_correct(F.col("decision"), F.col("label"))).alias("correct")))
    return agg.withColumn("accuracy", _rate(F.col("correct"), F.col("total"), 4)).orderBy("accuracy")


def replay_summary(results: DataFrame) -> DataFrame:
    """Per (source, decision): count, mean latency (2 dp) and review-model calls."""
    return (results.groupBy("dataset_source", "decision")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
                        F.count_if(F.col("llm_used")).alias("llm_calls"))
                   .orderBy("dataset_source", F.desc("n")))


def confusion_counts(pred_fraud: Column, label: Column) -> list[Column]:
    return [F.count_if(pred_fraud & (label == 1)).alias("tp"), F.count_if(pred_fraud & (label == 0)).alias("fp"),
            F.count_if(~pred_fraud & (label == 0)).alias("tn"), F.count_if(~pred_fraud & (label == 1)).alias("fn")]


def precision_recall_f1(df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 from tp/fp/fn, each 0 on a zero denominator."""
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0))
    df = df.withColumns({"precision": p, "recall": r})
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return df.withColumn("f1", f1)


def decision_eval(results: DataFrame, positive: tuple[str, ...] = ("block", "flag", "escalate")) -> DataFrame:
    """Per source: confusion counts of decisions against labels, precision, recall, F1."""
    labelled = results.filter(F.col("label").isin(0, 1))
    pred = F.coalesce(F.col("decision").isin(*positive), F.lit(False))
    agg = labelled.groupBy("dataset_source").agg(*confusion_counts(pred, F.col("label")))
    return precision_recall_f1(agg)


METRICS_HISTORY_COLUMNS = ["model_version", "dataset", "pr_auc", "roc_auc", "fraud_precision", "fraud_recall",
                           "f1_weighted", "tp", "fp", "tn", "fn", "evaluated_at"]


def metrics_history(metrics: DataFrame) -> DataFrame:
    """Past evaluation runs with the headline metrics, newest first."""
    return metrics.select(*METRICS_HISTORY_COLUMNS).orderBy(F.desc("evaluated_at"))


def first_n_per_group(df: DataFrame, group: str, order: list[str], n: int) -> DataFrame:
    """The ``n`` smallest rows by ``order`` within each group.

    Written as a row-number window with a filter, which Spark turns into a
    per-partition group limit before the shuffle, so each task sends at most
    ``n`` rows per group however large the group is.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def merchant_refunds(gold: DataFrame) -> DataFrame:
    """Per merchant: charges, refunds, their amounts and the refunded share of the charged amount.

    A merchant whose charges are mostly refunded soon after is the signature
    of merchant fraud. One partial aggregate; a marketplace merchant holding
    a large share of rows is combined map-side.
    """
    charge = F.col("amount") > 0
    refund = F.col("amount") < 0
    agg = gold.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count_if(charge).alias("charges"), F.count_if(refund).alias("refunds"),
        F.coalesce(F.sum(F.when(charge, F.col("amount").cast("decimal(30,8)"))), F.lit(0)).alias("_charged"),
        F.coalesce(F.sum(F.when(refund, -F.col("amount").cast("decimal(30,8)"))), F.lit(0)).alias("_refunded"))
    return agg.select(
        "merchant_id", "charges", "refunds",
        F.round(F.col("_charged"), 2).cast("double").alias("charged_amount"),
        F.round(F.col("_refunded"), 2).cast("double").alias("refunded_amount"),
        F.round(F.try_divide(F.col("_refunded"), F.col("_charged")), 4).cast("double").alias("refund_share"))


def shared_devices(gold: DataFrame, min_customers: int = 2) -> DataFrame:
    """Devices used by at least ``min_customers`` distinct customers, with their counts.

    Aggregated in two levels, (device, customer) then device, so a device
    seen on a huge number of rows is combined before its rows meet.
    """
    present = F.col("device_id").isNotNull() & (F.col("device_id") != "") & F.col("customer_id").isNotNull()
    pairs = gold.filter(present).groupBy("device_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("transaction_timestamp").alias("_first"),
        F.max("transaction_timestamp").alias("_last"))
    per_device = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_n").alias("transactions"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))
    return per_device.filter(F.col("customers") >= min_customers)
