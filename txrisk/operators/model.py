"""Baseline model: hash split, class weights, weighted logistic regression, metrics.

The split draws from a hash of the seed and the row, so it is the same on
every run and for any partitioning. Predictions are written once and every
metric is computed from that copy. Confusion counts are one aggregate; the
weighted precision, recall and F1 follow from those four counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.draws import uniform
from txrisk.operators.ordering import running
from txrisk.operators.reports import confusion_counts


def hash_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
               key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test): a repeatable per-row split drawn from a hash of ``key``."""
    cols = [F.col(c) for c in (key or df.columns)]
    u = uniform(seed, "split", *[F.to_json(F.struct(*cols))])
    tagged = df.withColumn("_u", u)
    return (tagged.filter(F.col("_u") >= test_fraction).drop("_u"),
            tagged.filter(F.col("_u") < test_fraction).drop("_u"))


def class_weight_of(counts: dict[int, int]) -> float:
    """Weight of the fraud class: legit count / fraud count, 1 with no fraud."""
    fraud, legit = counts.get(1, 0), counts.get(0, 0)
    return legit / fraud if fraud else 1.0


def with_weights(train: DataFrame, fraud_weight: float) -> DataFrame:
    return train.withColumn("weight", F.when(F.col("label") == 1, F.lit(fraud_weight)).otherwise(F.lit(1.0)))


def fit_baseline(train: DataFrame, max_iter: int = 100, reg: float = 0.01, elastic_net: float = 0.0):
    """Weighted L2 logistic regression on the ``features`` array column."""
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label", weightCol="weight", maxIter=max_iter,
                            regParam=reg, elasticNetParam=elastic_net)
    data = train.select(array_to_vector("features").alias("_vec"), F.col("label").cast("double").alias("_label"),
                        "weight")
    return lr.fit(data)


def predict(model, rows: DataFrame) -> DataFrame:
    """label, fraud probability (score) and predicted class (score > 0.5) of each row."""
    data = rows.select(array_to_vector("features").alias("_vec"), "label")
    out = model.transform(data)
    return out.select("label", vector_to_array("probability")[1].alias("score"),
                      F.col("prediction").cast("int").alias("prediction"))


def auc(predictions: DataFrame, metric: str, num_bins: int = 0) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="_label", metricName=metric,
                                       numBins=num_bins)
    return ev.evaluate(predictions.select("score", F.col("label").cast("double").alias("_label")))


def confusion(predictions: DataFrame, predicted: Column) -> dict[str, int]:
    row = predictions.agg(*confusion_counts(F.coalesce(predicted, F.lit(False)), F.col("label"))).first()
    return row.asDict()


def safe_div(a: float, b: float) -> float:
    return a / b if b else 0.0


def weighted_metrics(c: dict[str, int]) -> dict[str, float]:
    """Support-weighted precision, recall and F1 of the two classes from confusion counts."""
    tp, fp, tn, fn = c["tp"], c["fp"], c["tn"], c["fn"]
    n1, n0 = tp + fn, tn + fp
    total = n0 + n1
    per_class = []
    for (hit, false_pos, miss, support) in ((tp, fp, fn, n1), (tn, fn, fp, n0)):
        p, r = safe_div(hit, hit + false_pos), safe_div(hit, hit + miss)
        per_class.append((support, p, r, safe_div(2 * p * r, p + r)))
    return {"precision_weighted": safe_div(sum(s * p for s, p, _, _ in per_class), total),
            "recall_weighted": safe_div(sum(s * r for s, _, r, _ in per_class), total),
            "f1_weighted": safe_div(sum(s * f for s, _, _, f in per_class), total)}


def now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def score_curve_aucs(scored: DataFrame, score: str = "score", partitions: int | None = None) -> DataFrame:
    """Exact (pr_auc, roc_auc) with one curve point per distinct score.

    Rows are counted per distinct score first. The curve runs over ranges of
    scores, so a continuous score may have as many distinct values as rows.
    PR starts at (0, precision of the first point); both use trapezoids. An
    area is null where a class is missing.
    """
    per_score = scored.groupBy((-F.col(score)).alias("_order")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg"))
    points = per_score.select(F.lit(0).alias("_all"), "_order", "_pos", "_neg", F.col("_pos").alias("_tp"), F.col("_neg").alias("_fp"))
    curve = running(points, "_all", ["_order"], ["_tp", "_fp"], partitions=partitions)
    tp0, fp0 = F.col("_tp") - F.col("_pos"), F.col("_fp") - F.col("_neg")  # at the point before
    precision = F.try_divide(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    before = F.coalesce(F.try_divide(tp0, tp0 + fp0), precision)
    areas = curve.agg(F.sum(F.col("_pos") * (precision + before) / 2).alias("_pr"),
                      F.sum(F.col("_neg") * (F.col("_tp") + tp0) / 2).alias("_roc"),
                      F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return areas.select(F.try_divide("_pr", "_p").alias("pr_auc"), F.try_divide("_roc", F.col("_p").cast("double") * F.col("_n")).alias("roc_auc"))
