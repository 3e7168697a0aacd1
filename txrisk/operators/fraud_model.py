"""A fraud model of transactions and their customers' history, beside the rules.

It sees what is known when a transaction arrives: amount, time, channel, stored
features and what the customer did before. Ids, the scenario and the label are
never inputs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.time import utc_hour
from txrisk.operators.model import class_weight_of, with_weights
from txrisk.operators.similar import COMPONENTS

CUT_STEPS = 1000

# Training holds every row in memory, cut into parts of this many, so a task's share does not grow with the table.
ROWS_PER_PART = 250_000


def inputs() -> Column:
    """The model's inputs of a decided row with point-in-time history."""
    amount, flag = F.col("amount"), lambda c: F.coalesce(c, F.lit(False)).cast("double")
    stored = [F.try_element_at("features", F.lit(name)) for name in COMPONENTS]
    return F.array(amount, F.log1p(F.abs(amount)), utc_hour(F.col("transaction_timestamp")).cast("double"),
                   *[flag(F.col("channel") == c) for c in ("online", "pos", "atm")], F.col("tx_count_24h").cast("double"),
                   flag(F.col("has_country_history") & ~F.col("country_known")), flag(F.col("has_device_history") & ~F.col("device_known")),
                   flag(F.size("features") > 0), *[F.when(F.abs(v) < float("inf"), v).otherwise(0.0) for v in stored])


def in_parts(data: DataFrame, rows: int) -> DataFrame:
    """``data`` of ``rows`` rows in enough partitions that each holds about ``ROWS_PER_PART`` at most."""
    parts = -(-rows // ROWS_PER_PART)
    return data.repartition(parts) if data.rdd.getNumPartitions() < parts else data


def fit(train: DataFrame, iterations: int = 20, depth: int = 4, seed: int = 7) -> GBTClassificationModel:
    """Gradient-boosted trees over ``features, label``, both classes weighing the same."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    data = with_weights(train, class_weight_of(counts)).select(array_to_vector("features").alias("_in"), F.col("label").cast("double"), "weight")
    return GBTClassifier(featuresCol="_in", labelCol="label", weightCol="weight", maxIter=iterations, maxDepth=depth, seed=seed).fit(in_parts(data, sum(counts.values())))


def scores(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``score``, the fraud probability, to rows with ``features``."""
    judged = model.transform(rows.withColumn("_in", array_to_vector("features")))
    return judged.select(*[c for c in rows.columns if c != "features"], vector_to_array("probability")[1].alias("score"))


def best_cut(scored: DataFrame) -> float:
    """The cut, of ``CUT_STEPS``, with the best F1 of the fraud class."""
    step = F.floor(F.col("score") * CUT_STEPS)
    counts = sorted(((r["s"], r["fraud"], r["n"]) for r in scored.groupBy(step.alias("s")).agg(
        F.sum("label").alias("fraud"), F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    frauds, caught, flagged, best = sum(c[1] for c in counts), 0, 0, (0.0, 1.0)
    for s, fraud, n in counts:
        caught, flagged = caught + fraud, flagged + n
        best = max(best, (2 * caught / (flagged + frauds), s / CUT_STEPS))
    return best[1]
