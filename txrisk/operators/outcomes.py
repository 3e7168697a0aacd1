"""How reviews turned out: case outcomes per analyst, review models against labels, early-approval cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.cases import assigned_analyst, with_status
from txrisk.operators.investigate import parse_reply, usable_reply
from txrisk.operators.ordering import global_rank
from txrisk.sources.tables import table_order

MICROS_PER_HOUR = 3_600_000_000
FRAUD_VERDICTS = ["block", "flag", "escalate"]


def last_labels(raw: DataFrame) -> DataFrame:
    """Label of each transaction id in its last row in table order, where that is 0 or 1."""
    last = raw.groupBy("transaction_id").agg(F.max_by("label", table_order(raw)).alias("_label"))
    return last.filter(F.col("_label").isin(0, 1))


def exact_median(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Median of ``value`` per ``key`` (null is a key), the mean of the middle two for an even count.

    The rows are ranked in one global order, so a key that holds most of them
    is spread over many tasks.
    """
    ranked = global_rank(rows.select(F.col(key).alias("_key"), F.col(value).alias("_value")), ["_key", "_value"], "_rank")
    spans = ranked.groupBy(F.col("_key").alias(key)).agg(F.min("_rank").alias("_first"), F.max("_rank").alias("_last"))
    twice = F.col("_first") + F.col("_last")
    middle = F.col("_rank").between(F.floor(twice / 2), F.ceil(twice / 2))
    return (ranked.join(spans, F.col("_key").eqNullSafe(F.col(key)) & middle)
                  .groupBy(key).agg(F.avg("_value").alias(out)))


def _with_median(report: DataFrame, medians: DataFrame, key: str) -> DataFrame:
    m = medians.withColumnRenamed(key, "_key")
    return report.join(m, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")


def judged_cases(updates: DataFrame) -> DataFrame:
    """Each case with its analyst, transaction, opening time and outcome, null while unresolved.

    The outcome is the latest resolution, fraud where two are equally late.
    """
    rows = with_status(updates)
    status, at = F.col("_s"), F.col("updated_at")
    resolved = status.isin("resolved_fraud", "resolved_legit")
    return rows.groupBy("case_id").agg(
        assigned_analyst().alias("assigned_to"),
        F.coalesce(F.max_by("transaction_id", F.when(status.isNotNull(), F.struct("updated_at", "_rank"))),
                   F.min("transaction_id")).alias("transaction_id"),
        F.min(F.when(status.isNotNull(), at)).alias("_opened"),
        F.max(F.when(resolved, F.struct(at.alias("at"), (status == "resolved_fraud").cast("int").alias("fraud"))))
         .alias("_outcome"))


def case_outcomes(updates: DataFrame, raw: DataFrame) -> DataFrame:
    """Cases, outcomes, agreement with the labels and hours to resolution per analyst."""
    cases = judged_cases(updates)
    hours = (F.unix_micros("_outcome.at") - F.unix_micros("_opened")) / MICROS_PER_HOUR
    judged = (cases.join(last_labels(raw), "transaction_id", "left")
                   .select("assigned_to", F.col("_outcome.fraud").alias("_fraud"), "_label", hours.alias("_hours")))
    fraud, label = F.col("_fraud"), F.col("_label")
    report = judged.groupBy("assigned_to").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(fraud == 1).alias("fraud"), F.count_if(fraud == 0).alias("legit"),
        F.count_if(fraud.isNull()).alias("unresolved"),
        F.count_if(fraud.isNotNull() & label.isNotNull()).alias("labelled"), F.count_if(fraud == label).alias("agreed"))
    return _with_median(report, exact_median(judged.filter("_hours IS NOT NULL"), "assigned_to", "_hours", "median_hours"),
                        "assigned_to")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, F.lit(0.0)).otherwise(part / whole)


def review_model_eval(replies: DataFrame, raw: DataFrame) -> DataFrame:
    """Outages, readability, agreement with the fraud labels and median latency of each review model."""
    decision, _, _, failed = parse_reply(F.col("reply"))
    answered = usable_reply(F.col("reply"))
    kind = F.when(~answered, "outage").when(failed, "unreadable").otherwise("verdict")
    judged = (replies.select("transaction_id", "model", kind.alias("_kind"), decision.isin(FRAUD_VERDICTS).alias("_fraud"))
                     .join(last_labels(raw), "transaction_id", "left"))
    verdict, fraud, label = F.col("_kind") == "verdict", F.col("_fraud"), F.col("_label")
    counts = judged.groupBy("model").agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(F.col("_kind") == "outage").alias("outages"),
        F.count_if(F.col("_kind") == "unreadable").alias("unreadable"),
        F.count_if(verdict & label.isNull()).alias("unlabelled"),
        F.count_if(verdict & fraud & (label == 1)).alias("tp"), F.count_if(verdict & fraud & (label == 0)).alias("fp"),
        F.count_if(verdict & ~fraud & (label == 0)).alias("tn"), F.count_if(verdict & ~fraud & (label == 1)).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p, r = F.col("precision"), F.col("recall")
    scored = (counts.withColumns({"precision": _ratio(tp, tp + fp), "recall": _ratio(tp, tp + fn)})
                    .withColumn("f1", _ratio(2 * p * r, p + r)))
    timed = replies.filter(F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms"))
    return _with_median(scored, exact_median(timed, "model", "latency_ms", "median_latency_ms"), "model")


def triage_cut_sweep(spark: SparkSession, decided: DataFrame, cuts: list[float]) -> DataFrame:
    """Decisions and fraud caught or missed for each early-approval cut.

    ``decided`` holds the decision of every row without early approval, and its
    triage score. Rows are counted by score first; the few distinct sums of rule
    weights are then compared with every cut.
    """
    counted = decided.groupBy("triage_score", "decision", F.coalesce(F.col("label") == 1, F.lit(False)).alias("_fraud")).agg(
        F.count(F.lit(1)).alias("_n"))
    judged = (counted.withColumn("cut", F.explode(F.array(*map(F.lit, cuts))))
                     .withColumn("_d", F.when(F.col("triage_score") < F.col("cut"), "approve").otherwise(F.col("decision"))))
    names = {"approved": "approve", "flagged": "flag", "blocked": "block", "escalated": "escalate"}
    total = lambda condition: F.sum(F.when(condition, F.col("_n")).otherwise(0))
    sums = judged.groupBy("cut").agg(
        *[total(F.col("_d") == d).alias(name) for name, d in names.items()],
        total(F.col("_fraud") & (F.col("_d") != "approve")).alias("fraud_caught"),
        total(F.col("_fraud") & (F.col("_d") == "approve")).alias("fraud_missed"))
    every_cut = spark.createDataFrame([(c,) for c in cuts], "cut double")
    caught, missed = F.col("fraud_caught"), F.col("fraud_missed")
    return every_cut.join(sums, "cut", "left").fillna(0).withColumn("recall", _ratio(caught, caught + missed))
