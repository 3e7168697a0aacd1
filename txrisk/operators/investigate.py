"""Budgeted review of the riskiest rows by a review model.

Only rows past triage with risk at or above the review cut and a failed
policy are candidates. They are ranked in event order and at most ``budget``
are admitted per run; the rest escalate without a call. Admitted requests are
answered from stored replies when a fresh one exists; only misses reach the
caller-supplied responder, in a bounded number of Python tasks. Replies are
parsed JVM-side with the variant JSON functions.

The candidates' global rank (``ordering.global_rank``) avoids a
single-partition window: it range-partitions the candidates and adds
per-partition offsets from a one-row-per-partition table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk import config
from txrisk.config import ReviewConfig
from txrisk.functions.ids import sha256_hex
from txrisk.operators.ordering import global_rank, running

# --- ranking and budget -----------------------------------------------------------


def candidates(decided: DataFrame) -> DataFrame:
    """Rows the cascade sent to review (past triage, high risk and a failed policy)."""
    return decided.filter(F.col("stages") == 4)


def review_queue(decided: DataFrame, budget: int = config.DEFAULT_REVIEW.budget) -> DataFrame:
    """Candidates in event order with their rank and whether the budget admits them."""
    ranked = global_rank(candidates(decided), ["transaction_timestamp", "transaction_id"])
    return ranked.withColumn("admitted", F.col("rank") <= budget)


# --- prompts -------------------------------------------------------------------------


def evidence_prompt(policy_results: Column) -> Column:
    """JSON evidence of a candidate: id, amount, country, channel, score and every non-passing policy."""
    concerns = F.filter(policy_results, lambda r: r["verdict"] != "pass")
    return F.to_json(F.struct(
        F.col("transaction_id"), F.col("amount"), F.col("country"), F.col("channel"),
        F.round(F.col("rule_risk_score"), 4).alias("risk_score"),
        F.transform(concerns, lambda r: F.struct(r["policy_name"].alias("policy"), r["verdict"].alias("verdict"),
                                                 r["details"].alias("details"))).alias("policy_concerns")))


def with_prompts(rows: DataFrame, review: ReviewConfig = config.DEFAULT_REVIEW) -> DataFrame:
    """Add the user prompt, its audit hash and the response cache key."""
    system = F.lit(config.REVIEW_SYSTEM_PROMPT)
    df = rows.withColumn("prompt", evidence_prompt(F.col("policy_results")))
    return df.withColumns({
        "prompt_hash": F.sha2(F.concat(system, F.lit("||"), F.col("prompt")), 256),
        "cache_key": sha256_hex(F.lit(review.model), system, F.col("prompt"), sep="␟"),
    })


# --- replies ----------------------------------------------------------------------------

_NUMERIC = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def _is_number_type(t: Column) -> Column:
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def parse_reply(reply: Column) -> tuple[Column, Column, Column, Column]:
    """(decision, confidence, reasoning, parse_failed) of a raw reply text.

    Readable: a JSON object whose 'decision' is absent or non-null and whose
    'confidence' is absent, a number or text holding a number. The decision
    is lower-cased (not trimmed) and anything outside the vocabulary
    escalates. Unreadable replies escalate with confidence 0.
    """
    v = F.try_parse_json(reply)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    dec_v = F.variant_get(v, "$.decision", "variant")
    conf_v = F.variant_get(v, "$.confidence", "variant")
    conf_t = F.schema_of_variant(conf_v)
    conf_text = F.try_variant_get(v, "$.confidence", "string")
    conf_from_text = conf_text.try_cast("double")
    decision_ok = dec_v.isNull() | ~F.is_variant_null(dec_v)
    conf_ok = (conf_v.isNull()
               | (~F.is_variant_null(conf_v) & _is_number_type(conf_t))
               | ((conf_t == "STRING") & conf_from_text.isNotNull()))
    readable = is_object & F.coalesce(decision_ok & conf_ok, F.lit(False))

    text = F.lower(F.try_variant_get(v, "$.decision", "string"))
    decision = F.when(text.isin(*config.DECISIONS), text).otherwise(F.lit("escalate"))
    confidence = (F.when(conf_v.isNull(), F.lit(0.0))
                   .when(_is_number_type(conf_t), F.try_variant_get(v, "$.confidence", "double"))
                   .otherwise(conf_from_text))
    reasoning_v = F.variant_get(v, "$.reasoning", "variant")
    reasoning = F.when(reasoning_v.isNull(), F.lit(config.NO_REASONING)).otherwise(
        F.try_variant_get(v, "$.reasoning", "string"))
    failed_text = F.concat(F.lit(config.PARSE_FAILED_PREFIX), F.substring(F.coalesce(reply, F.lit("")), 1, 200))
    return (F.when(readable, decision).otherwise(F.lit("escalate")),
            F.when(readable, confidence).otherwise(F.lit(0.0)),
            F.when(readable, reasoning).otherwise(failed_text),
            ~readable)


def parse_verdicts(replies: DataFrame) -> DataFrame:
    decision, confidence, reasoning, failed = parse_reply(F.col("reply"))
    return replies.select("transaction_id", "model", "replied_at", decision.alias("decision"),
                          confidence.alias("confidence"), reasoning.alias("reasoning"),
                          failed.alias("parse_failed"))


def usable_reply(reply: Column) -> Column:
    return reply.isNotNull() & (reply != "") & (reply != config.OUTAGE_TEXT)


def reuse_responses(requests: DataFrame, replies: DataFrame, ttl_seconds: int = config.DEFAULT_REVIEW.ttl_seconds,
                    partitions: int | None = None) -> DataFrame:
    """Per request: the latest usable reply given within the time to live before it (a hit), or none.

    Both sides are first reduced to one row per (transaction, model) and instant. The latest reply so far
    then runs over ranges of instants, so a transaction asked or answered very often spans many tasks.
    """
    key = F.struct("transaction_id", "model").alias("_key")
    none = F.lit(None).cast("struct<replied_at:timestamp,reply:string>")
    moments = (replies.filter(usable_reply(F.col("reply"))).select(key, F.col("replied_at").alias("_at"), F.struct("replied_at", "reply").alias("_last"))
                      .unionByName(requests.select(key, F.col("requested_at").alias("_at"), none.alias("_last")))
                      .groupBy("_key", "_at").agg(F.max("_last").alias("_last")))
    latest = running(moments, "_key", ["_at"], maxes=["_last"], partitions=partitions)
    same = (F.struct("transaction_id", "model") == F.col("_key")) & (F.col("requested_at") == F.col("_at"))
    fresh = F.col("_last.replied_at") > F.col("requested_at") - F.make_dt_interval(secs=F.lit(ttl_seconds))
    answer = F.when(fresh, F.col("_last"))
    return requests.join(latest, same, "left").select(
        "transaction_id", "model", "requested_at", answer.isNotNull().alias("hit"),
        answer["reply"].alias("reply"), answer["replied_at"].alias("replied_at"))


Responder = Callable[[dict], str]

INFER_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("reply", T.StringType()), T.StructField("latency_ms", T.DoubleType()),
    T.StructField("failed", T.BooleanType()),
])


def batch_infer(misses: DataFrame, responder: Responder, concurrency: int = 4) -> DataFrame:
    """Send each miss to ``responder`` in ``concurrency`` Python tasks.

    ``misses`` holds a row per ``cache_key`` with its ``prompt`` and any
    columns the responder reads. Each call is timed; an exception, or an
    empty answer, is replaced by the outage text and marked failed. The
    result should be written once before use, so a task retry or a second
    action never repeats calls that already succeeded.
    """
    outage_text = config.OUTAGE_TEXT
    columns = [f.name for f in INFER_SCHEMA.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.to_dict("records"):
                start = time.perf_counter()
                try:
                    text = responder(rec)
                    failed = not text
                except Exception:
                    text, failed = None, True
                out.append({"cache_key": rec["cache_key"],
                            "reply": outage_text if failed else text,
                            "latency_ms": (time.perf_counter() - start) * 1000.0, "failed": failed})
            yield pd.DataFrame(out, columns=columns)

    return misses.repartition(concurrency).mapInPandas(run, INFER_SCHEMA)


# --- investigation -------------------------------------------------------------------------

INVESTIGATION_COLUMNS = ["transaction_id", "risk_score", "decision", "confidence", "reasoning", "llm_used",
                         "gated", "model_version"]


def investigate(queue: DataFrame, replies: DataFrame, review: ReviewConfig = config.DEFAULT_REVIEW) -> DataFrame:
    """Verdict of every candidate from the recorded replies of the review model.

    ``queue`` is ``review_queue`` output with a ``_req`` row key. A
    candidate's answer is its latest reply of the model given at or after
    the transaction time; no reply, or an empty or outage reply, is an outage.
    """
    recorded = replies.filter(F.col("model") == review.model).select(
        "transaction_id", F.col("replied_at").alias("_at"), F.col("reply").alias("_reply"))
    admitted = queue.filter("admitted")
    answered = (admitted.select("_req", "transaction_id", "transaction_timestamp")
                        .join(recorded, "transaction_id", "left")
                        .filter(F.col("_at").isNull() | (F.col("_at") >= F.col("transaction_timestamp")))
                        .groupBy("_req")
                        .agg(F.max_by("_reply", "_at").alias("answer"), F.max("_at").alias("answered_at")))
    df = queue.join(answered, "_req", "left")
    decision, confidence, reasoning, failed = parse_reply(F.col("answer"))
    outage = ~usable_reply(F.col("answer")) | F.col("answered_at").isNull()
    gated = ~F.col("admitted")
    return df.select(
        "_req", "transaction_id", "transaction_timestamp", F.col("rule_risk_score").alias("risk_score"),
        F.when(gated | outage, F.lit("escalate")).otherwise(decision).alias("decision"),
        F.when(gated | outage, F.lit(0.0)).otherwise(confidence).alias("confidence"),
        F.when(gated, F.lit(config.GATED_REASONING)).when(outage, F.lit(config.OUTAGE_REASONING))
         .otherwise(reasoning).alias("reasoning"),
        (~gated & ~outage).alias("llm_used"), gated.alias("gated"),
        F.lit(config.INVESTIGATION_VERSION).alias("model_version"),
        (~gated & ~outage & failed).alias("parse_failed"), (~gated & outage).alias("outage"))


def merge_verdicts(decided: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Final decisions: the review verdicts replace the escalations of the candidates."""
    v = verdicts.select("_req", F.col("decision").alias("_v_decision"), F.col("reasoning").alias("_v_reasoning"),
                        F.col("llm_used").alias("_v_llm"))
    df = decided.join(v, "_req", "left")
    reviewed = F.col("_v_decision").isNotNull()
    reasons = F.when(reviewed & (F.col("_v_reasoning") != ""),
                     F.concat(F.slice("reasons", 1, 3), F.array(F.concat(F.lit("Investigation: "),
                                                                          F.col("_v_reasoning")))))
    reasons = reasons.when(reviewed, F.slice("reasons", 1, 3)).otherwise(F.col("reasons"))
    return (df.withColumns({
        "decision": F.when(reviewed, F.col("_v_decision")).otherwise(F.col("decision")),
        "llm_used": F.when(reviewed, F.col("_v_llm")).otherwise(F.col("llm_used")),
        "reasons": reasons,
    }).drop("_v_decision", "_v_reasoning", "_v_llm"))


def inference_usage(verdicts: DataFrame) -> DataFrame:
    """Candidates, calls, outages, gated requests and parse failures of a run."""
    return verdicts.agg(F.count(F.lit(1)).alias("candidates"), F.count_if("llm_used").alias("calls"),
                        F.count_if("outage").alias("outages"), F.count_if("gated").alias("gated"),
                        F.count_if("parse_failed").alias("parse_failures"))
