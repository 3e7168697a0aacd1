"""Jobs of the budgeted review: queue, prompts, replies, reuse, inference, verdicts, usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.config import ReviewConfig
from txrisk.operators import audit as au
from txrisk.operators import investigate as inv
from txrisk.operators import outcomes
from txrisk.plans.audit import log_events
from txrisk.plans.stores import reply_store, storable_reply
from txrisk.plans.transactions import decisions, raw_transactions
from txrisk.sources import lake as lk
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW, read_input

QUEUE_COLUMNS = ["transaction_id", "transaction_timestamp", "risk_score", "rank", "admitted"]


def decided_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions of the raw transactions, written once and read back, with a row key."""
    lake = lk.lake_for(spark, tables_dir)
    decided, _ = decisions(spark, tables_dir)
    decided = decided.withColumn("_req", F.concat_ws("#", F.col(SOURCE_FILE), F.col(SOURCE_ROW).cast("string")))
    return lk.write_and_read(decided, lake.path("gold", "decisions_for_review"))


def queue(spark: SparkSession, tables_dir: str, budget: int) -> DataFrame:
    return inv.review_queue(decided_rows(spark, tables_dir), budget)


def review_queue_job(spark: SparkSession, tables_dir: str, budget: int = config.DEFAULT_REVIEW.budget) -> DataFrame:
    """Review candidates in event order with their rank; at most ``budget`` admitted."""
    q = queue(spark, tables_dir, budget)
    return q.select("transaction_id", "transaction_timestamp", F.col("rule_risk_score").alias("risk_score"),
                    "rank", "admitted")


def review_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence prompt, audit hash and cache key of each admitted candidate."""
    admitted = queue(spark, tables_dir, config.DEFAULT_REVIEW.budget).filter("admitted")
    return inv.with_prompts(admitted).select("transaction_id", "rank", "prompt", "prompt_hash", "cache_key")


def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "review_replies")


def parse_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision, confidence and reasoning of every raw review-model reply."""
    return inv.parse_verdicts(replies(spark, tables_dir))


def reuse_responses_job(spark: SparkSession, tables_dir: str, ttl_seconds: int = config.DEFAULT_REVIEW.ttl_seconds) -> DataFrame:
    """Per review request: whether a stored reply, fresh at that time, answers it."""
    return inv.reuse_responses(read_input(spark, tables_dir, "review_requests"), replies(spark, tables_dir), ttl_seconds)


def recorded_responder():
    """Responder that answers with the reply recorded for the request, if any.

    Built as a closure so it is shipped to Python workers by value.
    """
    def respond(request: dict) -> str:
        return request.get("recorded_reply")
    return respond


def batch_infer_job(spark: SparkSession, tables_dir: str, responder=None, concurrency: int = 4,
                    review: ReviewConfig = config.DEFAULT_REVIEW) -> DataFrame:
    """Answer the admitted requests, from stored answers to the same prompt where fresh, else by the responder.

    Without a responder, the recorded replies of the review model answer. Requests with the same prompt
    share one call. Usable answers are stored by the prompt's cache key, so running again within the
    time to live calls nobody. ``called`` tells the calls of this run from stored answers.
    """
    lake = lk.lake_for(spark, tables_dir)
    store = lake.path("stores", "review_answers")
    admitted = inv.with_prompts(queue(spark, tables_dir, review.budget).filter("admitted"), review)
    admitted = lk.write_and_read(admitted.select("transaction_id", "rank", "prompt", "cache_key"), lake.path("review", "requests"))
    recorded = reply_store(replies(spark, tables_dir)).filter(F.col("model") == review.model).select(
        "transaction_id", F.col("reply").alias("recorded_reply"))
    misses = admitted.join(recorded, "transaction_id", "left").dropDuplicates(["cache_key"])
    if lk.table_exists(spark, store):
        fresh = F.col("replied_at") > F.current_timestamp() - F.make_dt_interval(secs=F.lit(review.ttl_seconds))
        stored = lk.read_table(spark, store).filter(fresh).groupBy("cache_key").agg(
            F.max_by(F.struct("reply", "latency_ms", "replied_at"), "replied_at").alias("_a"))
        stored = stored.select("cache_key", "_a.*", F.lit(False).alias("failed"), F.lit(False).alias("called"))
        misses = misses.join(stored, "cache_key", "left_anti")
    else:
        stored = None
    calls = lk.write_and_read(inv.batch_infer(misses, responder or recorded_responder(), concurrency)
                              .withColumns({"replied_at": F.current_timestamp(), "called": F.lit(True)}), lake.path("review", "calls"))
    answers = calls if stored is None else calls.unionByName(stored)
    result = lk.write_and_read(admitted.join(answers, "cache_key"), lake.path("review", "answers"))
    lk.append_table(calls.filter(~F.col("failed") & storable_reply(F.col("reply"))).select(
        "cache_key", "reply", "latency_ms", "replied_at"), store)
    return result.select("transaction_id", "rank", "reply", "latency_ms", "failed", "called")


def verdicts(spark: SparkSession, tables_dir: str, decided: DataFrame | None = None,
             review: ReviewConfig = config.DEFAULT_REVIEW) -> DataFrame:
    decided = decided_rows(spark, tables_dir) if decided is None else decided
    return inv.investigate(inv.review_queue(decided, review.budget), replies(spark, tables_dir), review)


def investigate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the budgeted candidates merged into the final decisions.

    Writes the final decisions table (review verdicts replacing escalations)
    and appends one investigation audit event per candidate.
    """
    lake = lk.lake_for(spark, tables_dir)
    decided = decided_rows(spark, tables_dir)
    v = lk.write_and_read(verdicts(spark, tables_dir, decided), lake.path("review", "verdicts"))
    final = inv.merge_verdicts(decided, v)
    lk.write_table(final, lake.path("gold", "final_decisions"))
    events = (v.join(decided.select("_req", "dataset_source", SOURCE_FILE, SOURCE_ROW), "_req")
               .select(au.trace_id().alias("trace_id"), "transaction_id", "dataset_source",
                       F.lit("investigation").alias("agent_name"), F.lit("investigate").alias("action"),
                       "decision", "risk_score", F.lit(None).cast("string").alias("scenario_type"),
                       F.lit(None).cast("string").alias("policy_result"), "llm_used",
                       F.lit(None).cast("string").alias("prompt_hash"),
                       F.array("reasoning").alias("reasons"), F.current_timestamp().alias("event_time")))
    events = events.withColumn("event_id", F.sha2(F.concat_ws("|", "trace_id", F.lit("review")), 256))
    log_events(lk.write_and_read(events, lake.path("review", "events")), lake.path("logs", "audit"))
    return v.select(*inv.INVESTIGATION_COLUMNS)


def inference_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates, calls, outages, gated requests and parse failures of an investigation run."""
    return inv.inference_usage(verdicts(spark, tables_dir))


def review_model_eval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readability, agreement with the fraud labels and latency of each review model."""
    return outcomes.review_model_eval(replies(spark, tables_dir), raw_transactions(spark, tables_dir))
