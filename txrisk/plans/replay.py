"""Replay jobs: decide all labelled gold rows, then report on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import __version__, config
from txrisk.operators import replay as rp
from txrisk.operators import reports as rep
from txrisk.plans.cards import card_gold_frame
from txrisk.plans.transactions import feature_store, transaction_layers
from txrisk.session import table_path
from txrisk.sources import lake as lk


def gold_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(card gold, transaction gold) written once to the lake and read back.

    The replay's context aggregates then scan typed, column-pruned Parquet
    instead of re-deriving gold rows from the raw text in every branch.
    """
    lake = lk.lake_for(spark, tables_dir)
    _, txn_gold = transaction_layers(spark, tables_dir)
    cards = lk.write_and_read(card_gold_frame(spark, tables_dir), lake.path("gold", "cards_for_replay"))
    txns = lk.write_and_read(txn_gold, lake.path("gold", "transactions_for_replay"))
    return cards, txns


def replay_frame(spark: SparkSession, tables_dir: str, gold: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Replay results of all card and transaction gold rows, not written; ``gold`` may give both tables as written before."""
    cards, txns = gold or gold_tables(spark, tables_dir)
    return rp.replay(cards, txns, feature_store(spark, tables_dir))


def results_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the results over the present inputs and rules belong: a table named by their fingerprint."""
    inputs = [table_path(tables_dir, name) for name in ("card_raw", "txn_raw", "feature_loads")]
    fingerprint = lk.inputs_fingerprint(spark, inputs, __version__, config.DEFAULT_ENGINE)
    return lk.lake_for(spark, tables_dir).path("results", f"agent_decisions/{fingerprint}")


def replay_results(spark: SparkSession, tables_dir: str, gold: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Replay results, written as the newest version of the results table and read back."""
    return lk.write_and_read(replay_frame(spark, tables_dir, gold), results_path(spark, tables_dir))


def finished_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results of the last replay of the present inputs; replays only if there is none."""
    path = results_path(spark, tables_dir)
    return lk.read_latest(spark, path) if lk.finished_versions(spark, path) else replay_results(spark, tables_dir)


def replay_job(spark: SparkSession, tables_dir: str, gold: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Write the replay results table (overwrite) and its per-source summary."""
    lake = lk.lake_for(spark, tables_dir)
    results = replay_results(spark, tables_dir, gold)
    lk.write_table(rep.replay_summary(results), lake.path("reports", "replay_summary"))
    return results.select(*rp.RESULT_COLUMNS)


def decision_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.decision_share(finished_results(spark, tables_dir))


def scenario_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.scenario_accuracy(finished_results(spark, tables_dir))


def replay_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.replay_summary(finished_results(spark, tables_dir))


def decision_eval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and precision/recall/F1 of replayed decisions per source.

    The rows are appended, with the evaluation time, to the decision metrics table.
    """
    lake = lk.lake_for(spark, tables_dir)
    evaluated = lk.write_and_read(rep.decision_eval(finished_results(spark, tables_dir)),
                                  lake.path("metrics", "decision_eval_run"))
    lk.append_table(evaluated.withColumn("evaluated_at", F.current_timestamp()),
                    lake.path("metrics", "agent_eval"))
    return evaluated


def sample_rows_job(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    _, txn_gold = transaction_layers(spark, tables_dir)
    return rp.sample_rows(card_gold_frame(spark, tables_dir), txn_gold, n)


def amount_scorer(review: float = 2000.0, block: float = 5000.0):
    """A scorer that judges by amount alone, for runs without a scoring service; rows without an amount are refused.

    Built as a closure so it is shipped to Python workers by value.
    """
    def score(request: dict) -> dict:
        amount = request["amount"]
        if amount is None or amount != amount:
            return {"error": "no amount"}
        risk = min(abs(amount) / (2 * block), 1.0)
        decision, level = ("block", "high") if amount >= block else ("flag", "medium") if amount >= review else ("approve", "low")
        return {"decision": decision, "risk_score": risk, "risk_level": level, "reasons": [f"amount {amount:.2f}"]}
    return score


def score_external_job(spark: SparkSession, tables_dir: str, scorer=None,
                       concurrency: int | None = None) -> DataFrame:
    """Score the aligned gold rows with an outside scorer, by default one that judges by amount.
    """
    _, txn_gold = transaction_layers(spark, tables_dir)
    rows = rp.union_sources(card_gold_frame(spark, tables_dir), txn_gold)
    return rp.score_external(rows, scorer or amount_scorer(), concurrency)
