"""The daily job chain, in dependency order.

card load check → card bronze, silver, gold → baseline training, and
transaction bronze and gold → replay. Each step reads what the previous ones
wrote, so a failed step stops the chain before anything depends on it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txrisk.plans import cards, model, replay, transactions

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
])


def scheduled_refresh_job(spark: SparkSession, tables_dir: str,
                          min_card_rows: int = cards.DEFAULT_MIN_CARD_ROWS) -> DataFrame:
    """Run the chain and return one row per step with its output rows and duration."""
    made: dict[str, DataFrame] = {}  # each step's written result
    steps = [
        ("card_load_check", lambda: cards.card_load_check_job(spark, tables_dir, min_card_rows)),
        ("card_gold", lambda: cards.card_gold_job(spark, tables_dir)),
        ("train_baseline", lambda: model.train_baseline_job(spark, tables_dir, made["card_gold"])),
        ("transaction_gold", lambda: transactions.transaction_gold_job(spark, tables_dir)),
        ("replay", lambda: replay.replay_job(spark, tables_dir, (made["card_gold"], made["transaction_gold"]))),
    ]
    done = []
    for name, run in steps:
        start = time.perf_counter()
        made[name] = run()
        done.append((name, made[name].count(), time.perf_counter() - start))
    return spark.createDataFrame(done, STEP_SCHEMA)
