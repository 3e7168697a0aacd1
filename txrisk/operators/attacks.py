"""What attacks cost, where card data may leak, and how two decision runs differ.

A transaction id may come several times; its last valid row in table order is
the one that counts. Attacks are cut from each entity's charges by the gaps
between them, over ranges of time, so an entity under constant attack spans many
tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators.ordering import ordered_lag, running
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW


def last_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``transaction_id`` and ``columns`` of each id's last row in table order."""
    last = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*columns), F.struct(SOURCE_FILE, SOURCE_ROW)).alias("_r"))
    return last.select("transaction_id", "_r.*")


def attack_losses(decided: DataFrame, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """One row per attack: its charges, when a decision first stopped one, and what was lost before.

    The charges of one scenario and entity (the merchant for merchant fraud, else the customer) are one
    attack until more than ``gap`` lies between neighbours.
    """
    entity = F.when(F.col("scenario_type") == "merchant_fraud", F.col("merchant_id")).otherwise(F.col("customer_id"))
    charge = (F.col("label") == 1) & (F.col("amount") > 0) & F.col("scenario_type").isin(*config.ATTACK_SCENARIOS)
    rows = last_rows(decided, ["scenario_type", "merchant_id", "customer_id", "label", "amount", "decision", "transaction_timestamp"])
    charges = rows.filter(charge).select(F.struct("scenario_type", entity.alias("entity_id")).alias("_key"), "transaction_id", "amount",
                                         F.col("transaction_timestamp").alias("_t"), (F.col("decision") != "approve").alias("_stopped"))
    order = ["_t", "transaction_id"]
    before = ordered_lag(charges, "_key", order, "_t", "_before")
    starts = F.coalesce(F.col("_t") - F.col("_before") > F.lit(gap), F.lit(True))
    numbered = running(before.withColumn("_attack", starts.cast("long")).drop("_before"), "_key", order, ["_attack"])
    attack = ["_key", "_attack"]
    attacks = numbered.groupBy(*attack).agg(
        F.min("_t").alias("first_at"), F.max("_t").alias("last_at"), F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("amount"),
        F.min(F.when(F.col("_stopped"), F.col("_t"))).alias("stopped_at"))
    missed = numbered.join(attacks.select(*attack, "stopped_at"), attack).filter("stopped_at IS NULL OR _t < stopped_at")
    lost = missed.groupBy(*attack).agg(F.sum("amount").alias("_lost"))
    return attacks.join(lost, attack, "left").select(
        "_key.scenario_type", "_key.entity_id", "first_at", "last_at", "charges", "amount", "stopped_at",
        F.coalesce("_lost", F.lit(0.0)).alias("lost_before"))


def compromise_points(rows: DataFrame, window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Merchants by how many of their customers suffered a first fraud soon after a visit, against what all merchants would suggest."""
    first = rows.filter("label = 1").groupBy("customer_id").agg(F.min("transaction_timestamp").alias("_fraud"))
    wait = F.col("_fraud") - F.col("transaction_timestamp")
    soon = F.coalesce((wait > F.lit(dt.timedelta(0))) & (wait <= F.lit(window)), F.lit(False))
    pairs = (rows.filter("label = 0").select("merchant_id", "customer_id", "transaction_timestamp").join(first, "customer_id", "left")
                 .groupBy("merchant_id", "customer_id").agg(F.bool_or(soon).alias("_victim")))
    base = pairs.groupBy("customer_id").agg(F.bool_or("_victim").alias("_victim")).agg((F.count_if("_victim") / F.count(F.lit(1))).alias("_base"))
    found = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("customers"), F.count_if("_victim").alias("victims"))
    expected = F.col("customers") * F.col("_base")
    return found.crossJoin(F.broadcast(base)).select(  # one row
        "merchant_id", "customers", "victims", expected.alias("expected"), (F.col("victims") - expected).alias("excess"))


def decision_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions by scenario and their decisions in two stored runs over the same rows.

    A row that the earlier run did not accept counts as rejected there.
    """
    place = [SOURCE_FILE, SOURCE_ROW]
    rows = last_rows(after, ["scenario_type", "label", "amount", F.col("decision").alias("after"), *place])
    both = rows.join(before.select(*place, F.col("decision").alias("_before")), place, "left")
    whole = F.rint("amount")  # whole numbers add up exactly in any order, so only the small remainders can lose digits
    return both.groupBy("scenario_type", F.coalesce("_before", F.lit("rejected")).alias("before"), "after").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("label") == 1).alias("fraud"),
        (F.sum(whole) + F.sum(F.nanvl(F.col("amount") - whole, F.lit(0.0)))).alias("amount"))
