"""Labelled attack data: expand attack plans into transaction rows.

Each plan row (entity, base time, event count, home country and device)
explodes into its events with ``sequence``; every draw comes from a hash of
the seed, plan id, part and event index, so the rows do not depend on
partitioning or retries, and plans spread over all tasks however many there
are. Amounts are uniform draws rounded to cents.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import draws as D
from txrisk.functions.ids import uuid_like
from txrisk.schemas import TIMED_TRANSACTION_COLUMNS

# Countries an account takeover comes from.
TAKEOVER_COUNTRIES = ["NG", "RU", "BR", "CN"]
# Countries of merchant-fraud victims.
MERCHANT_FRAUD_COUNTRIES = ["US", "GB", "DE", "FR"]
# Countries of background traffic.
BACKGROUND_COUNTRIES = ["US", "GB", "DE", "FR", "ES", "IT", "NL", "BE"]


@dataclass(frozen=True)
class ScenarioDefaults:
    """Default size and ranges of each attack; overrides return a new object."""

    seed: int = 42
    card_testing_events: int = 10
    card_testing_amount: tuple[float, float] = (0.5, 2.0)
    card_testing_interval_s: int = 30
    card_testing_merchants: int = 50
    takeover_events: int = 3
    takeover_amount: tuple[float, float] = (500.0, 5000.0)
    takeover_gap_minutes: tuple[int, int] = (5, 20)
    takeover_merchants: int = 20
    merchant_fraud_customers: int = 15
    merchant_fraud_amount: tuple[float, float] = (50.0, 500.0)
    merchant_fraud_gap_hours: tuple[int, int] = (1, 4)
    merchant_fraud_refund_ratio: float = 0.6
    merchant_fraud_refund_days: tuple[int, int] = (1, 7)
    velocity_events: int = 20
    velocity_amount: tuple[float, float] = (10.0, 200.0)
    velocity_step_s: int = 5
    velocity_jitter_s: tuple[int, int] = (0, 2)
    velocity_merchants: int = 30


@dataclass(frozen=True)
class BackgroundDefaults:
    """Legitimate background traffic."""

    seed: int = 42
    rows: int = 5000
    customers: int = 500
    merchants: int = 200
    days: int = 30
    start: str = "2024-01-01 00:00:00"
    amount_mean: float = 88.0
    amount_sd: float = 150.0
    amount_range: tuple[float, float] = (0.5, 3000.0)
    max_draws: int = 32
    channels: tuple[tuple[str, float], ...] = field(default=(("online", 0.6), ("pos", 0.3), ("atm", 0.1)))


def with_overrides(defaults, **overrides):
    """A copy of ``defaults`` with ``overrides`` applied; the defaults never change."""
    return replace(defaults, **overrides) if overrides else defaults


# Events of one plan are expanded in blocks of this size; blocks are spread over tasks.
EXPANSION_BLOCK = 4096


def _expand(plans: DataFrame, scenario: str, default_n: int) -> DataFrame:
    """One row per (plan, i) of the plans of ``scenario``; zero events give no rows.

    Expansion is two-level: each plan first becomes one row per block of
    events, the blocks are hash-partitioned, and only then does each block
    expand into its events. No array holds more than one block, and a plan
    with a huge event count spreads over many tasks.
    """
    n = F.coalesce(F.col("num_events"), F.lit(default_n))
    rows = plans.filter((F.col("scenario") == scenario) & (n > 0)).withColumn("_n", n)
    blocks = F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / EXPANSION_BLOCK).cast("int"))
    rows = rows.withColumn("_block", F.explode(blocks))
    rows = rows.repartition("plan_id", "_block")
    first = F.col("_block") * EXPANSION_BLOCK
    last = F.least(first + (EXPANSION_BLOCK - 1), F.col("_n") - 1)
    return rows.withColumn("i", F.explode(F.sequence(first, last))).drop("_n", "_block")


def _key(part: str) -> list[Column]:
    return [F.col("plan_id"), F.lit(part), F.col("i")]


def _plan_key(part: str) -> list[Column]:
    return [F.col("plan_id"), F.lit(part)]


def _layout(df: DataFrame, scenario: str, seed: int, part: str = "event") -> DataFrame:
    return df.select(
        uuid_like(F.lit(seed), F.lit(scenario), F.col("plan_id").cast("string"), F.lit(part),
                  F.col("i").cast("string")).alias("transaction_id"),
        "customer_id", "merchant_id", "amount", F.lit("EUR").alias("currency"), "country", "channel", "device_id",
        "transaction_timestamp", F.lit(1).alias("label"), F.lit(scenario).alias("scenario_type"),
        F.lit("synthetic").alias("dataset_source"))


def _new_device(seed: int, part: str) -> Column:
    """A device id for the plan, never equal to its home device."""
    d = F.concat(F.lit("dev-"), F.substring(F.sha2(F.concat_ws("|", F.lit(seed), F.lit(part),
                                                                 F.col("plan_id").cast("string")), 256), 1, 12))
    return F.when(d == F.col("home_device"), F.concat(d, F.lit("x"))).otherwise(d)


def _pool_merchant(seed: int, prefix: str, size: int, *key: Column) -> Column:
    idx = D.uniform_int(seed, f"{prefix}:merchant", 0, size - 1, *key)
    return F.concat(F.lit(f"mrc-{prefix}-"), F.lpad(idx.cast("string"), 4, "0"))


def card_testing(plans: DataFrame, d: ScenarioDefaults = ScenarioDefaults()) -> DataFrame:
    """Bursts of small online probe charges from one new device."""
    s = d.seed
    rows = _expand(plans, "card_testing", d.card_testing_events)
    rows = rows.select(
        "*", F.col("entity_id").alias("customer_id"),
        _pool_merchant(s, "ct", d.card_testing_merchants, *_key("ct")).alias("merchant_id"),
        D.uniform_cents(s, "ct:amount", *d.card_testing_amount, *_key("ct")).alias("amount"),
        D.pick_weighted(s, "ct:country", [("US", 3.0), ("GB", 1.0)], *_key("ct")).alias("country"),
        F.lit("online").alias("channel"), _new_device(s, "ct").alias("device_id"),
        F.timestamp_add("SECOND", F.col("i") * d.card_testing_interval_s, F.col("base_time"))
         .alias("transaction_timestamp"))
    return _layout(rows, "card_testing", s)


def account_takeover(plans: DataFrame, d: ScenarioDefaults = ScenarioDefaults()) -> DataFrame:
    """A few large online charges from a new device in a risky country other than home."""
    s = d.seed
    rows = _expand(plans, "account_takeover", d.takeover_events)
    choices = F.array_remove(F.array(*[F.lit(c) for c in TAKEOVER_COUNTRIES]), F.coalesce("home_country", F.lit("")))
    pick = D.uniform(s, "ato:country", *_plan_key("ato"))
    country = F.element_at(choices, (F.floor(pick * F.size(choices)) + 1).cast("int"))
    gap = D.uniform_int(s, "ato:gap", *d.takeover_gap_minutes, *_key("ato"))
    rows = rows.select(
        "*", F.col("entity_id").alias("customer_id"),
        _pool_merchant(s, "ato", d.takeover_merchants, *_key("ato")).alias("merchant_id"),
        D.uniform_cents(s, "ato:amount", *d.takeover_amount, *_key("ato")).alias("amount"),
        country.alias("country"), F.lit("online").alias("channel"), _new_device(s, "ato").alias("device_id"),
        F.timestamp_add("MINUTE", F.col("i") * gap, F.col("base_time")).alias("transaction_timestamp"))
    return _layout(rows, "account_takeover", s)


def merchant_fraud(plans: DataFrame, d: ScenarioDefaults = ScenarioDefaults()) -> DataFrame:
    """Charges to many new customers at one merchant, most refunded days later."""
    s = d.seed
    rows = _expand(plans, "merchant_fraud", d.merchant_fraud_customers)
    gap = D.uniform_int(s, "mf:gap", *d.merchant_fraud_gap_hours, *_key("mf"))
    charges = rows.select(
        "*", F.concat(F.lit("cust-mf-"), F.substring(F.sha2(F.concat_ws(
            "|", F.lit(s), F.col("plan_id").cast("string"), F.col("i").cast("string")), 256), 1, 16)).alias("customer_id"),
        F.col("entity_id").alias("merchant_id"),
        D.uniform_cents(s, "mf:amount", *d.merchant_fraud_amount, *_key("mf")).alias("amount"),
        D.pick(s, "mf:country", MERCHANT_FRAUD_COUNTRIES, *_key("mf")).alias("country"),
        D.pick(s, "mf:channel", ["online", "pos"], *_key("mf")).alias("channel"),
        F.concat(F.lit("dev-mf-"), F.substring(F.sha2(F.concat_ws(
            "|", F.lit(s), F.lit("dev"), F.col("plan_id").cast("string"), F.col("i").cast("string")), 256), 1, 12))
         .alias("device_id"),
        F.timestamp_add("HOUR", F.col("i") * gap, F.col("base_time")).alias("transaction_timestamp"),
        (D.uniform(s, "mf:refund", *_key("mf")) < d.merchant_fraud_refund_ratio).alias("_refund"),
        D.uniform_int(s, "mf:refund_days", *d.merchant_fraud_refund_days, *_key("mf")).alias("_days"))
    refunds = (charges.filter("_refund")
                      .withColumn("amount", -F.col("amount"))
                      .withColumn("transaction_timestamp",
                                  F.timestamp_add("DAY", F.col("_days"), F.col("transaction_timestamp"))))
    return _layout(charges, "merchant_fraud", s, "charge").unionByName(_layout(refunds, "merchant_fraud", s, "refund"))


def velocity_attack(plans: DataFrame, d: ScenarioDefaults = ScenarioDefaults()) -> DataFrame:
    """Rapid bursts of medium charges from one device within seconds."""
    s = d.seed
    rows = _expand(plans, "velocity_attack", d.velocity_events)
    jitter = D.uniform_int(s, "va:jitter", *d.velocity_jitter_s, *_key("va"))
    rows = rows.select(
        "*", F.col("entity_id").alias("customer_id"),
        _pool_merchant(s, "va", d.velocity_merchants, *_key("va")).alias("merchant_id"),
        D.uniform_cents(s, "va:amount", *d.velocity_amount, *_key("va")).alias("amount"),
        D.pick(s, "va:country", ["US", "GB"], *_key("va")).alias("country"),
        D.pick(s, "va:channel", ["online", "pos", "atm"], *_key("va")).alias("channel"),
        _new_device(s, "va").alias("device_id"),
        F.timestamp_add("SECOND", F.col("i") * d.velocity_step_s + jitter, F.col("base_time"))
         .alias("transaction_timestamp"))
    return _layout(rows, "velocity_attack", s)


INJECTORS = {
    "card_testing": card_testing,
    "account_takeover": account_takeover,
    "merchant_fraud": merchant_fraud,
    "velocity_attack": velocity_attack,
}


def background_traffic(spark: SparkSession, d: BackgroundDefaults = BackgroundDefaults()) -> DataFrame:
    """Legitimate traffic: customers with one device each, folded-normal amounts."""
    s = d.seed
    rows = spark.range(d.rows).withColumnRenamed("id", "i")
    k = [F.col("i")]
    cust = D.uniform_int(s, "bg:customer", 0, d.customers - 1, *k)
    draws = F.transform(F.sequence(F.lit(0), F.lit(d.max_draws - 1)),
                        lambda j: F.round(F.abs(D.normal(s, "bg:amount", d.amount_mean, d.amount_sd, F.col("i"), j)), 2))
    lo, hi = d.amount_range
    valid = F.filter(draws, lambda a: (a >= lo) & (a <= hi))
    amount = F.coalesce(F.element_at(valid, 1), F.least(F.greatest(F.element_at(draws, 1), F.lit(lo)), F.lit(hi)))
    offset = D.uniform(s, "bg:time", *k) * (d.days * 86_400_000_000)
    ts = F.timestamp_micros(F.unix_micros(F.lit(d.start).cast("timestamp")) + offset.cast("long"))
    out = rows.select(
        uuid_like(F.lit(s), F.lit("background"), F.col("i").cast("string")).alias("transaction_id"),
        F.concat(F.lit("cust-bg-"), F.lpad(cust.cast("string"), 6, "0")).alias("customer_id"),
        F.concat(F.lit("mrc-bg-"), F.lpad(D.uniform_int(s, "bg:merchant", 0, d.merchants - 1, *k).cast("string"), 4, "0"))
         .alias("merchant_id"),
        amount.alias("amount"), F.lit("EUR").alias("currency"),
        D.pick(s, "bg:country", BACKGROUND_COUNTRIES, *k).alias("country"),
        D.pick_weighted(s, "bg:channel", list(d.channels), *k).alias("channel"),
        F.concat(F.lit("dev-bg-"), F.lpad(cust.cast("string"), 6, "0")).alias("device_id"),
        ts.alias("transaction_timestamp"), F.lit(0).alias("label"), F.lit("legitimate").alias("scenario_type"),
        F.lit("synthetic").alias("dataset_source"))
    return out.select(*TIMED_TRANSACTION_COLUMNS)


def injected(plans: DataFrame, d: ScenarioDefaults = ScenarioDefaults()) -> DataFrame:
    """Rows of all four attacks over the plans (unknown scenarios contribute none)."""
    parts = [fn(plans, d) for fn in INJECTORS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*TIMED_TRANSACTION_COLUMNS)


def labelled_dataset(spark: SparkSession, plans: DataFrame, d: ScenarioDefaults = ScenarioDefaults(),
                     bg: BackgroundDefaults = BackgroundDefaults()) -> DataFrame:
    """Background traffic plus every planned attack, ordered by time then id."""
    return (background_traffic(spark, bg).unionByName(injected(plans, d))
            .orderBy("transaction_timestamp", "transaction_id"))


def skipped_plans(plans: DataFrame) -> DataFrame:
    """Plans whose scenario is not one of the four attacks, counted per scenario."""
    return plans.filter(~F.col("scenario").isin(*INJECTORS)).groupBy("scenario").count()
