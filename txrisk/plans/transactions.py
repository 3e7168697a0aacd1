"""Jobs over raw transactions: validation, layers, context and decisions.

Each job is a function of ``(spark, tables_dir)``: it reads the input tables
of ``tables_dir``, writes what the job must keep to the lake of those inputs
and returns its result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import context as ctxops
from txrisk.operators import decide as dec
from txrisk.operators import features as feat
from txrisk.operators.policies import run_policies as policy_results
from txrisk.operators.policies import PolicyContext, compliance_summary
from txrisk.operators.quality import apply_defaults, pseudonymise, validate_transactions
from txrisk.operators.scoring import map_features, risk_score, score_feature_map, triage
from txrisk.schemas import TRANSACTION_SCHEMA, pii_columns
from txrisk.session import table_path
from txrisk.sources import lake as lk
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW, read_input
from txrisk.functions.time import parse_iso_utc, utc_hour


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "txn_raw", with_position=True)


def feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctxops.latest_features(read_input(spark, tables_dir, "feature_loads"))


def checked_rows(spark: SparkSession, tables_dir: str, allow_refunds: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid rows with defaults and parsed time, rejected rows with errors), from one pass.

    The raw table is scanned and validated once; the checked rows are
    written partitioned by validity, and both sides are read back from that
    table, so every later step scans typed Parquet with column pruning
    instead of re-parsing the raw text.
    """
    lake = lk.lake_for(spark, tables_dir)
    raw = raw_transactions(spark, tables_dir)
    ts = parse_iso_utc(F.col("timestamp"))
    checked = validate_transactions(raw.withColumn("transaction_timestamp", ts), allow_refunds,
                                    ts=F.col("transaction_timestamp"))
    name = "transactions_checked" if allow_refunds else "transactions_checked_strict"
    checked = checked.withColumn("check", F.when(F.col("is_valid"), "valid").otherwise("rejected")).drop("is_valid")
    written = lk.write_and_read(checked, lake.path("silver", name), ["check"])
    valid = apply_defaults(written.filter(F.col("check") == "valid")).drop("errors", "check", "timestamp")
    rejected = written.filter(F.col("check") == "rejected").drop("check", "transaction_timestamp")
    return valid, rejected


def valid_rows(spark: SparkSession, tables_dir: str, allow_refunds: bool = True) -> DataFrame:
    return checked_rows(spark, tables_dir, allow_refunds)[0]


def valid_rows_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = dec.with_row_zscore(valid_rows(spark, tables_dir))
    return ctxops.attach_features(rows, feature_store(spark, tables_dir))


# --- validation and layers --------------------------------------------------------


def validate_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every raw row against the scoring-request contract (refunds rejected).

    Writes valid rows with defaults applied and the quarantine of rejected
    rows with their error codes; returns (transaction_id, errors, is_valid).
    """
    lake = lk.lake_for(spark, tables_dir)
    checked = validate_transactions(raw_transactions(spark, tables_dir), allow_refunds=False)
    written = lk.write_and_read(checked.drop(SOURCE_FILE), lake.path("silver", "transactions_checked"))
    lk.write_table(apply_defaults(written.filter("is_valid")).drop("errors", "is_valid"),
                   lake.path("silver", "transactions_valid"))
    lk.write_table(written.filter(~F.col("is_valid")).drop("is_valid"),
                   lake.path("quarantine", "transactions_rejected"))
    return written.select("transaction_id", "errors", "is_valid")


def transaction_layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(bronze, gold) of the raw transactions, not written."""
    raw = read_input(spark, tables_dir, "txn_raw")
    bronze = feat.transaction_bronze(raw, table_path(tables_dir, "txn_raw"))
    return bronze, feat.transaction_gold(bronze)


def transaction_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bronze table (partitioned by date) and the gold feature table.

    Reports per-scenario and label counts and amount statistics of gold, and
    returns the written gold rows.
    """
    lake = lk.lake_for(spark, tables_dir)
    bronze, _ = transaction_layers(spark, tables_dir)
    bronze_path = lake.path("bronze", "transactions")
    gold = feat.transaction_gold(lk.write_and_read(bronze, bronze_path, ["transaction_date"]))
    written = lk.write_and_read(gold, lake.path("gold", "transactions"))
    from txrisk.operators.reports import scenario_amounts
    lk.write_table(scenario_amounts(written), lake.path("reports", "transaction_scenario_amounts"))
    return written


# --- stored context -----------------------------------------------------------------


def attach_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct transaction id with its latest stored feature map."""
    ids = read_input(spark, tables_dir, "txn_raw").select("transaction_id").dropna().distinct()
    return ctxops.attach_features(ids, feature_store(spark, tables_dir)).select("transaction_id", "features")


def attach_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct transaction id with its customer's stored profile."""
    raw = raw_transactions(spark, tables_dir).filter(F.col("transaction_id").isNotNull())
    first = (raw.groupBy("transaction_id")
                .agg(F.min_by("customer_id", F.struct(SOURCE_FILE, SOURCE_ROW)).alias("customer_id")))
    profiles = ctxops.latest_profiles(read_input(spark, tables_dir, "customer_profiles"))
    out = ctxops.attach_context(first, profiles)
    return out.select("transaction_id", "customer_id", "tx_count_24h", "usual_countries", "known_devices")


def velocity_24h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row with its customer's transaction count in the last 24 hours."""
    rows = valid_rows(spark, tables_dir)
    out = ctxops.velocity_24h(rows)
    return out.select("transaction_id", "customer_id", "transaction_timestamp", "tx_count_24h")


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row with the countries and devices of its customer's earlier rows."""
    out = ctxops.customer_history(valid_rows(spark, tables_dir))
    return out.select("transaction_id", "customer_id", "transaction_timestamp", "usual_countries", "known_devices")


# --- scores, policies, decisions ---------------------------------------------------------


def triage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage score and early-exit flag of every valid row."""
    rows = valid_rows_with_features(spark, tables_dir)
    f = map_features(F.col("features"), ["V14", "V17"])
    score, early, reason = triage(F.col("amount"), utc_hour(F.col("transaction_timestamp")),
                                  F.col("channel"), f["V14"], f["V17"])
    return rows.select("transaction_id", score.alias("triage_score"), early.alias("early_exit"),
                       reason.alias("reason"))


def risk_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive risk score, level and explanation of every valid row."""
    rows = valid_rows_with_features(spark, tables_dir)
    cfg = config.DEFAULT_ENGINE.risk
    f = map_features(F.col("features"), [n for n, _ in cfg.feature_weights] + ["normalised_amount"])
    from txrisk.operators.scoring import effective_zscore
    z = effective_zscore(F.col("normalised_amount"), f["normalised_amount"])
    score, level, text = risk_score(F.col("amount"), z, f, cfg)
    return rows.select("transaction_id", score.alias("risk_score"), level.alias("risk_level"),
                       text.alias("explanation"))


def _policy_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, pctx = dec.history_context(valid_rows(spark, tables_dir))
    results = policy_results(F.col("amount"), F.col("country"), F.col("device_id"), pctx)
    return rows.withColumns({f"_p{i}": r for i, r in enumerate(results)})


def run_policies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four rows per valid row: the verdict of each policy with point-in-time history."""
    df = _policy_frame(spark, tables_dir)
    exploded = df.select("transaction_id", F.inline(F.array(*[F.col(f"_p{i}") for i in range(4)])))
    return exploded.select("transaction_id", "policy_name", "verdict", "threshold", "observed_value", "details")


def compliance_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure flag, counts and summary sentence of the four verdicts of every valid row."""
    df = _policy_frame(spark, tables_dir)
    n_fail, n_warn, failed, summary = compliance_summary([F.col(f"_p{i}") for i in range(4)])
    return df.select("transaction_id", n_fail.cast("int").alias("n_fail"), n_warn.cast("int").alias("n_warn"),
                     failed.alias("any_failed"), summary.alias("summary"))


def decisions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(decided valid rows with all working columns, rejected rows); only the checked rows are written."""
    valid, rejected = checked_rows(spark, tables_dir)
    return dec.decide_valid(valid, feature_store(spark, tables_dir)), rejected


def _decide_and_write(spark: SparkSession, tables_dir: str, name: str, context: str | DataFrame) -> DataFrame:
    """Decide all valid rows; write the quarantine, the decisions and the audit events of every stage reached."""
    from txrisk.operators.audit import audit_events
    from txrisk.plans.audit import log_events
    lake = lk.lake_for(spark, tables_dir)
    valid, rejected = checked_rows(spark, tables_dir)
    decided = dec.decide_valid(valid, feature_store(spark, tables_dir), context=context)
    lk.write_table(rejected.drop(SOURCE_FILE), lake.path("quarantine", f"{name}_rejected"))
    written = lk.write_and_read(decided, lake.path("gold", "decisions" if name == "decide" else f"{name}_decisions"))
    events = lk.write_and_read(audit_events(written), lake.path("gold", f"{name}_events"))
    log_events(events, lake.path("logs", "audit" if name == "decide" else f"{name}_audit"))
    return written.select(*dec.DECISION_COLUMNS)


def decide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide every valid transaction through the full cascade, with each customer's history up to the transaction."""
    return _decide_and_write(spark, tables_dir, "decide", "history")


def decide_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide every valid transaction with the context taken from the stored customer profiles."""
    profiles = ctxops.latest_profiles(read_input(spark, tables_dir, "customer_profiles"))
    return _decide_and_write(spark, tables_dir, "decide_profiles", profiles)


def triage_cut_sweep_job(spark: SparkSession, tables_dir: str,
                         cuts: tuple[float, ...] = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)) -> DataFrame:
    """Decisions and fraud caught or missed if early approval used each of ``cuts``."""
    from txrisk.operators.outcomes import triage_cut_sweep
    cfg = config.DEFAULT_ENGINE
    full = replace(cfg, triage=replace(cfg.triage, early_exit_cut=float("-inf")))  # no row ends early
    decided = dec.decide_valid(valid_rows(spark, tables_dir), feature_store(spark, tables_dir), full)
    return triage_cut_sweep(spark, decided, list(cuts))


def decide_stub_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide with the deployed service's wiring (constant context, no hour, no refunds, no features)."""
    lake = lk.lake_for(spark, tables_dir)
    valid, rejected = checked_rows(spark, tables_dir, allow_refunds=False)
    lk.write_table(rejected.drop(SOURCE_FILE), lake.path("quarantine", "decide_stub_rejected"))
    return dec.decide_stub_valid(valid).select(*dec.DECISION_COLUMNS)


def score_feature_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score of every stored feature map on its own."""
    store = feature_store(spark, tables_dir)
    return store.select("transaction_id", score_feature_map(F.col("features")).alias("risk_score"))


# --- reports and exports over raw transactions ----------------------------------------------


def scenario_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (scenario_type, label) of the bronze table, which keeps every raw row."""
    from txrisk.operators.reports import scenario_counts
    bronze, _ = transaction_layers(spark, tables_dir)
    return scenario_counts(bronze)


def scenario_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean, min and max amount per (scenario_type, label) of the gold table."""
    from txrisk.operators.reports import scenario_amounts
    _, gold = transaction_layers(spark, tables_dir)
    return scenario_amounts(gold)


def pseudonymise_job(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Raw transactions with personal columns replaced by salted hashes; written."""
    salt = salt if salt is not None else spark.conf.get("spark.txrisk.pseudonymSalt", "txrisk")
    raw = read_input(spark, tables_dir, "txn_raw")
    out = pseudonymise(raw, salt, pii_columns(TRANSACTION_SCHEMA))
    lake = lk.lake_for(spark, tables_dir)
    return lk.write_and_read(out, lake.path("silver", "transactions_pseudonymised"))



def merchant_refunds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges, refunds and refunded share per merchant over the transaction gold rows."""
    from txrisk.operators.reports import merchant_refunds
    _, gold = transaction_layers(spark, tables_dir)
    return merchant_refunds(gold)


def shared_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices used by two or more customers in the transaction gold rows."""
    from txrisk.operators.reports import shared_devices
    _, gold = transaction_layers(spark, tables_dir)
    return shared_devices(gold)
