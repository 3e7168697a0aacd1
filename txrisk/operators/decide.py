"""The decision cascade over whole tables: triage → risk → policies → review gate.

Every stage is a column expression, so a table of any size is decided in one
projection after its context joins; only the optional review of the riskiest
rows (see ``investigate``) ever leaves the JVM.

Decision, first match:

* triage score below the early-approval cut: approve, level low, stage 1;
* risk at or above the review cut and a failed policy: escalate to review,
  stage 4 (the review step may later replace this verdict);
* risk at or above the block cut: block; a failed policy or risk at or above
  the flag cut: flag; otherwise approve; stage 3.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.config import EngineConfig
from txrisk.functions.time import parse_iso_utc, utc_hour
from txrisk.operators import context as ctxops
from txrisk.operators.features import amount_stats, guarded_deviation
from txrisk.operators.policies import PolicyContext, compliance_summary, run_policies
from txrisk.operators.quality import apply_defaults, validate_transactions
from txrisk.operators.scoring import effective_zscore, map_features, risk_score, triage

DECISION_COLUMNS = ["transaction_id", "decision", "risk_score", "risk_level", "model_version",
                    "triage_score", "any_failed", "llm_used", "stages", "reasons"]

NO_REVIEWER_REASONING = "No review model answered — escalating to human review"


def split_valid(raw: DataFrame, allow_refunds: bool = True,
                keep: Callable[[DataFrame], DataFrame] = lambda checked: checked) -> tuple[DataFrame, DataFrame]:
    """(valid rows with defaults and parsed time, rejected rows with their errors).

    ``keep`` may write the checked rows and return the written ones, so that both results come from one check.
    """
    ts = parse_iso_utc(F.col("timestamp"))
    checked = validate_transactions(raw.withColumn("transaction_timestamp", ts), allow_refunds,
                                    ts=F.col("transaction_timestamp"))
    checked = keep(checked)
    valid = apply_defaults(checked.filter("is_valid")).drop("errors", "is_valid", "timestamp")
    rejected = checked.filter(~F.col("is_valid")).drop("is_valid", "transaction_timestamp")
    return valid, rejected


def with_row_zscore(rows: DataFrame, out: str = "normalised_amount", over: DataFrame | None = None) -> DataFrame:
    """z-score of the amount over ``over`` (default: the rows themselves), one broadcast statistics row."""
    stats = amount_stats(rows if over is None else over, "amount")
    return (rows.crossJoin(F.broadcast(stats))
                .withColumn(out, (F.col("amount") - F.col("_mean")) / guarded_deviation(F.col("_sd")))
                .drop("_mean", "_sd"))


def history_context(rows: DataFrame) -> tuple[DataFrame, PolicyContext]:
    """Rows with point-in-time velocity and history flags, and the policy context over them."""
    with_count = ctxops.velocity_24h(rows, first_times={"_fc": "country", "_fd": "device_id"})
    flagged = ctxops.history_flags(with_count)
    return flagged, PolicyContext.from_flags(F.col("tx_count_24h"))


def decide_rows(rows: DataFrame, ctx: PolicyContext, cfg: EngineConfig = config.DEFAULT_ENGINE,
                z: Column | None = None, use_hour: bool = True,
                review_reasoning: str = NO_REVIEWER_REASONING) -> DataFrame:
    """Apply the cascade to rows carrying amount, channel, country, device_id,
    transaction_timestamp and a ``features`` map; keeps all input columns."""
    feats = map_features(F.col("features"), ["V14", "V17", "normalised_amount"]
                         + [n for n, _ in cfg.risk.feature_weights if n not in ("V14", "V17")])
    amount = F.col("amount")
    hour = utc_hour(F.col("transaction_timestamp")) if use_hour else None
    t_score, early, t_reason = triage(amount, hour, F.col("channel"), feats["V14"], feats["V17"], cfg.triage)
    row_z = F.col("normalised_amount") if z is None else z
    zeff = effective_zscore(row_z, feats["normalised_amount"])
    r_score, r_level, r_text = risk_score(amount, zeff, feats, cfg.risk)

    df = rows.withColumns({"triage_score": t_score, "_early": early, "_t_reason": t_reason,
                           "_r_score": r_score, "_r_level": r_level, "_r_text": r_text})
    results = run_policies(amount, F.col("country"), F.col("device_id"), ctx, cfg.policy)
    names = list(config.POLICY_NAMES)
    df = df.withColumns({f"_p{i}": r for i, r in enumerate(results)})
    pcols = [F.col(f"_p{i}") for i in range(len(names))]
    n_fail, n_warn, failed, summary = compliance_summary(pcols)
    df = df.withColumns({"_n_fail": n_fail, "_n_warn": n_warn, "_failed": failed, "_summary": summary})

    d = cfg.decision
    early_c, score_c, failed_c = F.col("_early"), F.col("_r_score"), F.col("_failed")
    review = score_c >= d.review_cut
    to_review = review & failed_c
    decision = (F.when(early_c, "approve").when(to_review, "escalate").when(score_c >= d.block_cut, "block")
                 .when(failed_c | (score_c >= d.flag_cut), "flag").otherwise("approve"))
    stages = F.when(early_c, 1).when(to_review, 4).otherwise(3)
    reasons_full = F.array(F.concat(F.lit("Triage: "), F.col("_t_reason")),
                           F.concat(F.lit("Risk: "), F.col("_r_text")),
                           F.concat(F.lit("Compliance: "), F.col("_summary")))
    reasons = (F.when(early_c, F.array(F.concat(F.lit("Triage: "), F.col("_t_reason"))))
                .when(to_review, F.concat(reasons_full, F.array(F.lit("Investigation: " + review_reasoning))))
                .otherwise(reasons_full))
    df = df.withColumns({
        "decision": decision,
        "risk_score": F.when(early_c, F.col("triage_score")).otherwise(score_c),
        "risk_level": F.when(early_c, F.lit("low")).otherwise(F.col("_r_level")),
        "model_version": F.when(early_c, F.lit(config.TRIAGE_VERSION))
                          .when(to_review, F.lit(config.INVESTIGATION_VERSION))
                          .otherwise(F.lit(config.RULES_VERSION)),
        "any_failed": F.when(~early_c, failed_c),
        "llm_used": F.lit(False),
        "stages": stages.cast("int"),
        "reasons": reasons,
        "explanation": F.col("_r_text"),
        "triage_reason": F.col("_t_reason"),
        "compliance_summary": F.when(~early_c, F.col("_summary")),
        "n_fail": F.col("_n_fail"), "n_warn": F.col("_n_warn"),
        "policy_results": F.when(~early_c, F.array(*pcols)),
        "velocity_verdict": F.when(~early_c, F.col("_p0.verdict")),
        "rule_risk_score": score_c,
    })
    return df.drop("_early", "_t_reason", "_r_score", "_r_level", "_r_text", "_failed", "_summary",
                   "_n_fail", "_n_warn", *[f"_p{i}" for i in range(len(names))])


def decide_valid(valid: DataFrame, feature_store: DataFrame,
                 cfg: EngineConfig = config.DEFAULT_ENGINE,
                 context: str | DataFrame = "history") -> DataFrame:
    """Decide valid rows with stored features and the chosen customer context.

    ``context`` is ``"history"`` (point-in-time velocity and history from the
    rows themselves), ``"stub"`` (the constant context) or a DataFrame of
    current customer profiles (``latest_profiles``), joined per customer.
    Context joins come first and the z-score (a broadcast one-row statistic)
    last, so the side aggregates of the context scan only the columns they need.
    """
    if isinstance(context, DataFrame):
        rows = ctxops.attach_context(valid, context)
        pctx = PolicyContext.from_lists(F.col("tx_count_24h"), F.col("usual_countries"), F.col("known_devices"),
                                        F.col("country"), F.col("device_id"))
    elif context == "stub":
        rows, pctx = valid, PolicyContext.stub()
    elif context == "history":
        rows, pctx = history_context(valid)
    else:
        raise ValueError(f"unknown context {context!r}")
    rows = with_row_zscore(ctxops.attach_features(rows, feature_store), over=valid)
    return decide_rows(rows, pctx, cfg)


def decide_stub_valid(valid: DataFrame, cfg: EngineConfig = config.DEFAULT_ENGINE) -> DataFrame:
    """Decide with the deployed service's wiring: constant context, no hour
    rule, no stored features; z from the given (refund-free) valid rows."""
    rows = with_row_zscore(valid).withColumn("features", F.create_map().cast("map<string,double>"))
    return decide_rows(rows, PolicyContext.stub(), cfg, use_hour=False)
