"""Constants and tunable thresholds of the risk engine.

Every value here is a published rule constant: the weights, cut points,
vocabularies and texts that the scoring cascade must reproduce. Rules are
plain data so that batch jobs, streaming jobs and tests share one source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Version stamped on every record the engine writes.
SCHEMA_VERSION = "1.0.0"

# Vocabularies of the record contracts.
RISK_LEVELS = ("low", "medium", "high", "critical")
DECISIONS = ("approve", "flag", "block", "escalate")
DATASET_SOURCES = ("kaggle", "synthetic", "live")
ATTACK_SCENARIOS = ("card_testing", "account_takeover", "merchant_fraud", "velocity_attack")
SCENARIOS = ("legitimate",) + ATTACK_SCENARIOS
CASE_STATUSES = ("open", "under_review", "resolved_fraud", "resolved_legit", "closed")
POLICY_VERDICTS = ("pass", "fail", "warn")
POLICY_NAMES = ("velocity_24h", "geo_mismatch", "device_mismatch", "amount_threshold")

# Defaults that the scoring request applies to absent values.
DEFAULT_CURRENCY = "EUR"
DEFAULT_CHANNEL = "online"
DEFAULT_SOURCE = "live"

# Card timestamps are offsets in seconds from this instant (2013-09-01 00:00:00 UTC).
CARD_EPOCH_SECONDS = 1_377_993_600
CARD_FEATURES = tuple(f"V{i}" for i in range(1, 29))

# Model-version tags of the decision stages.
TRIAGE_VERSION = "triage-v1"
RULES_VERSION = "rules-v1"
INVESTIGATION_VERSION = "investigation-v1"

# Review-model texts and defaults.
REVIEW_MODEL = "reviewer-large-1"
OUTAGE_TEXT = "LLM unavailable"
GATED_REASONING = "LLM call gated — escalating to human review"
PARSE_FAILED_PREFIX = "LLM response parse failed — escalating. Raw: "
NO_REASONING = "No reasoning provided"
OUTAGE_REASONING = "Review model unavailable — escalating to human review"
REVIEW_SYSTEM_PROMPT = (
    "You are a payment fraud analyst. Given the evidence JSON, answer with JSON "
    '{"decision": approve|flag|block|escalate, "confidence": 0-1, "reasoning": text}.'
)


@dataclass(frozen=True)
class TriageConfig:
    """Triage weights (added in this order) and the early-approval cut."""

    very_high_amount: float = 5000.0
    very_high_weight: float = 0.35
    high_amount: float = 2000.0
    high_weight: float = 0.20
    micro_weight: float = 0.15  # 0 < amount < 1
    refund_weight: float = 0.10  # amount < 0
    night_last_hour: int = 5  # UTC hours 0..5 count as late night
    night_weight: float = 0.15
    atm_weight: float = 0.05
    online_weight: float = 0.02
    v14_weight: float = 0.25
    v17_weight: float = 0.15
    feature_cut: float = -5.0
    early_exit_cut: float = 0.3
    use_hour: bool = True


@dataclass(frozen=True)
class RiskConfig:
    """Risk-score weights (added in this order) and level cuts."""

    very_high_amount: float = 5000.0
    very_high_weight: float = 0.30
    high_amount: float = 2000.0
    high_weight: float = 0.15
    micro_weight: float = 0.20
    zscore_cut: float = 3.0
    zscore_weight: float = 0.20
    feature_cut: float = -5.0
    # Anonymised features and their weights, in the order they are added.
    feature_weights: tuple[tuple[str, float], ...] = (
        ("V14", 0.25),
        ("V17", 0.15),
        ("V12", 0.10),
        ("V10", 0.10),
        ("V3", 0.05),
    )
    critical_cut: float = 0.8
    high_cut: float = 0.6
    medium_cut: float = 0.3


@dataclass(frozen=True)
class PolicyConfig:
    """Policy thresholds: 24-hour velocity limit and amount limits."""

    velocity_24h_max: int = 10
    velocity_warn_ratio: float = 0.7
    amount_high_threshold: float = 2000.0
    amount_critical_threshold: float = 5000.0


@dataclass(frozen=True)
class DecisionConfig:
    """Cut points of the final decision and of the review gate."""

    review_cut: float = 0.7  # risk >= cut and a failed policy goes to review
    block_cut: float = 0.8
    flag_cut: float = 0.5


@dataclass(frozen=True)
class EngineConfig:
    """Complete configuration of one decision run."""

    triage: TriageConfig = field(default_factory=TriageConfig)
    risk: RiskConfig = field(default_factory=RiskConfig)
    policy: PolicyConfig = field(default_factory=PolicyConfig)
    decision: DecisionConfig = field(default_factory=DecisionConfig)
    allow_refunds: bool = True


@dataclass(frozen=True)
class ReviewConfig:
    """Review-model budget, cache lifetime and identity."""

    budget: int = 50
    model: str = REVIEW_MODEL
    ttl_seconds: int = 3600
    max_tokens: int = 1024
    temperature: float = 0.1


DEFAULT_ENGINE = EngineConfig()
DEFAULT_REVIEW = ReviewConfig()
