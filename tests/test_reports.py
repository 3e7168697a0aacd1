"""Reports, contracts and prompts on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from txrisk import config
from txrisk.operators import reports as rep
from txrisk.operators.investigate import with_prompts
from txrisk.operators.quality import DataContractError, expect_not_null


def test_null_counts_stop_a_job():
    expect_not_null({"Time": 0, "Amount": 0})
    with pytest.raises(DataContractError, match="Amount"):
        expect_not_null({"Time": 0, "Amount": 2})


def test_class_distribution(spark):
    rows = spark.createDataFrame([(0,), (0,), (1,), (None,)], "Class int")
    assert {tuple(r) for r in rep.class_distribution(rows).collect()} == {(0, 2), (1, 1), (None, 1)}


def test_layer_profiles(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(0, 1.0, 0.5, 0.1, 3, day), (0, 2.005, 1.5, 0.3, 4, day + dt.timedelta(1)), (1, 9.0, 2.0, 1.0, 5, day)],
                                 "label int, Amount double, normalised_amount double, log_amount double, hour_of_day int, transaction_date date")
    assert {tuple(r) for r in rep.silver_profile(rows).collect()} == {(0, 2, 1.5, 1.0, 0.2, 3.5), (1, 1, 9.0, 2.0, 1.0, 5.0)}
    assert {tuple(r) for r in rep.gold_profile(rows).collect()} == {(0, 2, 1.5, day, day + dt.timedelta(1)), (1, 1, 9.0, day, day)}


def test_replay_summary(spark):
    rows = spark.createDataFrame([("live", "block", 1.0, True), ("live", "approve", 2.0, False), ("live", "approve", 2.01, False), ("kaggle", "flag", 0.0, False)],
                                 "dataset_source string, decision string, latency_ms double, llm_used boolean")
    got = [tuple(r) for r in rep.replay_summary(rows).collect()]
    assert got == [("kaggle", "flag", 1, 0.0, 0), ("live", "approve", 2, pytest.approx(2.0, abs=0.011), 0), ("live", "block", 1, 1.0, 1)]


def test_prompts_and_their_keys(spark):
    row = ("t1", 7000.0, "DE", "online", 0.81234567, [("velocity_24h", "pass", "ok"), ("amount", "fail", "too much")])
    rows = spark.createDataFrame([row, row, ("t2", *row[1:])], "transaction_id string, amount double, country string, channel string, "
                                 "rule_risk_score double, policy_results array<struct<policy_name:string,verdict:string,details:string>>")
    first, again, other = with_prompts(rows).collect()
    evidence = json.loads(first["prompt"])
    assert (evidence["transaction_id"], evidence["risk_score"]) == ("t1", 0.8123)
    assert evidence["policy_concerns"] == [{"policy": "amount", "verdict": "fail", "details": "too much"}]
    assert first["prompt_hash"] == hashlib.sha256(f"{config.REVIEW_SYSTEM_PROMPT}||{first['prompt']}".encode()).hexdigest()
    assert first["cache_key"] == again["cache_key"] != other["cache_key"]
