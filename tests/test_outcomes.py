"""Early-approval cuts, decisions with stored profiles, card CSV files and repeated merges."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from txrisk.operators import attacks
from txrisk.plans import stores, transactions as tx
from txrisk.schemas import CARD_SCHEMA


def test_cut_sweep_agrees_with_the_decisions(spark, odd_dir):
    rows = {r["cut"]: r for r in tx.triage_cut_sweep_job(spark, odd_dir).collect()}
    decided = Counter(r["decision"] for r in tx.decide_job(spark, odd_dir).select("decision").collect())
    at = rows[0.3]
    assert [at["approved"], at["flagged"], at["blocked"], at["escalated"]] == [
        decided[d] for d in ("approve", "flag", "block", "escalate")]
    cuts = [rows[c] for c in sorted(rows)]
    assert len(cuts) == 6
    assert all(a["approved"] <= b["approved"] and a["flagged"] >= b["flagged"] and a["fraud_caught"] >= b["fraud_caught"]
               for a, b in zip(cuts, cuts[1:]))


def test_profiles_change_only_the_policy_context(spark, odd_dir):
    columns = ["transaction_id", "triage_score", "risk_score"]
    stored = Counter(map(tuple, tx.decide_profiles_job(spark, odd_dir).select(*columns).collect()))
    assert stored == Counter(map(tuple, tx.decide_job(spark, odd_dir).select(*columns).collect()))


def test_merging_the_same_deliveries_again_changes_nothing(spark, odd_dir):
    first = Counter(map(str, stores.current_transactions_job(spark, odd_dir).collect()))
    assert first == Counter(map(str, stores.current_transactions_job(spark, odd_dir).collect()))


def test_amounts_of_changed_decisions_lose_no_digits(spark):
    amounts = [1234.1] * 9000
    rows = [(str(i), "none", 0, a, "approve", "f", i) for i, a in enumerate(amounts)]
    run = spark.createDataFrame(rows, "transaction_id string, scenario_type string, label int, amount double, decision string, _src_file string, _src_row long")
    assert abs(math.fsum(amounts) - [*itertools.accumulate(amounts)][-1]) > 1e-8  # adding them up one by one does
    assert attacks.decision_changes(run, run).first()["amount"] == pytest.approx(math.fsum(amounts), rel=0, abs=5e-9)
