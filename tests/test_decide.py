"""The decision cascade against its brute-force SQL formulation."""

from __future__ import annotations

from tests.compare import assert_same_rows, rows_of
from tests.reference_sql import reference_db, sql
from txrisk import schemas
from txrisk.operators import decide, features, replay
from txrisk.plans import transactions as tx
from txrisk.sources.tables import read_input

COLUMNS = ["transaction_id", "decision", "risk_score", "risk_level", "model_version", "triage_score",
           "any_failed", "llm_used", "stages"]


def test_decide_matches_reference(spark, sf_mid):
    got = tx.decide_job(spark, sf_mid)
    want = reference_db(sf_mid).execute(sql("decide")).fetchall()
    assert_same_rows(rows_of(got, COLUMNS), want, label="decide")


def test_reasons_one_per_stage(spark, sf_small):
    got = tx.decide_job(spark, sf_small)
    bad = got.filter("size(reasons) != stages").count()
    assert bad == 0


def test_decide_on_odd_rows(spark, odd_dir):
    got = tx.decide_job(spark, odd_dir)
    want = reference_db(odd_dir).execute(sql("decide")).fetchall()
    assert_same_rows(rows_of(got, COLUMNS), want, label="decide odd")


def test_replay_joins_feature_maps_last(spark):
    cards = features.card_gold(features.card_silver(features.card_bronze(spark.createDataFrame([], schemas.CARD_SCHEMA), "cards")))
    txns = features.transaction_gold(features.transaction_bronze(spark.createDataFrame([], schemas.TRANSACTION_SCHEMA), "txns"))
    store = spark.createDataFrame([], "transaction_id string, features map<string,double>")
    plan = replay.replay(cards, txns, store)._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) > 2 and "transaction_id" in joins[0] and not any("transaction_id" in j for j in joins[1:])


def test_valid_and_rejected_rows_come_from_the_kept_check(spark, sf_small):
    raw, kept = read_input(spark, sf_small, "txn_raw"), []

    def keep(checked):
        kept.append(checked.localCheckpoint())
        return kept[0]

    for shared, alone in zip(decide.split_valid(raw, keep=keep), decide.split_valid(raw)):
        assert_same_rows(rows_of(shared, shared.columns), rows_of(alone, shared.columns), label="checked once")
    assert len(kept) == 1
