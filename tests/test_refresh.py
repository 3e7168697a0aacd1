"""The daily job chain."""

from __future__ import annotations

import os

from tests.compare import assert_same_rows, rows_of
from txrisk.operators.replay import RESULT_COLUMNS
from txrisk.plans import refresh, replay
from txrisk.sources import lake as lk


def test_refresh_builds_each_gold_table_once(spark, sf_small, tmp_path):
    folder = str(tmp_path / "tables")
    os.symlink(sf_small, folder)
    steps = {r["step"]: r["rows"] for r in refresh.scheduled_refresh_job(spark, folder, min_card_rows=100).collect()}
    chained = lk.read_latest(spark, replay.results_path(spark, folder))
    gold = os.listdir(lk.lake_for(spark, folder).path("gold", ""))
    assert not {"cards_for_training", "cards_for_replay", "transactions_for_replay"} & set(gold)
    assert steps["replay"] == steps["card_gold"] + steps["transaction_gold"]
    assert_same_rows(rows_of(chained, RESULT_COLUMNS), rows_of(replay.replay_job(spark, folder), RESULT_COLUMNS), label="replay")
