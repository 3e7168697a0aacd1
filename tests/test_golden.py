"""Hand-derived cases at every threshold and branch of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txrisk.operators import investigate as inv
from txrisk.operators import model as ml
from txrisk.operators.decide import decide_rows

ALL_FIVE = ("V14", "V17", "V12", "V10", "V3")

# Transactions made up for the test, one per threshold and branch:
# amount, channel, hour, listed features (each -6), z-score, 24-hour count,
# then expected triage, risk (None: stage skipped), level, decision, version.
DECISION_CASES = [
    (50.00, "pos", 12, (), 0.0, 1, 0.00, None, "low", "approve", "triage-v1"),
    (0.50, "online", 12, (), 0.0, 1, 0.17, None, "low", "approve", "triage-v1"),
    (0.50, "online", 3, (), 0.0, 1, 0.32, 0.20, "low", "approve", "rules-v1"),
    (0.50, "pos", 5, (), 0.0, 1, 0.30, 0.20, "low", "approve", "rules-v1"),
    (-120.00, "online", 3, (), 0.0, 1, 0.27, None, "low", "approve", "triage-v1"),
    (2000.00, "atm", 12, (), 0.0, 1, 0.05, None, "low", "approve", "triage-v1"),
    (5000.00, "online", 12, (), 0.0, 1, 0.22, None, "low", "approve", "triage-v1"),
    (5000.01, "online", 12, (), 0.0, 1, 0.37, 0.30, "medium", "flag", "rules-v1"),
    (100.00, "online", 12, ("V14", "V17"), 0.0, 1, 0.42, 0.40, "medium", "approve", "rules-v1"),
    (100.00, "online", 12, ("V14", "V17"), 0.0, 11, 0.42, 0.40, "medium", "flag", "rules-v1"),
    (100.00, "online", 12, ("V14", "V17", "V12"), 0.0, 1, 0.42, 0.50, "medium", "flag", "rules-v1"),
    (100.00, "online", 3, ("V14", "V12", "V10", "V3"), 0.0, 1, 0.42, 0.49999999999999994, "medium",
     "approve", "rules-v1"),
    (3000.00, "online", 12, ("V14", "V17", "V12"), 4.0, 1, 0.62, 0.85, "critical", "block", "rules-v1"),
    (6000.00, "online", 12, ("V14", "V17"), 0.0, 1, 0.77, 0.70, "high", "escalate", "investigation-v1"),
    (6000.00, "online", 12, ALL_FIVE, 4.0, 1, 0.77, 1.00, "critical", "escalate", "investigation-v1"),
]


# Replies of a review model, made up for the test.
REPLY_CASES = [
    ('{"decision":"BLOCK","confidence":0.9,"reasoning":"x"}', "block", 0.9, "x", False),
    ('{"decision":"maybe","confidence":"0.4"}', "escalate", 0.4, "No reasoning provided", False),
    ("{}", "escalate", 0.0, "No reasoning provided", False),
    ('{"decision":"block","confidence":"high"}', "escalate", 0.0, None, True),
    ("not json", "escalate", 0.0, None, True),
    ("[1]", "escalate", 0.0, None, True),
    ('{"decision":null}', "escalate", 0.0, None, True),
    ('{"decision":"flag","confidence":null}', "escalate", 0.0, None, True),
    ('{"decision":" block ","confidence":1.5,"reasoning":""}', "escalate", 1.5, "", False),
    (None, "escalate", 0.0, None, True),
    ("", "escalate", 0.0, None, True),
]


def test_reply_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in REPLY_CASES], "reply string")
    d, c, r, failed = inv.parse_reply(F.col("reply"))
    got = df.select("reply", d.alias("d"), c.alias("c"), r.alias("r"), failed.alias("f")).collect()
    for row, (reply, decision, conf, reasoning, parse_failed) in zip(got, REPLY_CASES):
        assert (row["d"], row["f"]) == (decision, parse_failed), reply
        assert row["c"] == pytest.approx(conf), reply
        if parse_failed:
            assert row["r"] == "LLM response parse failed — escalating. Raw: " + (reply or "")[:200]
        else:
            assert row["r"] == reasoning


def test_metrics_example(spark):
    scores = [(0.9, 1), (0.8, 0), (0.7, 1), (0.4, 0), (0.3, 1), (0.1, 0), (0.05, 0)]
    df = spark.createDataFrame(scores, "score double, label int")
    aucs = ml.score_curve_aucs(df).first()
    assert aucs["pr_auc"] == pytest.approx(0.711111, abs=1e-6)
    assert aucs["roc_auc"] == pytest.approx(0.75, abs=1e-9)
    c = ml.confusion(df, F.col("score") >= 0.5)
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (2, 1, 3, 1)
    w = ml.weighted_metrics(c)
    for k in ("precision_weighted", "recall_weighted", "f1_weighted"):
        assert w[k] == pytest.approx(0.714286, abs=1e-6)
