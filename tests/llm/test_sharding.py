"""Shards by a k-d tree. All documents are made up for the test."""

from __future__ import annotations

import collections
import random
import zlib

import pytest

from txrisk.llm.sharding import shard_documents, shard_documents_job

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, cell string"


def made_up(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = "é" * rng.randrange(400)
        source = "hot" if rng.random() < 0.4 else f"s{rng.randrange(12)}"
        rows.append((i, text, rng.choice(["en", "de", "fr"]), source, len(text), "clash", "clash"))
    return rows


def check_places(got, rows):
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_near_equal(spark, shards):
    rows = made_up(3000)
    got = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), shards).collect()
    check_places(got, rows)
    sizes = collections.Counter()
    for r in got:
        sizes[r["shard"]] += r["size"]
    even = sum(sizes.values()) / shards
    assert sorted(sizes) == list(range(shards))
    assert all(abs(s - even) <= 801 for s in sizes.values())  # the largest document


def test_similar_documents_stay_together(spark):
    rows = made_up(3000)
    shard = {r["doc_id"]: r["shard"] for r in shard_documents(spark.createDataFrame(rows, SCHEMA), 16).collect()}
    pairs = {(r[3], shard[r[0]]) for r in rows if r[3] != "hot"}
    assert len(pairs) < 12 * 16 / 2  # a shard holds few of the sources


def test_target_size_sets_the_number_of_shards(spark):
    rows = made_up(1000)
    total = sum(len(r[1].encode()) + 1 for r in rows)
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), target_bytes=total // 7).collect()
    assert {r["shard"] for r in got} == set(range(7))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None, None)] * 3 + [(1, "", "", "", 0, "", "")] * 40 + [(2, "x" * 50_000, "en", "s", 50_000, "", "")]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), 4).collect()
    check_places(got, rows)
    assert shard_documents(spark.createDataFrame([], SCHEMA), 4).count() == 0
    assert shard_documents(spark.createDataFrame([], SCHEMA), target_bytes=100).count() == 0


def test_all_documents(spark, sf_mid):
    got = shard_documents_job(spark, sf_mid).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 2 * got["size"].max()
