"""Merkle manifests against a plain Python version. All rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from txrisk.llm.manifest import check_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, root string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)])


def tree(leaves):
    """Top of a tree, and for each leaf the (left, right) siblings of every level."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run, k = nodes[at // 8 * 8:at // 8 * 8 + 8], at % 8
            proofs[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [at // 8 for at in places]
    return nodes[0], proofs


def plain_version(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: b"" if lang is None else b"=" + lang.encode())
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r, r[1]))) for lang in langs]
    trees = [tree([leaf(r, r[1]) for r in g]) for g in groups]
    root, upper = tree([top for top, _ in trees])
    want = []
    for g, (top, proofs), above in zip(groups, trees, upper):
        for r, proof in zip(g, proofs):
            folded = leaf(r, r[5])
            for left, right in proof + above:
                folded = digest(left, folded, right)
            want.append((r[0], leaf(r, r[1]), top, root, digest(*[a + b for a, b in proof + above]), folded, folded == root))
    return want


def rows_of(counts):
    rows, i = [], 0
    for lang, n in counts.items():
        for _ in range(n):
            text = [f"Text {i}", None, "", "É漢 \U0001F600"][i % 4]
            copy = text.lower() if text and i % 3 == 0 else text
            rows.append((1000 - i, text, lang, None if i % 5 == 0 else f"s{i}", i, copy, "clash", "clash"))
            i += 1
    return rows


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 9}, {None: 1, "": 8, "de": 70, "en": 513, "é": 2}, {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_manifest_equals_a_plain_version(spark, counts):
    rows = rows_of(counts)
    got = check_copies(spark.createDataFrame(rows, SCHEMA).repartition(3), "copy").collect()
    assert sorted(map(tuple, got)) == sorted(plain_version(rows))
    assert all(r["verified"] == (a[1] == a[5]) for r, a in zip(sorted(got, key=lambda r: -r["doc_id"]), rows))


def test_repeated_rows_and_missing_ids(spark):
    rows = rows_of({"en": 12}) * 2 + [(None, "a", "en", "s", 1, "b", "", ""), (None, None, None, None, None, None, None, None)]
    got = check_copies(spark.createDataFrame(rows, SCHEMA), "copy").collect()
    key = lambda r: tuple(map(str, r))
    assert {r["root"] for r in got} == {plain_version(rows)[0][3]} and len(got) == len(rows)
    assert sorted(got, key=key)[0][:4] == sorted(plain_version(rows), key=key)[0][:4]


def test_empty_table(spark):
    assert check_copies(spark.createDataFrame([], SCHEMA), "copy").count() == 0
