"""Near-duplicate detection by SimHash with bit-sliced comparison.

A text's fingerprint takes the majority of each bit over the hashes of its word
shingles. Two fingerprints within the radius agree on at least ``s`` of ``radius + s``
bands, so only fingerprints that share ``s`` bands are brought together; ``s`` grows with
the corpus, as more shared bands make a longer key that fewer fingerprints have. There they are
compared many at a time: bit planes are stored vertically, one machine word holds the
same bit of 64 fingerprints, and carry-save counters add up 64 distances at once. Words
whose fingerprints all exceed the radius are abandoned early.

Only distinct fingerprints are compared, and each comparison reports a spanning set of
links, never all pairs. Very full bands are dealt out as pairs of parts, so every link is
found but no task holds the whole band. Texts without a word have fingerprint zero. A
component's id is its smallest document id; rows without an id take part but never name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import id_and_text, join_groups, read_documents, written
from txrisk.llm.components import connected
from txrisk.llm.tokens import slices

SHINGLE_WORDS = 4
RADIUS = 4
PART = 1024  # fingerprints of a very full band that are compared with one other part at a time
_DENSE_PLANES = 32


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles; the whole text where it has fewer words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    bits = np.zeros(64, "int64")
    for at in range(0, len(hashes), 8192):
        bits += np.unpackbits(hashes[at:at + 8192].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``: each text's fingerprint as a signed 64-bit integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], "uint64").view("int64")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "print"])

    rows = id_and_text(docs)
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``radius``, each pair in both orders, by bit-sliced distances."""
    n, words = len(prints), -(-len(prints) // 64)
    bits = np.unpackbits(prints.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((64, words * 64), "u1")
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view("<u8")
    flips = np.where(bits.T == 1, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    width = (radius + 1).bit_length()
    begin = (1 << width) - 1 - radius  # so that a counter overflows at distance radius + 1

    def add(counters: list[np.ndarray], over: np.ndarray, carry: np.ndarray) -> None:
        for c in counters:
            both = c & carry
            c ^= carry
            carry = both
        over |= carry

    found = []
    rows = max(1, (1 << 18) // words)
    for at in range(0, n, rows):
        own = flips[:, at:at + rows]
        shape = (own.shape[1], words)
        counters = [np.full(shape, 0xFFFFFFFFFFFFFFFF if begin >> i & 1 else 0, "uint64") for i in range(width)]
        over = np.zeros(shape, "uint64")
        for p in range(_DENSE_PLANES):
            add(counters, over, planes[p][None, :] ^ own[p][:, None])
        row, word = np.nonzero(over != np.uint64(0xFFFFFFFFFFFFFFFF))
        counters, over = [c[row, word] for c in counters], over[row, word]
        for p in range(_DENSE_PLANES, 64):
            add(counters, over, planes[p][word] ^ own[p][row])
        item, bit = np.nonzero(np.unpackbits((~over).view("u1").reshape(-1, 8), axis=1, bitorder="little"))
        other = word[item] * 64 + bit
        real = other < n
        found.append((row[item][real] + at, other[real]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints that close pairs connect, one per fingerprint at most."""
    a, b = close_pairs(prints, radius)
    label = np.arange(len(prints))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved].view("int64"), prints[label[moved]].view("int64")


def bands_to_share(prints: int, radius: int = RADIUS) -> int:
    """How many bands two of so many fingerprints must share: the number that brings the fewest rows together.

    There is a key for each choice of bands, and a fingerprint meets each part of a full key.
    """
    rows = lambda s: comb(radius + s, s) * max(1.0, prints / 2 ** (64 * s // (radius + s)) / PART)
    return min(range(2, 9), key=rows)


def _band_keys(value: Column, radius: int, shared: int) -> list[Column]:
    """One key for each choice of ``shared`` bands: the choice's number and the bands' bits."""
    count = radius + shared
    cuts = [64 * i // count for i in range(count + 1)]
    band = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    return [F.xxhash64(F.lit(i), *[band[x] for x in chosen]) for i, chosen in enumerate(combinations(range(count), shared))]


def near_links(distinct: DataFrame, radius: int = RADIUS, shared: int | None = None) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) that join all those within ``radius``.

    ``shared`` bands (by default, as many as suit the number of fingerprints) bring two together; any number finds all links.
    """
    shared = shared or bands_to_share(distinct.count(), radius)
    keyed = distinct.select("print", F.explode(F.array(*_band_keys(F.col("print"), radius, shared))).alias("key"))
    full = written(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 2 * PART))
    parts = F.coalesce(F.ceil(F.col("n") / PART), F.lit(1)).cast("int")
    dealt = keyed.join(full, "key", "left").select("print", "key", parts.alias("parts"))
    own = F.pmod(F.xxhash64("print", F.lit(7)), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j))
    spread = dealt.select("print", F.explode(cells).alias("cell"), "key").select("print", F.xxhash64("key", "cell").alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 2), "int64")

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = spanning_links(np.unique(rows[:, 1]).view("uint64"), radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch["cell"].to_numpy(), batch["print"].to_numpy()], 1)
            held, at = np.concatenate([held, rows]), 0
            ends = np.flatnonzero(np.diff(held[:, 0])) + 1  # between cells
            while len(ends) and ends[-1] - at >= PART:
                cut = ends[np.searchsorted(ends, at + PART)]
                yield links(held[at:cut])
                at = cut
            held = held[at:]
        if len(held):
            yield links(held)

    return spread.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id, print, component_id``."""
    rows = written(fingerprints(docs, shingle))
    distinct = written(rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    roots = connected(near_links(distinct.select("print"), radius))
    rooted = written(distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", "n", F.coalesce("root", "print").alias("root")))
    named = written(rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("size")))
    groups = written(join_groups(rooted, named, "root", "size").select("print", "component_id", "n"))
    return join_groups(rows, groups, "print", "n").select("doc_id", "print", "component_id")


def drop_near_repeats(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One whole row of each component: the one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    numbered = written(docs.select(F.struct(*docs.columns).alias("whole"), F.monotonically_increasing_id().alias("row")))
    doc_id = F.col("whole.doc_id")
    keyed = numbered.select(F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "row").alias("doc_id"), "whole.text")
    gone = near_duplicates(keyed, shingle, radius).filter("doc_id.row <> component_id.row").select("doc_id.row")
    return numbered.join(gone, "row", "left_anti").select("whole.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
