"""Packing documents into fixed-length training sequences by best-fit decreasing.

A document's ids, closed by an end id, are first cut into full windows; what is
left goes, longest first, into the open window with the least sufficient room. A
segment tree over remaining capacities finds that window in logarithmic time.
Pieces are dealt evenly over tasks and arrive sorted, so a task keeps only its open
windows, never its pieces. Every id lies in exactly one piece; a null or empty text
is one piece that holds the end id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import id_and_text, read_documents, tokenizer_file
from txrisk.llm.tokens import WordEncoder, shared_encoder, slices

WINDOW = 2048
END_ID = 1


class CapacityTree:
    """Open windows by remaining capacity, with a search for the tightest that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list] = [[] for _ in range(window + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, capacity: int, window) -> None:
        self.open[capacity].append(window)
        self._add(capacity, 1)

    def take(self, length: int):
        """Remove and return (capacity, window) of the least capacity >= length, or None."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # climb until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.open[capacity].pop()


def token_pieces(docs: DataFrame, window: int = WINDOW, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most ``window`` ids: ``doc_id, start, length, doc_tokens, ids`` (little-endian unsigned 32-bit)."""
    path, end = tokenizer_file(tokenizer), np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(WordEncoder, path)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids += end
                total = len(ids) // 4
                rows += [(doc, at, min(window, total - at), total, ids[4 * at:4 * (at + window)]) for at in range(0, total, window)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``; other columns pass through."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, first = CapacityTree(window), TaskContext.get().partitionId() << 33
        opened = 0
        for batch in batches:
            sequence, offset = [], []
            for length in batch["length"].tolist():
                found = tree.take(length) if length < window else None
                if found is None:
                    found, opened = (window, first + opened), opened + 1
                capacity, target = found
                sequence.append(target)
                offset.append(window - capacity)
                if capacity > length:
                    tree.put(capacity - length, target)
            yield batch.assign(sequence_id=np.array(sequence, "int64"), offset=np.array(offset, "int64"))

    dealt = pieces.repartition(F.xxhash64("doc_id", "start")).sortWithinPartitions(F.desc("length"), "doc_id", "start")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = token_pieces(read_documents(spark, tables_dir))
    placed = pack(pieces.select("doc_id", "start", "length", checksum, "doc_tokens"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
