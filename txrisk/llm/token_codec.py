"""Adaptive context-mixing range coder for token ids, and the token files built on it.

Ids are coded in independently reset blocks, each with its length and a checksum.
For every id, tables over the last id (order 1) and the last two (order 2) predict
what follows; their confidences are mixed, with weights that adapt to which order has
been right, into the probability that the likelier prediction holds. Where it does
not, the id is coded by adaptive order-0 frequencies, four bits at a time. Many blocks
are coded side by side, one numpy lane each. All arithmetic is in integers, so any
machine decodes what another wrote.

A token file holds rows of whole documents in ascending id order:
``shard, page, start`` (ids of the shard before this page), ``doc_ids``, ``lengths``
and ``blocks``. A null or empty text is a document with only the end id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import id_and_text, read_documents, shared_folder, tokenizer_file
from txrisk.llm.tokens import WordEncoder, shared_encoder, slices

BLOCK_IDS = 4096
LANES = 1024
PAGE_IDS = 1 << 17
END_ID = 0
_HEADER = struct.Struct("<II")
_BITS = 12  # of probabilities
_SLOTS = 12  # bits of a prediction table's index
PAGE_SCHEMA = "shard int, page int, start long, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"


def _logit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Probability to log-odds and back, in fixed point, rounded to whole numbers."""
    p = (np.arange(1 << _BITS) + 0.5) / (1 << _BITS)
    stretch = np.rint(np.log(p / (1 - p)) * 256).astype("int32")
    squash = np.rint((1 << _BITS) / (1 + np.exp(-np.arange(-2048, 2048) / 256))).astype("int32")
    return stretch, np.clip(squash, 32, (1 << _BITS) - 32)


_STRETCH, _SQUASH = _logit_tables()
_STEPS = np.arange(17, dtype="int32")
# Where the bounds of 16 frequencies move when a symbol is seen; each keeps a share of at least 1.
_TARGETS = np.where(_STEPS[None, :] > np.arange(16)[:, None], (1 << _BITS) - 16 + _STEPS, _STEPS).astype("int16")


class Predictor:
    """What encoder and decoder both know of each lane before the next id."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes, dtype="int64")
        self.guess = [np.zeros(lanes << _SLOTS, "int32") for _ in range(2)]  # id * 4 + confidence
        self.hits = [np.full(lanes * 8, 1 << (_BITS - 2), "int32") for _ in range(2)]
        self.weight = [np.full(lanes, 1 << 15, "int32") for _ in range(2)]
        self.last = [np.zeros(lanes, "int64") for _ in range(2)]
        self.bounds = np.tile(_STEPS * (1 << (_BITS - 4)), (lanes * 148, 1)).astype("int16")

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The likelier predicted id and the probability that it comes."""
        one, two = self.last
        slots = (1 << _SLOTS) - 1
        self.at = [(self.lane << _SLOTS) + ((one * 0x9E5 >> 2) & slots), (self.lane << _SLOTS) + ((one * 0x2F0B ^ two * 0x1D35) >> 3 & slots)]
        found = [g[a] for g, a in zip(self.guess, self.at)]
        same = (found[0] >> 2) == (found[1] >> 2)
        self.found, self.state = found, [(self.lane << 3) + ((f & 3) << 1) + same for f in found]
        self.odds = [_STRETCH[h[s]] for h, s in zip(self.hits, self.state)]
        mixed = (self.odds[0] * self.weight[0] + self.odds[1] * self.weight[1]) >> 16
        self.chance = _SQUASH[np.clip(mixed, -2048, 2047) + 2048]
        self.best = np.where((found[1] & 3) > 0, found[1], found[0]) >> 2
        return self.best, self.chance

    def update(self, ids: np.ndarray) -> None:
        right = ids == self.best
        miss = (right.astype("int32") << _BITS) - self.chance
        for k in (0, 1):
            hits, state, found = self.hits[k], self.state[k], self.found[k]
            hits[state] += ((right.astype("int32") * ((1 << _BITS) - 1)) - hits[state]) >> 4
            self.weight[k] = np.clip(self.weight[k] + ((self.odds[k] * miss) >> 10), 0, 1 << 17)
            held, sure = (found >> 2) == ids, found & 3
            self.guess[k][self.at[k]] = np.where(held, found + (sure < 3), np.where(sure > 0, found - 1, ids << 2 | 1))
        self.last = [ids.astype("int64"), self.last[0]]

    def row(self, lanes: np.ndarray, step: int, before: np.ndarray) -> np.ndarray:
        """Order-0 frequency row for the next four bits, given the bits already coded."""
        if step == 0:
            context = 0
        elif step == 1:
            context = 1 + before
        elif step == 2:
            context = 17 + np.minimum(before, 63)
        else:
            context = 81 + np.minimum(before, 64)
        return lanes * 148 + context

    def learn(self, rows: np.ndarray, bounds: np.ndarray, symbols: np.ndarray) -> None:
        self.bounds[rows] = bounds + ((_TARGETS.take(symbols, 0) - bounds) >> 5)


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids (below 65,536) on its own."""
    lanes, steps = len(blocks), max(map(len, blocks))
    ids = np.zeros((steps, lanes), "int32")
    for i, b in enumerate(blocks):
        ids[:len(b), i] = b
    model = Predictor(lanes)
    low, size = np.zeros(lanes, "uint64"), np.full(lanes, 0xFFFFFFFF, "uint64")
    words, count = np.empty((5 * steps + 4, lanes), "uint32"), np.zeros(lanes, "int64")

    def put(which: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        part = size[which] >> np.uint64(_BITS)
        below, left = low[which] + part * start.astype("uint64"), part * share.astype("uint64")
        full = np.flatnonzero(left < 0x10000)
        out = which[full]
        words[count[out], out] = below[full] >> np.uint64(16)
        count[out] += 1
        below[full] = (below[full] & np.uint64(0xFFFF)) << np.uint64(16)
        left[full] <<= np.uint64(16)
        low[which], size[which] = below, left

    for t in range(steps):
        now = ids[t]
        best, chance = model.predict()
        hit = now == best
        put(model.lane, np.where(hit, 0, chance), np.where(hit, chance, (1 << _BITS) - chance))
        rest = np.flatnonzero(~hit)
        if len(rest):
            value = now[rest]
            for step in range(4):
                symbol = value >> (12 - 4 * step) & 15
                rows = model.row(rest, step, value >> (16 - 4 * step))
                bounds = model.bounds.take(rows, 0)
                flat, first = bounds.ravel(), np.arange(0, 17 * len(rest), 17)
                start = flat[first + symbol]
                put(rest, start, flat[first + symbol + 1] - start)
                model.learn(rows, bounds, symbol)
        model.update(now)
    for shift in (16, 0):
        words[count, model.lane] = (low >> np.uint64(shift)) & np.uint64(0x1FFFF if shift else 0xFFFF)
        count += 1
    out = []
    for i, b in enumerate(blocks):
        lane = words[:count[i], i].astype("int64")
        while (carry := lane >> 16).any():
            lane &= 0xFFFF
            lane[:-1] += carry[1:]
        out.append(_HEADER.pack(len(b), zlib.crc32(b.astype("<u4").tobytes())) + lane.astype("<u2").tobytes())
    return out


def decode_blocks(blocks: list[bytes]) -> list[np.ndarray]:
    """Ids of coded blocks; a damaged block raises ``ValueError``."""
    heads = [_HEADER.unpack_from(b) for b in blocks]
    lanes, steps = len(blocks), max(n for n, _ in heads)
    coded = [np.frombuffer(b, "<u2", offset=_HEADER.size) for b in blocks]
    words = np.zeros((max(map(len, coded)) + 5 * 64, lanes), "uint64")
    for i, c in enumerate(coded):
        words[:len(c), i] = c
    model = Predictor(lanes)
    code, size = (words[0] << np.uint64(16)) + words[1], np.full(lanes, 0xFFFFFFFF, "uint64")
    read, last_word = np.full(lanes, 2, "int64"), len(words) - 1
    ids = np.zeros((steps, lanes), "int32")

    def target(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = size[which] >> np.uint64(_BITS)
        return part, np.minimum(code[which] // part, np.uint64((1 << _BITS) - 1)).astype("int32")

    def take(which: np.ndarray, part: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        above, left = code[which] - part * start.astype("uint64"), part * share.astype("uint64")
        full = np.flatnonzero(left < 0x10000)
        out = which[full]
        above[full] = (above[full] << np.uint64(16)) + words[np.minimum(read[out], last_word), out]
        read[out] += 1
        left[full] <<= np.uint64(16)
        code[which], size[which] = above, left

    for t in range(steps):
        best, chance = model.predict()
        part, at = target(model.lane)
        hit = at < chance
        take(model.lane, part, np.where(hit, 0, chance), np.where(hit, chance, (1 << _BITS) - chance))
        now = np.where(hit, best, 0).astype("int32")
        rest = np.flatnonzero(~hit)
        if len(rest):
            value = np.zeros(len(rest), "int32")
            for step in range(4):
                rows = model.row(rest, step, value)
                bounds = model.bounds.take(rows, 0)
                part, at = target(rest)
                symbol = (bounds[:, 1:] <= at.astype("int16")[:, None]).sum(1, dtype="int32")
                flat, first = bounds.ravel(), np.arange(0, 17 * len(rest), 17)
                start = flat[first + symbol]
                take(rest, part, start, flat[first + symbol + 1] - start)
                model.learn(rows, bounds, symbol)
                value = value << 4 | symbol
            now[rest] = value
        ids[t] = now
        model.update(now)
    out = []
    for i, (n, check) in enumerate(heads):
        block = ids[:n, i].astype("<u4")
        if zlib.crc32(block.tobytes()) != check:
            raise ValueError("a token block does not match its checksum")
        out.append(block)
    return out


def token_pages(docs: DataFrame, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text and code the ids: pages of whole documents in ascending id order."""
    path, end = tokenizer_file(tokenizer), np.uint32(end_id).tobytes()

    def flush(pages: list[tuple]) -> pa.RecordBatch:
        blocks, rows = [], []
        for shard, page, start, doc_ids, found in pages:
            ids = np.frombuffer(b"".join(found), "<u4")
            cut = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
            rows.append((shard, page, start, doc_ids, [len(x) // 4 for x in found], len(cut)))
            blocks += cut
        coded = [c for i in range(0, len(blocks), LANES) for c in encode_blocks(blocks[i:i + LANES])]
        ends = np.cumsum([0, *(r[5] for r in rows)])
        columns = [*zip(*[r[:5] for r in rows]), [coded[a:b] for a, b in zip(ends, ends[1:])]]
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["shard", "page", "start", "doc_ids", "lengths", "blocks"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(WordEncoder, path), TaskContext.get().partitionId()
        pages, doc_ids, found, start, held, page = [], [], [], 0, 0, 0
        for batch in slices(batches):
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc)
                found.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= PAGE_IDS:
                    pages.append((shard, page, start, doc_ids, found))
                    doc_ids, found, start, held, page = [], [], start + held, 0, page + 1
                    if sum(len(x) for p in pages for x in p[4]) >= 4 * LANES * BLOCK_IDS:
                        yield flush(pages)
                        pages = []
        if doc_ids:
            pages.append((shard, page, start, doc_ids, found))
        if pages:
            yield flush(pages)

    rows = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, PAGE_SCHEMA)


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, tokenizer: str | None = None) -> None:
    """Write the token files of ``docs`` to the new folder ``path``."""
    token_pages(docs, end_id, tokenizer).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids`` (little-endian unsigned 32-bit), ``start`` over all files."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    last = pages.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = last.select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))  # a row per file
    placed = pages.join(F.broadcast(before), "shard").select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "lengths", "blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, LANES * BLOCK_IDS // PAGE_IDS):
            blocks = [b for row in batch["blocks"].to_pylist() for b in row]
            ids = [x for i in range(0, len(blocks), LANES) for x in decode_blocks(blocks[i:i + LANES])]
            ids, at, rows = np.concatenate(ids), 0, []
            for start, doc_ids, lengths in zip(*(batch[c].to_pylist() for c in ("start", "doc_ids", "lengths"))):
                for doc, n in zip(doc_ids, lengths):
                    rows.append((doc, start, n, ids[at:at + n].tobytes()))
                    at, start = at + n, start + n
            for i in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                    zip(*rows[i:i + 4096]), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and list each document's place and checksum."""
    path = shared_folder(spark)
    write_token_files(read_documents(spark, tables_dir), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
