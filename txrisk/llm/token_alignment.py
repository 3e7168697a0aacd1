"""Which tokens of two tokenizers cover the same bytes, and which pairs of ids go together.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the same
byte, a group ends. Tokens whose ranges overlap are linked, and every pair of ids
counts the documents that link it.

Most links join two tokens of the same bytes. A table from each id of the first
vocabulary to the id of the same bytes in the second one recognises them, so their
documents are counted in vectors as long as the vocabulary. Only the other pairs are
shuffled. A pair of equal bytes that meets off its place, as in runs of one letter,
belongs to the same count.

A null or empty text has no tokens, nor has one that either tokenizer changes: its
counts are zero and its digest is empty. Rows that repeat an id are documents of their
own, a null id stays null, and an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.bpe import byte_alphabet
from txrisk.llm.common import id_and_text, join_groups, read_documents, tokenizer_file, written
from txrisk.llm.tokens import WordEncoder, shared_encoder, slices

LINKS_SCHEMA = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "same_ids array<int>, same_links array<int>, pairs array<bigint>, pair_links array<int>")
PAIR = 1 << 32  # a pair of ids is one number: first id * PAIR + second id


class PlainWordEncoder(WordEncoder):
    """A word encoder that takes the strings of special tokens as ordinary text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece vocabulary."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


def _places(closes: np.ndarray) -> np.ndarray:
    """The group of each token, given which tokens close one."""
    return np.cumsum(closes) - closes


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype("int32")), pa.array(values, kind))


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer with those of a sentencepiece model."""

    def __init__(self, bpe_path: str, pieces_path: str):
        self.words = shared_encoder(PlainWordEncoder, bpe_path)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        alphabet = byte_alphabet()
        vocabulary = self.words.tokenizer.get_vocab(False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token)
        self.b_bytes = piece_bytes(self.pieces)
        by_bytes = {b: i for i, b in enumerate(self.b_bytes) if self.pieces.is_byte(i)}
        by_bytes |= {b: i for i, b in enumerate(self.b_bytes) if not self.pieces.is_byte(i)}
        self.same = np.array([by_bytes.get(b, -1) for b in self.a_bytes], "int64")
        self.a_length, self.b_length = (np.array([len(b) for b in v], "int64") for v in (self.a_bytes, self.b_bytes))
        self.names = [f"{i}{end}".encode() for v, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for end in ends for i in range(len(v))]

    def tokens(self, texts: list[str]) -> tuple[list[bytes], list[list[int]]]:
        """Ids of both tokenizers for each text, none where the text does not come back.

        Byte-level BPE keeps every byte, so only the other tokenizer can change a text.
        """
        whole = [f" {t}" if t else "" for t in texts]
        first, second = self.words.encode(whole), self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(whole):
            if b"".join(map(self.b_bytes.__getitem__, second[i])) != text.encode():
                first[i], second[i] = b"", []
        return first, second

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``LINKS_SCHEMA``, a row for each text."""
        first, second = self.tokens(texts)
        a_ends, b_ends = np.cumsum([0, *(len(ids) // 4 for ids in first)]), np.cumsum([0, *map(len, second)])
        a = np.frombuffer(b"".join(first), "<u4").astype("int64")
        b = np.fromiter(chain.from_iterable(second), "int64", b_ends[-1])
        # Both streams cover the same bytes, so all texts of the slice are aligned at once.
        a_stop, b_stop = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        last = np.searchsorted(b_stop, a_stop)  # the token of the second stream that holds the last byte
        a_closes = b_stop[last] == a_stop
        b_closes = np.zeros(len(b), bool)
        b_closes[last[a_closes]] = True
        reach = np.concatenate([[0], (last + a_closes)[:-1]])[:len(a)]  # the one that holds the first byte
        n_links = last - reach + 1
        link_ends = np.concatenate([[0], np.cumsum(n_links)])
        group_ends = np.concatenate([[0], np.cumsum(a_closes)])

        left = np.repeat(np.arange(len(a)), n_links)
        right = np.arange(link_ends[-1]) - np.repeat(link_ends[:-1] - reach, n_links)
        doc = np.repeat(np.arange(len(texts)), np.diff(link_ends[a_ends]))
        sizes = len(self.a_bytes), len(self.b_bytes)
        keys, times = np.unique((doc * sizes[0] + a[left]) * sizes[1] + b[right], return_counts=True)
        keys, second_id = np.divmod(keys, sizes[1])
        doc, first_id = np.divmod(keys, sizes[0])
        same = self.same[first_id] == second_id
        rows = np.arange(len(texts) + 1)
        same_ends, pair_ends = np.searchsorted(doc[same], rows), np.searchsorted(doc[~same], rows)

        return [pa.array(np.diff(a_ends)), pa.array(np.diff(b_ends)), pa.array(np.diff(group_ends[a_ends])),
                pa.array(np.diff(link_ends[a_ends])), pa.array(self._digests(a, b, a_closes, b_closes, a_ends + b_ends), pa.string()),
                _lists(first_id[same], same_ends, pa.int32()), _lists(times[same], same_ends, pa.int32()),
                _lists(first_id[~same] * PAIR + second_id[~same], pair_ends, pa.int64()), _lists(times[~same], pair_ends, pa.int32())]

    def _digests(self, a: np.ndarray, b: np.ndarray, a_closes: np.ndarray, b_closes: np.ndarray, ends: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = _places(a_closes), _places(b_closes)
        groups = int(a_closes.sum())
        b_before = np.cumsum(np.bincount(b_group, minlength=groups)) - np.bincount(b_group, minlength=groups)
        a_until = np.cumsum(np.bincount(a_group, minlength=groups))
        order = np.empty(len(a) + len(b), "int64")
        order[np.arange(len(a)) + b_before[a_group]] = a + len(self.a_bytes) * a_closes
        order[np.arange(len(b)) + a_until[b_group]] = 2 * len(self.a_bytes) + b + len(self.b_bytes) * b_closes
        parts = [b"".join(map(self.names.__getitem__, order[i:j].tolist())) for i, j in zip(ends, ends[1:])]
        return [hashlib.sha256(p[:-1]).hexdigest() if p else "" for p in parts]


@functools.cache
def shared_aligner(bpe_path: str, pieces_path: str) -> Aligner:
    """The aligner of this worker process."""
    return Aligner(bpe_path, pieces_path)


def pieces_file(path: str | None = None) -> str:
    """Path of the sentencepiece model, by default the one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def link_tokens(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align every whole text: ``row`` (a key of the input row), ``doc_id`` and the columns of ``LINKS_SCHEMA``."""
    paths = tokenizer_file(tokenizer), pieces_file(pieces)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*paths)
        for batch in slices(batches):
            columns = [batch["row"], batch["doc_id"], *aligner.align(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = id_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, {LINKS_SCHEMA}"
    names = [c.split()[0] for c in schema.split(", ")]
    return rows.mapInArrow(align, schema)


def _same_counts(linked: DataFrame) -> DataFrame:
    """Documents that link each id with the id of the same bytes: ``a, docs``, summed in one vector per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "int64")
        for batch in batches:
            found = np.bincount(batch["same_ids"].flatten().to_numpy(), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["a", "docs"])

    return linked.select("same_ids").mapInArrow(count, "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def pair_counts(linked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents per pair of ids: ``a, docs, best`` for equal bytes, ``pair, docs, best`` for all others.

    ``best`` marks the pairs that no other pair of the same first id exceeds.
    """
    same = written(_same_counts(linked))
    other = written(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
                          .withColumn("a", F.shiftright("pair", 32)))
    top = written(same.unionByName(other.select("a", "docs")).groupBy("a").agg(F.max("docs").alias("top")))
    top = F.broadcast(top)  # at most one row per id of the vocabulary
    marked = lambda counts, key: counts.join(top, "a").select(key, "docs", (F.col("docs") == F.col("top")).alias("best"))
    return marked(same, "a"), written(marked(other, "pair"))


def score_links(linked: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the written table ``linked``."""
    same, other = pair_counts(linked)
    known = np.array(same.select("a", "docs", F.col("best").cast("long")).collect(), "int64").reshape(-1, 3)  # a row per id of the vocabulary
    docs_of, is_best = np.zeros((2, int(known[:, 0].max(initial=0)) + 1), "int64")
    docs_of[known[:, 0]], is_best[known[:, 0]] = known[:, 1], known[:, 2]
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = (batch[c].flatten().to_numpy() for c in ("same_ids", "same_links"))
            ends = np.concatenate([[0], np.cumsum(batch["same_ids"].value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[ids] * links)])[ends]) for v in (is_best, docs_of)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, sums)], [*kept, "same_best", "same_sum"])

    kind = linked.schema["doc_id"].dataType.simpleString()
    rows = linked.select(*kept, "same_ids", "same_links").mapInArrow(
        add, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same_best long, same_sum long")
    pairs = linked.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_links").alias("links"))))
    sums = join_groups(pairs, other, "pair", "docs").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("pair_best"), F.sum(F.col("links") * F.col("docs")).alias("pair_sum"))
    total = lambda x, y: F.col(x) + F.coalesce(F.col(y), F.lit(0))
    return rows.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", total("same_best", "pair_best").alias("n_best"),
                                                 total("same_sum", "pair_sum").alias("count_sum"), "groups_sha256")


def align_tokenizers(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """One row per document: its tokens, groups and links, and how common its linked pairs are in all documents."""
    return score_links(written(link_tokens(docs, tokenizer, pieces)))


def align_tokenizers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align both tokenizers over all documents."""
    return align_tokenizers(read_documents(spark, tables_dir))
