"""Hashed maximum-entropy language model.

A word's probability is a product of softmaxes, all over hashed n-gram and skip
features of the four words before. The first one picks the word's class: the most
frequent words are classes of their own, all others are classed by their last bytes.
Within a class the next ones pick ever smaller groups, ``BRANCHES`` at a time, until a
group holds few words (``GROUP_WORDS`` on average); only these share it by their
frequency. More distinct words bring more groups, and more tokens more feature rows.

Every training text is used once: in each round the workers take gradient steps over a
different part of the texts, starting from the shared weights, and their changes are
averaged by size.

Word counts cover all training texts. Words that make up at least one token in
``1 / FREQUENT`` are sent to every worker, which bounds their number; counts of rarer
ones are joined by word. Texts are lower-cased in ASCII; words are runs without ASCII
white space, followed by one end token. A null text is empty and a null id counts as
an empty one, which puts it among the held-out texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import SPACE, id_and_text, read_documents, written
from txrisk.llm.tokens import slices

END = b" "  # stands for the end token; no word holds a space
FREQUENT = 1 << 19
OWN_CLASSES, ENDING_CLASSES = 32, 32
CLASSES = OWN_CLASSES + ENDING_CLASSES
BRANCHES, GROUP_WORDS = 16, 512
LEAST_ROW_BITS, MOST_ROW_BITS = 14, 20  # of a weight table's number of rows; the most bounds a worker's memory
ROUNDS, BATCH, RATE = 2, 4096, 0.08
TASK_TOKENS = 2
SMOOTHING = 0.1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in ten by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def word_counts(docs: DataFrame) -> DataFrame:
    """Counts of all words and the end token: ``word, count``."""
    words = F.array_remove(F.split("text", SPACE), "")
    ascii_only = F.octet_length("word") == F.length("word")
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER))  # translating is slow
    return (id_and_text(docs).select(F.explode(F.concat(words, F.array(F.lit(END.decode())))).alias("word"))
            .select(lowered.alias("word")).groupBy("word").count())


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of all texts, the end token among them, and each token's place in that list and its text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # A space at the end leaves an empty word behind it, which stands for the end token.
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    split = pc.ascii_split_whitespace(ended)
    tokens = split.flatten().dictionary_encode()
    words = [w or END for w in tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)]
    return words, tokens.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())


class Level(NamedTuple):
    """One softmax of a run of tokens: its weight table, the tokens it decides, what they chose and their feature rows."""

    table: int
    tokens: np.ndarray
    chosen: np.ndarray
    features: np.ndarray


def _ending(size: int) -> Column:
    return F.crc32(F.expr(f"substring(encode(word, 'utf-8'), -{size}, {size})"))


class Vocabulary:
    """Classes, groups and log-probabilities of the frequent words, and how rarer words are grouped."""

    def __init__(self, counts: DataFrame):
        self.tokens, self.distinct = (int(x or 0) for x in counts.agg(F.sum("count"), F.count(F.lit(1))).first())
        self.depth = max(1, math.ceil(math.log(max(self.distinct, 1) / (ENDING_CLASSES * GROUP_WORDS), BRANCHES)))
        self.row_bits = min(max(LEAST_ROW_BITS, math.ceil(math.log2(max(self.tokens, 1)) / 2 + 1)), MOST_ROW_BITS)
        within = BRANCHES ** self.depth
        group = F.pmod(_ending(2), F.lit(ENDING_CLASSES)) * within + self._within(F.crc32(F.col("word").cast("binary")), _ending(4))
        groups = counts.groupBy(group.alias("group")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect()  # at most a row per group
        rows = (counts.filter(F.col("count") * FREQUENT >= self.tokens)
                      .orderBy(F.desc("count"), "word").collect())  # at most FREQUENT rows
        words, count = [r["word"].encode() for r in rows], np.array([r["count"] for r in rows], "float64")
        self.index = {w: i for i, w in enumerate(words)}
        self.groups = self.group(words)
        size, kinds = np.zeros((2, ENDING_CLASSES * within))
        for r in groups:
            size[r["group"]], kinds[r["group"]] = r["n"], r["v"]
        for g, n in zip(self.groups[:OWN_CLASSES], count):
            size[g] -= n
            kinds[g] -= 1
        # Each group also holds one word for all unseen ones.
        self.log_size = np.log10(size + SMOOTHING * (kinds + 1))
        self.log_share = np.log10(count + SMOOTHING) - self.log_size[self.groups] if len(words) else count
        self.log_share[:OWN_CLASSES] = 0.0
        self.base_size = self.tokens + SMOOTHING * (self.distinct + 1)
        self.log_base = np.log10((count + SMOOTHING) / self.base_size)

    def _within(self, whole, ending):
        """A word's group within its class: the first branch by its last four bytes, the others by all of it."""
        rest = BRANCHES ** (self.depth - 1)
        return ending % BRANCHES * rest + whole % rest

    def group(self, words: list[bytes]) -> np.ndarray:
        two, four, whole = (np.array([zlib.crc32(w[-n:]) for w in words], "int64") for n in (2, 4, 0))
        return two % ENDING_CLASSES * BRANCHES ** self.depth + self._within(whole, four)

    def read(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[Level]]:
        """Distinct words of all texts; each token's word, text, vocabulary index (-1: rare) and group; and the softmaxes.

        Each distinct word is looked up once, however often the texts repeat it.
        """
        words, token, owner = split_words(texts)
        index = np.array([self.index.get(w, -1) for w in words], "int64")
        rare = np.flatnonzero(index < 0)
        groups = self.groups[index] if len(self.groups) else np.zeros(len(words), "int64")
        groups[rare] = self.group([words[i] for i in rare.tolist()])
        within = BRANCHES ** self.depth
        own = (index >= 0) & (index < OWN_CLASSES)
        classes = np.where(own, index, OWN_CLASSES + groups // within)
        code = np.where(index < 0, classes - CLASSES, index) + CLASSES + 1
        index, groups, own, classes, code = (of_word[token] for of_word in (index, groups, own, classes, code))
        before = []
        for k in (1, 2, 3, 4):  # the word k places back, 0 before the text's first word
            shifted = np.zeros_like(code)
            shifted[k:] = np.where(owner[k:] == owner[:-k], code[:-k], 0) if len(code) > k else 0
            before.append(shifted)
        one, two, three, four = before
        keys = [one, two * 3 + (1 << 33), one * 1_000_003 + two + (1 << 50), three * 5 + (1 << 34), four * 7 + (1 << 35)]
        levels = [Level(0, np.arange(len(token)), classes, np.stack([self._rows(k) for k in keys]))]
        left = np.flatnonzero(~own)
        node = classes[left]
        for k in range(self.depth):
            branch = groups[left] // BRANCHES ** (self.depth - 1 - k) % BRANCHES
            levels.append(Level(1, left, branch, np.stack([self._rows(key[left] + node * 0x1F3D5B79 + (1 << 52)) for key in (keys[0], keys[1], 0 * one)])))
            node = node * BRANCHES + branch + CLASSES
        return words, token, owner, index, groups, levels

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.row_bits)).astype("int32")

    def tables(self) -> list[np.ndarray]:
        """Weights that prefer nothing: one table for classes, one for the groups within them."""
        return [np.zeros((1 << self.row_bits, n), "float32") for n in (CLASSES, BRANCHES)]


def choice_logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scores of all choices from the active rows of the sparse feature table; the highest is 0."""
    total = weights.take(features[0], 0)
    for f in features[1:]:
        total += weights.take(f, 0)
    most = total
    while (half := most.shape[1] // 2):  # the choices are a power of two; halving is faster than a maximum of each row
        most = np.maximum(most[:, :half], most[:, half:])
    total -= most
    return total


def row_sums(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones((rows.shape[1], 1), rows.dtype)


def sum_runs(rows: np.ndarray, order: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sums of runs of ``rows`` taken in ``order``, longest run first; most are short and added row by row together."""
    total = rows.take(order[starts], 0)
    for k in range(1, 8):
        n = np.count_nonzero(size > k)
        if not n:
            return total
        total[:n] += rows.take(order[starts[:n] + k], 0)
    n = np.count_nonzero(size > 8)
    if n:
        rest = size[:n] - 8
        first = np.cumsum(rest) - rest
        at = np.arange(rest.sum()) + np.repeat(starts[:n] + 8 - first, rest)
        total[:n] += np.add.reduceat(rows.take(order[at], 0), first)
    return total


def gradient_step(weights: np.ndarray, seen: np.ndarray, chosen: np.ndarray, features: np.ndarray) -> None:
    """One step over a batch, in place; each row's rate falls with its past gradients, kept in ``seen``."""
    error = choice_logits(weights, features)
    np.exp(error, out=error)
    error /= row_sums(error)
    error[np.arange(len(chosen)), chosen] -= 1
    whole = np.dtype((np.void, weights.itemsize * weights.shape[1]))  # a row written as one item is copied faster
    for f in features:
        order = np.argsort(f.astype("uint16") if len(weights) <= 1 << 16 else f, kind="stable")  # 16-bit keys are sorted by counting
        ordered = f[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        size = np.diff(starts, append=len(f))
        longest = np.argsort((-size).astype("int16"), kind="stable")  # no run is longer than ``BATCH``
        starts, size = starts[longest], size[longest]
        rows = ordered[starts].astype("int64")
        slope = sum_runs(error, order, starts, size)
        past = seen[rows] + np.einsum("ij,ij->i", slope, slope) / weights.shape[1]
        seen[rows] = past
        slope *= (RATE / np.sqrt(past + 1e-3))[:, None]
        weights.view(whole)[rows, 0] = np.subtract(weights.take(rows, 0), slope).view(whole)[:, 0]


def training_tasks(vocabulary: Vocabulary, rounds: int, cores: int) -> int:
    """Most tasks of a round: beyond one per core, each has ``TASK_TOKENS`` tokens or more for every weight it sends back."""
    weights = sum(t.size for t in vocabulary.tables())
    return max(cores, vocabulary.tokens // (rounds * TASK_TOKENS * weights))


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weight tables fitted to every text of ``docs``."""
    spark, tables = docs.sparkSession, vocabulary.tables()
    tasks = training_tasks(vocabulary, rounds, spark.sparkContext.defaultParallelism)
    words = spark.sparkContext.broadcast(vocabulary)
    for k in range(rounds):
        start = spark.sparkContext.broadcast(tables)

        def fit(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            local, seen, tokens = [t.copy() for t in start.value], [np.zeros(len(t), "float32") for t in start.value], 0
            for batch in slices(batches):
                *_, groups, levels = words.value.read(batch["text"])
                for level in levels:
                    for at in range(0, len(level.chosen), BATCH):
                        gradient_step(local[level.table], seen[level.table], level.chosen[at:at + BATCH], level.features[:, at:at + BATCH])
                tokens += len(groups)
            if tokens:
                for table, before in zip(local, start.value):
                    table -= before
                    table *= np.float32(tokens)
                change = b"".join(t.tobytes() for t in local)
                del local, seen
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([change])], ["tokens", "change"])

        part = id_and_text(docs).filter(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k).select("text").coalesce(tasks)
        changes = part.mapInArrow(fit, "tokens long, change binary").rdd.map(
            lambda r: (r["tokens"], np.frombuffer(r["change"], "float32")))
        tokens, change = changes.treeAggregate((0, np.float32(0)), lambda a, b: (a[0] + b[0], a[1] + b[1]),
                                               lambda a, b: (a[0] + b[0], a[1] + b[1]), 3)
        if tokens:
            parts = np.split(change / np.float32(tokens), np.cumsum([t.size for t in tables])[:-1])
            tables = [t + p.reshape(t.shape) for t, p in zip(tables, parts)]
    return tables


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, tables: list[np.ndarray]) -> DataFrame:
    """Per document: ``doc_id, n_tokens, n_known, base_score, score`` (base-10 logarithms)."""
    context = docs.sparkSession.sparkContext
    model = context.broadcast((vocabulary, tables))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocab, weights), part, row = model.value, TaskContext.get().partitionId() << 40, 0
        for batch in slices(batches):
            n = batch.num_rows
            words, token, owner, index, groups, levels = vocab.read(batch["text"])
            logs = np.zeros(len(token))
            for level in levels:
                for at in range(0, len(level.chosen), BATCH):
                    logits, chosen = choice_logits(weights[level.table], level.features[:, at:at + BATCH]), level.chosen[at:at + BATCH]
                    logs[level.tokens[at:at + BATCH]] += (logits[np.arange(len(chosen)), chosen] - np.log(row_sums(np.exp(logits))[:, 0])) / math.log(10)
            known = index >= 0
            logs[known] += vocab.log_share[index[known]]
            logs[~known] -= vocab.log_size[groups[~known]]
            base = np.bincount(owner[known], vocab.log_base[index[known]], n)
            rare = np.flatnonzero(~known)
            codes = np.array([xxhash.xxh64_intdigest(w, 42) for w in words], "uint64").view("int64")[token[rare]]
            ends = np.searchsorted(owner[rare], np.arange(n + 1)).astype("int32")
            columns = [pa.array(np.arange(n, dtype="int64") + part + row), batch["doc_id"], pa.array(np.bincount(owner, minlength=n)),
                       pa.array(np.bincount(owner[known], minlength=n)), pa.array(base), pa.array(np.bincount(owner, logs, n)), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes))]
            row += n
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base", "score", "codes"])

    rows = id_and_text(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = written(rows.mapInArrow(score, f"row long, doc_id {kind}, n_tokens long, n_known long, base double, "
                                            "score double, codes array<bigint>"))
    rare = scored.select("row", F.explode("codes").alias("codes"))
    count = F.coalesce(F.col("count"), F.lit(0))
    sums = (rare.join(counts.select(F.xxhash64("word").alias("codes"), "count"), "codes", "left")
                .groupBy("row").agg(F.count("count").alias("rare_known"),
                                    F.sum(F.log10((count + SMOOTHING) / vocabulary.base_size)).alias("rare_base"),
                                    F.sum(F.log10(count + SMOOTHING)).alias("rare_score")))
    add = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias
    return scored.drop("codes").join(sums, "row", "left").select(
        "doc_id", "n_tokens", add("n_known", "rare_known")("n_known"), add("base", "rare_base")("base_score"), add("score", "rare_score")("score"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on nine tenths of the documents and score all of them, beside a smoothed unigram model."""
    docs = read_documents(spark, tables_dir)
    training = docs.filter(~held_out(F.col("doc_id")))
    counts = written(word_counts(training))
    vocabulary = Vocabulary(counts)
    scored = score_texts(docs, counts, vocabulary, train(training, vocabulary))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
