"""Secret scanning with character Markov models.

Three fixed patterns find assigned credentials, access keys and hexadecimal
tokens. Beyond them, every long identifier-like token is scored by two first-order
character models, one of random strings and one of ordinary identifiers; where the
log-likelihood ratio per character favours randomness, the token becomes a span of
kind ``random``. Ordinary strings are sampled from the corpus' own words and random
ones are encoded digests of those words, so both samples are labelled by
construction. The sample is bounded by ``SAMPLE_DOCUMENTS``; scoring covers every text.
A short token has few pairs to judge by, so it must pass a stricter threshold, set on
ordinary words held out from the models. Short runs of digits alone are taken for numbers.

Spans are (kind, start, end) in code points, end exclusive. A null or empty text
has none. Added spans never overlap a pattern's span.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import (SPACE, id_and_text, in_blocks, in_order, match_spans, once, overlaps, read_documents, span_blocks, span_text,
                               with_values, written)

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
          r"|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++")
ASSIGN_HEAD = r"^[A-Za-z_]+[\"']?\x20*+[:=]\x20*+[\"']?"
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
# Tokens the models judge: runs of identifier characters, as short as an assigned credential may be.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?:(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{12,}+|[0-9+/_=-]{20,}+)"
LONG = 20  # tokens from this length on pass at the plain threshold
SAMPLE_DOCUMENTS = 500
THRESHOLD = 0.5
MIN_DISTINCT = 8  # a long random token has more distinct characters
MIN_DISTINCT_SHORT = 6
SHORT_MARGIN = 0.25  # how far a short token must lie above the held-out ordinary ones
KEPT_SHARE = 0.999  # of the held-out ordinary tokens; the rest may be secrets made of letters
_FIRST, _SIZE = 33, 94  # printable ASCII


def _codes(token: Column) -> Column:
    return F.transform(F.array_remove(F.split(token, ""), ""),
                       lambda c: F.least(F.greatest(F.ascii(c) - _FIRST, F.lit(0)), F.lit(_SIZE - 1)))


def _pairs(codes: Column) -> Column:
    return F.zip_with(F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))),
                      F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * _SIZE + b)


class Ratios(NamedTuple):
    """Log-likelihood ratio (random over ordinary) of each character pair, and the threshold for short tokens."""

    pairs: list[float]
    short_threshold: float


def train_ratios(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Ratios:
    """Fit the add-one smoothed ratios on four fifths of the sampled words and the short threshold on the others."""
    rows = id_and_text(docs)
    ids = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    words = written(rows.join(F.broadcast(ids), "doc_id", "left_semi")
                 .select(F.explode(F.array_distinct(F.split("text", SPACE))).alias("word")).distinct()
                 .filter(F.col("word").rlike(r"^[A-Za-z_.,-]{4,64}$"))
                 .withColumn("held", F.pmod(F.xxhash64("word"), F.lit(5)) == 0))
    digest = F.sha2("word", 256)
    sample_of = lambda random, token: F.struct(F.lit(random).alias("random"), token.alias("token"))
    labelled = words.filter("not held").select(F.inline(F.array(
        sample_of(0, F.col("word")), sample_of(0, F.concat_ws("_", "word", F.lower("word"))),
        sample_of(1, digest), sample_of(1, F.base64(F.unhex(digest))))))
    counts = (labelled.select("random", F.explode(_pairs(_codes(F.col("token")))).alias("pair"))
                      .groupBy("random", "pair").count().collect())  # at most 2 * 94 * 94 rows
    table = [[1.0] * (_SIZE * _SIZE) for _ in range(2)]
    for r in counts:
        table[r["random"]][r["pair"]] += r["count"]
    total = [[sum(t[a * _SIZE:(a + 1) * _SIZE]) for a in range(_SIZE)] for t in table]
    pairs = [math.log(table[1][i] / total[1][i // _SIZE]) - math.log(table[0][i] / total[0][i // _SIZE])
             for i in range(_SIZE * _SIZE)]
    word = F.regexp_replace("word", "[.,]", "")
    year = (F.pmod(F.xxhash64("word", F.lit(1)), F.lit(130)) + 1900).cast("string")
    ordinary = (words.filter("held").select(F.explode(F.array(
        word, F.concat_ws("_", word, F.lower(word)), F.concat(F.initcap(word), F.initcap(word)), F.concat(word, year),
        F.concat_ws("-", word, year))).alias("token")).filter(F.length("token").between(12, LONG - 1)))
    highest = ordinary.select(randomness(_plain(F.col("token")), _ratio_array(pairs)).alias("score")).agg(
        F.percentile_approx("score", KEPT_SHARE, 100_000)).first()[0]
    return Ratios(pairs, max(THRESHOLD, (highest or 0.0) + SHORT_MARGIN))


def randomness(token: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio per character pair; above zero means more like a random string."""
    pairs = _pairs(_codes(token))
    total = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + F.get(ratios, p))
    return total / F.greatest(F.size(pairs), F.lit(1))


def _plain(token: Column) -> Column:
    """A token all in capitals in lower case, as words in capitals are still words."""
    return F.when(token == F.upper(token), F.lower(token)).otherwise(token)


def _ratio_array(ratios: list[float]) -> Column:
    return F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")  # folded to one constant


def find_secrets(docs: DataFrame, ratios: Ratios | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: ``doc_id, text, base`` (pattern spans) and ``spans`` (those and the models' spans)."""
    ratios = train_ratios(docs) if ratios is None else ratios
    text = F.col("text")
    assign = F.filter(match_spans(text, ASSIGN, "assign"),
                      lambda s: F.length(F.regexp_replace(s["value"], ASSIGN_HEAD, "")) >= 12)
    found = with_values(id_and_text(docs), _base=F.concat(
        assign, match_spans(text, ACCESS, "access"), match_spans(text, HEX, "hex")),
        _tokens=match_spans(text, TOKEN, "random"))
    found = with_values(found, _blocks=span_blocks(F.col("_base")))
    free = lambda t: ~overlaps(F.col("_blocks"), t)
    table = _ratio_array(ratios.pairs)
    by_length = lambda t, long, short: F.when(t["end"] - t["start"] >= LONG, long).otherwise(short)
    random = F.filter("_tokens", lambda t: free(t) & (
        F.size(F.array_distinct(F.split(t["value"], ""))) >= by_length(t, MIN_DISTINCT, MIN_DISTINCT_SHORT)) & (
        randomness(by_length(t, t["value"], _plain(t["value"])), table) > by_length(t, threshold, max(threshold, ratios.short_threshold))))
    found = with_values(found, _random=random)
    return found.select("doc_id", "text", in_order(F.col("_base"), KINDS).alias("base"),
                        in_order(F.concat("_base", "_random"), KINDS).alias("spans"))


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span (sorted by start) replaced by ``mask``; overlapping spans are masked once.

    Each block of spans works on its own part of the text.
    """
    none = F.array().cast("array<string>")

    def of_block(text: Column, state: Column, block: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def masked(part: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                start = s["start"] - state["at"]
                piece = F.concat(F.substring(part, inner["at"] + 1, start - inner["at"]), F.lit(mask))
                return F.struct(F.greatest(inner["at"], s["end"] - state["at"]).alias("at"), F.when(
                    start >= inner["at"], F.concat(inner["out"], F.array(piece))).otherwise(inner["out"]).alias("out"))
            return F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda s: F.array_join(s["out"], ""))

        part = once(F.substring(text, state["at"] + 1, end - state["at"]), masked)
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(part)).alias("out"))

    def whole(v: Column) -> Column:
        return F.aggregate(v["blocks"], F.struct(F.lit(0).alias("at"), none.alias("out")), lambda state, b: of_block(v["text"], state, b),
                           lambda s: F.concat(F.array_join(s["out"], ""), F.substring(v["text"], s["at"] + 1, F.length(v["text"]))))

    done = once(F.struct(text.alias("text"), in_blocks(spans).alias("blocks")), whole)
    return F.when(F.size(spans) > 0, done).otherwise(text)


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    found = find_secrets(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
