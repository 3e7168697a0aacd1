"""Line-first quality cleaning.

Each line is judged alone: a line fails when symbols crowd out its words
(punctuation rule), when it is a list of separated labels or one of at least three
labels that follow each other line by line (navigation rule), or when it holds a
stock phrase of web pages (boilerplate rule). Failing lines are
removed, and a document that loses more than half of its text is rejected. Two
measures of the whole text reject a document beforehand: under 20 words, or
over 30% of its words inside 8-word passages that the text repeats.

A null or empty text has no words and is rejected. All counts are over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import SPACE, WORD, id_and_text, read_documents, with_values

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 50
PASSAGE = 8
SYMBOLS = r"[#*$%&|<>]"
# Stock phrases of page furniture; a short line that holds one is boilerplate.
BOILERPLATE = (r"(?i)all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept cookies"
               r"|sign up for|subscribe to our|enable javascript|click here|read more|share this")
BOILERPLATE_MAX_CHARS = 200


def line_passes(line: Column) -> Column:
    """Whether a line meets the punctuation, navigation and boilerplate rules."""
    words = F.regexp_count(line, F.lit(WORD))
    crowded = F.regexp_count(line, F.lit(r"[#*$%&|<>]{2,}")) * 3 > words
    navigation = F.regexp_count(line, F.lit(r"[|>»·]")) * 4 > words
    stock = (F.length(line) <= BOILERPLATE_MAX_CHARS) & line.rlike(BOILERPLATE)
    return ~(crowded | (navigation & (words >= 4)) | stock)


def is_label(line: Column) -> Column:
    """Whether a line looks like a menu entry: up to three words that begin like a title and end without punctuation."""
    return line.rlike(r"^[\x20\x09-\x0D]*+[\p{Lu}\p{N}][^\x20\x09-\x0D]*+(?:[\x20\x09-\x0D]++[^\x20\x09-\x0D]++){0,2}+[\x20\x09-\x0D]*+$") & ~line.rlike(
        r"[.,;:!?…\"'”’)\]-][\x20\x09-\x0D]*+$")


def in_menu(labels: Column, i: Column) -> Column:
    """Whether line ``i`` is one of three labels or more in a row."""
    at = lambda k: F.coalesce(F.get(labels, i + k), F.lit(False))
    return at(0) & ((at(-1) & (at(-2) | at(1))) | (at(1) & at(2)))


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``words``: words covered by 8-word windows that occur twice or more."""
    hashed = with_values(df, _codes=F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.when(F.size("_codes") > PASSAGE, F.transform(
        F.sequence(F.lit(1), F.size("_codes") - PASSAGE + 1), lambda i: F.xxhash64(F.slice("_codes", i, PASSAGE))))
    found = with_values(hashed, _windows=F.coalesce(windows, F.array().cast("array<bigint>")))
    repeated = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = with_values(found.drop("_codes"), _order=F.coalesce(repeated, F.array().cast("array<struct<h:bigint,i:int>>")))
    same = lambda p, k: F.coalesce(F.get("_order", k)["h"] == p["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("_order", lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["i"]))
    placed = with_values(ordered.drop("_windows"), _starts=starts)
    covered = F.transform("_starts", lambda s, k: F.least(F.lit(PASSAGE), F.coalesce(F.get("_starts", k + 1) - s, F.lit(PASSAGE))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return placed.withColumn("n_repeat_words", total).drop("_order", "_starts")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Per document: the measures, ``base_failed``, ``kept`` and ``clean_text`` (passing lines only)."""
    df = with_values(id_and_text(docs), words=F.array_remove(F.split("text", SPACE), ""), _lines=F.split("text", "\n"))
    df = with_values(df, _labels=F.transform("_lines", is_label))
    df = with_values(df, _filled=F.filter("_lines", lambda x: x.rlike(WORD)),
                     _clean=F.filter("_lines", lambda x, i: line_passes(x) & ~in_menu(F.col("_labels"), i)))
    df = _repeat_words(df.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long").alias("n_dup_lines"),
        F.length("text").alias("_before"), F.array_join("_clean", "\n").alias("clean_text")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = 100 * (F.col("_before") - F.length("clean_text")) > MAX_LOST_PERCENT * F.col("_before")
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     failed.alias("base_failed"), (~failed & ~lost).alias("kept"), "clean_text")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return judge_texts(read_documents(spark, tables_dir)).drop("clean_text")
