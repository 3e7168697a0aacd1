"""From raw documents to packed training sequences.

Five stages run in order: texts are cleaned and poor documents rejected, exact
copies go, one document of each near-duplicate group stays, secrets are masked, and the
rest is packed into sequences of token ids. Each stage is written to the shared folder
and read again by the next, so a lost executor repeats at most one stage. All but the
last return the columns of ``documents``, whose ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import exact_dedup, packing, quality_rules, secret_scan, simhash
from txrisk.llm.common import read_documents, written


def _with_text(judged: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """The rows carried in ``doc_id``, with a new text."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return judged.select(*[new[c].alias(c) if c in new else F.col("doc_id")[c].alias(c) for c in columns])


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Rows that carry all their columns where an operator expects an id."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    judged = quality_rules.judge_texts(_whole_rows(docs)).filter("kept")
    return _with_text(judged, F.col("clean_text"), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_repeats(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    found = secret_scan.find_secrets(_whole_rows(docs), secret_scan.train_ratios(docs))
    return _with_text(found, secret_scan.mask_spans(F.col("text"), F.col("spans")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality rules", clean),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
