"""Helpers shared by the corpus operators: inputs, written intermediates, spans, group joins.

Every operator takes a table with an id and a text column (``doc_id``, ``text``
unless told otherwise), reads only those two, and returns columns of its own, so
extra input columns never clash with its output. A null text counts as empty.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.session import checkpoint_folder

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
# Most groups that are joined by broadcast: all others hold under a thousandth of the rows.
LARGEST_GROUPS = 1000
SPAN_BLOCK = 256


def shared_folder(spark: SparkSession) -> str:
    """A new folder in the shared place the session names for checkpoints."""
    return f"{checkpoint_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return the written rows, which cuts its lineage."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def tokenizer_file(path: str | None = None) -> str:
    """Path of the tokenizer definition, by default the byte-level one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_values(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns that later expressions may read many times without computing them again.

    A plain projection could be merged into the next one and then run once for
    each element of a higher-order function; a generator keeps it apart.
    """
    return df.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body reads it.

    A column named inside a lambda function could be taken for an output of the same name; bound like this it is not.
    """
    return F.transform(F.array(value), body)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``SPAN_BLOCK`` items, so that what grows item by item stays short in a long text."""
    last = lambda a: F.floor(F.greatest(F.size(a) - 1, F.lit(0)) / SPAN_BLOCK).cast("int")
    return once(items, lambda a: F.transform(F.sequence(F.lit(0), last(a)), lambda i: F.slice(a, i * SPAN_BLOCK + 1, SPAN_BLOCK)))


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, value), in code points.

    Between two matches lies one piece of the text split by the same pattern,
    so positions are running sums of lengths, first within blocks and then over them.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    spans_type = "array<struct<start:int,kind:string,end:int,value:string>>"
    none = lambda of: F.coalesce(F.lit(None).cast(of), F.array().cast(of))
    span = lambda start, end, value: F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["value"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(p["value"].isNull(), state["found"]).otherwise(
            F.concat(state["found"], F.array(span(start, end, p["value"])))).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: span(s["start"] + state["at"], s["end"] + state["at"], s["value"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    start = lambda of: F.struct(F.lit(0).alias("at"), none(of).alias("found"))
    found = once(pieces, lambda p: F.aggregate(F.transform(in_blocks(p), lambda b: F.aggregate(b, start(spans_type), add)),
                                               start(f"array<{spans_type}>"), join, lambda s: F.flatten(s["found"])))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(spans_type))


def span_blocks(spans: Column) -> Column:
    """Spans in blocks with the range each covers, for ``overlaps``."""
    covered = F.transform(in_blocks(spans), lambda b: F.struct(
        F.array_min(F.transform(b, lambda s: s["start"])).alias("low"), F.array_max(F.transform(b, lambda s: s["end"])).alias("high"), b.alias("spans")))
    return F.filter(covered, lambda b: F.size(b["spans"]) > 0)


def overlaps(blocks: Column, span: Column) -> Column:
    """Whether ``span`` overlaps any span of ``blocks``; only blocks around it are searched."""
    return F.exists(blocks, lambda b: F.when((b["low"] < span["end"]) & (span["start"] < b["high"]), F.exists(
        b["spans"], lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))).otherwise(False))


def texts_before(text: Column, spans: Column, size: int) -> Column:
    """The ``size`` characters before each span. A block's part of the text is found once, as finding a place takes a scan."""
    def of_block(text: Column, block: Column) -> Column:
        starts = F.transform(block, lambda s: s["start"])
        low = F.greatest(F.array_min(starts) - size, F.lit(0))
        part = F.struct(low.alias("at"), F.substring(text, low + 1, F.array_max(starts) - low).alias("text"))
        return once(part, lambda p: F.transform(block, lambda s: F.substring(
            p["text"], F.greatest(s["start"] - size, F.lit(0)) - p["at"] + 1, F.least(s["start"], F.lit(size)))))
    blocks = F.filter(in_blocks(spans), lambda b: F.size(b) > 0)
    return once(text, lambda t: F.flatten(F.transform(blocks, lambda b: of_block(t, b))))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Sort spans by start, then by the place of their kind in ``kinds``."""
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"]))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row with its group, however large single groups are.

    The ``LARGEST_GROUPS`` largest groups are broadcast (a fixed number of
    rows); each other group holds too few rows to burden one task. Both inputs
    are read more than once and should be written tables.
    """
    largest = groups.orderBy(F.desc(size), key).limit(LARGEST_GROUPS)
    hot = rows.join(F.broadcast(largest), key)
    rest = rows.join(F.broadcast(largest.select(key)), key, "left_anti")
    return hot.unionByName(rest.join(groups, key))


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``: the place, from 0, of each row of a written table within its ``group`` (not null), by ``order``.

    Rows are cut by ranges of the whole key, so a group may span many tasks.
    """
    keys = [group, *order]
    placed = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    runs = placed.groupBy(group, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    runs = written(runs.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (placed.join(runs, [group, "_part"])
                  .withColumn("rank", F.col("_place") - F.col("_first") + F.col("_before")).drop("_place", "_part", "_first", "_before"))
