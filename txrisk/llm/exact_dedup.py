"""Exact deduplication by a two-pass Bloom filter.

Pass one hashes every text to two cells of a filter and finds the cells hit
more than once. Pass two tests every row: a row whose cells are not both
repeated has no equal and passes straight through; only the others are shuffled
by their SHA-256 and grouped. The filter has a fixed number of bits, which
bounds what is broadcast. It serves a fixed number of rows: a larger table is cut
into slices by hash, and one slice after another gets a filter of its own, so the
share of rows that are shuffled in vain stays the same at every size.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. A null text equals an empty one. A null id sorts last, so
it stays only if no equal text has an id. Rows that repeat both id and text are
copies of each other: ``mark_repeats`` marks all of them with the same
``keep_id`` and ``kept``; ``drop_repeats`` leaves one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import SPACE, id_and_text, join_groups, read_documents, shared_folder, written

FILTER_BITS = 1 << 26
BITS_A_ROW = 8  # about one row in twenty is then shuffled in vain


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with its white space normalised."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), 256)


def _cells(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) for i in (1, 2)]


def repeated_cells(digests: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Filter cells hit more than once, as 64-bit words: at most ``bits / 64`` rows."""
    cells = digests.select(F.explode(F.array(*_cells(F.col("text_sha256"), bits))).alias("cell"))
    again = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("hits")).filter("hits > 1")
    return (again.groupBy(F.shiftright("cell", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits")))


def with_repeat_flag(rows: DataFrame, cells: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Add ``maybe_repeated``: false only for rows whose digest occurs once."""
    for i, cell in enumerate(_cells(F.col("text_sha256"), bits)):
        side = F.broadcast(cells.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}")))
        rows = rows.withColumn(f"_cell{i}", cell)
        rows = rows.join(side, F.shiftright(f"_cell{i}", 6) == F.col(f"_word{i}"), "left")
    hit = lambda i: F.coalesce(F.expr(f"getbit(_bits{i}, cast(_cell{i} & 63 AS int)) = 1"), F.lit(False))
    return (rows.withColumn("maybe_repeated", hit(0) & hit(1))
                .drop(*[f"_{c}{i}" for c in ("cell", "word", "bits") for i in (0, 1)]))


def tested_rows(rows: DataFrame, count: int, bits: int = FILTER_BITS) -> DataFrame:
    """``with_repeat_flag`` for ``count`` rows with a ``text_sha256``, by as many filters as they need."""
    slices = -(-count * BITS_A_ROW // bits)
    if slices <= 1:
        return with_repeat_flag(rows, written(repeated_cells(rows, bits)), bits)
    spark, source, target = rows.sparkSession, shared_folder(rows.sparkSession), shared_folder(rows.sparkSession)
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("text_sha256"), F.lit(slices)).cast("int"))
    sliced.write.partitionBy("_slice").parquet(source)
    for i in range(slices):  # one at a time, so that only one filter is in memory
        part = spark.read.schema(sliced.schema).parquet(source).filter(F.col("_slice") == i).drop("_slice")
        tested = with_repeat_flag(part, written(repeated_cells(part, bits)), bits)
        tested.write.parquet(f"{target}/{i}")
    return spark.read.schema(tested.schema).parquet(*[f"{target}/{i}" for i in range(slices)])


def mark_repeats(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = written(id_and_text(docs).select("doc_id", text_digest(F.col("text")).alias("text_sha256")))
    tested = tested_rows(digests, digests.count(), bits)
    single = tested.filter("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    again = tested.filter("maybe_repeated").drop("maybe_repeated")
    groups = written(again.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    grouped = join_groups(again, groups, "text_sha256", "group_size").select(*single.columns)
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_repeats(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``docs``, whole, with one row (the smallest id) of each group of equal texts."""
    row = F.struct(*[F.col(c) for c in docs.columns])
    rows = docs.select(F.col("doc_id").alias("_id"), row.alias("_row"), text_digest(F.col("text")).alias("text_sha256"))
    tested = tested_rows(rows, docs.count(), bits)
    first = (tested.filter("maybe_repeated").groupBy("text_sha256")
                   .agg(F.min_by("_row", F.struct(F.col("_id").isNull(), F.col("_id"))).alias("_row")))
    return tested.filter("not maybe_repeated").select("_row.*").unionByName(first.select("_row.*"))


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each group stays."""
    return mark_repeats(read_documents(spark, tables_dir))
