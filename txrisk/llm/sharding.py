"""Shards of near-equal bytes that keep documents of similar metadata together, by a k-d tree.

All documents start as one node. A node is cut in two at the weighted median of its
widest metadata dimension, until each part is as large as a shard should be. All nodes
of a level are cut at once, from histograms of bytes: first over the cells of every
dimension, then, inside the cell that holds the median, over a hash of the rows. So a
source that holds a third of all rows is cut as well as any other, and no task ever
holds more of a node than its histogram.

A document weighs the bytes of its text and one more, so null and empty texts count
too. Null metadata form a value of their own. Rows that repeat an id, or everything,
are placed one by one, and an empty table gives an empty result. Where documents are
fewer or larger than shards, some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txrisk.llm.common import ranked, read_documents, written

DIMENSIONS = ("source", "lang", "n_chars")
CELLS = 1 << 12  # of a dimension
TIES = 1 << 12  # of rows within a cell


def _cell(docs: DataFrame, name: str) -> Column:
    """The cell of a value: numbers by magnitude, other values, which have no distances, at a fixed place by their hash."""
    if isinstance(docs.schema[name].dataType, NumericType):
        size = F.log2(F.least(F.abs(F.col(name).cast("double")), F.lit(2.0 ** 62)) + 1) * (CELLS // 64)
        return F.coalesce(F.when(~F.isnan(size), size), F.lit(0)).cast("int")
    return F.pmod(F.xxhash64(name), F.lit(CELLS)).cast("int")


def _cuts(rows: DataFrame, extents: dict[int, int] | None) -> tuple[DataFrame, dict[int, int]]:
    """Where to cut each node that spans several shards: ``shard, dim, cell, tie``.

    A row goes left if its cell is lower, or equal with a lower tie. ``extents`` are the widths of the
    dimensions over all rows, found in the first call and used to compare widths.
    """
    open_nodes = rows.filter("shards > 1")
    cells = written(open_nodes.select("shard", "shards", "size", F.posexplode("cells").alias("dim", "cell"))
                              .groupBy("shard", "shards", "dim", "cell").agg(F.sum("size").alias("size")))
    width = F.max("cell") - F.min("cell")
    if extents is None:
        extents = {r["dim"]: r["width"] for r in cells.groupBy("dim").agg(width.alias("width")).collect()}  # a row per dimension
    scale = F.element_at(F.create_map(*[F.lit(x) for d, w in extents.items() for x in (d, 1 / max(w, 1))]), F.col("dim"))
    widest = (cells.groupBy("shard", "dim").agg(width.alias("width"))
                   .groupBy("shard").agg(F.max_by("dim", F.struct(F.col("width") * scale, -F.col("dim"))).alias("dim")))

    in_order = Window.partitionBy("shard").orderBy("cell")
    wanted = F.sum("size").over(Window.partitionBy("shard")) * F.floor(F.col("shards") / 2) / F.col("shards")
    sums = cells.join(widest, ["shard", "dim"]).withColumns({"until": F.sum("size").over(in_order), "wanted": wanted})
    middle = written(sums.filter("until >= wanted").groupBy("shard", "dim").agg(
        F.min(F.struct("cell", (F.col("until") - F.col("size")).alias("before"), "wanted")).alias("at")).select("shard", "dim", "at.*"))

    inside = open_nodes.join(middle, "shard").filter(F.get("cells", "dim") == F.col("cell"))
    ties = inside.groupBy("shard", "dim", "cell", "before", "wanted", "tie").agg(F.sum("size").alias("size"))
    until = F.col("before") + F.sum("size").over(Window.partitionBy("shard").orderBy("tie"))
    ends = ties.withColumn("until", until).select("shard", "dim", "cell", "wanted", F.inline(F.array(
        F.struct(F.col("tie"), (F.col("until") - F.col("size")).alias("left")), F.struct((F.col("tie") + 1).alias("tie"), F.col("until").alias("left")))))
    nearest = F.min_by("tie", F.struct(F.abs(F.col("left") - F.col("wanted")), F.col("tie")))
    return written(ends.groupBy("shard", "dim", "cell").agg(nearest.alias("cut"))), extents


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Place every document in a shard: ``doc_id, size, text_crc32, shard, slot``.

    Give either the number of shards or the bytes one should hold. Slots count from 0 in each shard, in the order of ids.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                               F.array(*[_cell(docs, d) for d in dimensions]).alias("cells"), F.monotonically_increasing_id().alias("row")))
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    # A node is known by its first shard and spans as many as it still has to be cut into.
    rows = rows.withColumns({"tie": F.pmod(F.xxhash64("doc_id", "row"), F.lit(TIES)), "shard": F.lit(0), "shards": F.lit(shards)})
    extents = None
    for _ in range((shards - 1).bit_length()):
        cuts, extents = _cuts(rows, extents)
        cell, half = F.get("cells", "dim"), F.floor(F.col("shards") / 2).cast("int")
        left = (cell < F.col("cell")) | ((cell == F.col("cell")) & (F.col("tie") < F.col("cut")))
        moved = rows.join(cuts, "shard", "left").withColumns({
            "shard": F.when(F.col("cut").isNull() | left, F.col("shard")).otherwise(F.col("shard") + half),
            "shards": F.when(F.col("cut").isNull(), F.col("shards")).when(left, half).otherwise(F.col("shards") - half)})
        rows = written(moved.select(rows.columns))
    return ranked(rows, "shard", ["doc_id", "row"]).select("doc_id", "size", "text_crc32", "shard", F.col("rank").alias("slot"))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in 16 shards of near-equal bytes."""
    placed = shard_documents(read_documents(spark, tables_dir), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
