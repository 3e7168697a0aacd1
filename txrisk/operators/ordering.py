"""Order-dependent operators that stay balanced when one key holds most rows.

Both split the data by a range partitioning of the full sort key, so a hot
key is cut across many tasks, and then repair what crosses a partition
boundary with a table of one row per partition (bounded by the partition
count, so broadcasting it is safe):

* ``global_rank``: each row's 1-based position in a global order;
* ``ordered_lag``: each row's previous value within its key, in order;
* ``running``: sums, minimums and maximums over each row and those before it within its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import checkpoint


def _ranged(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    cut = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # Range boundaries are sampled, so both branches of a plan must read one and the same split.
    return checkpoint(cut.withColumn("_part", F.spark_partition_id()))


def global_rank(df: DataFrame, order: list[str], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the global ``order``.

    Rows equal in every ``order`` column get distinct consecutive ranks in
    an unspecified order among themselves.
    """
    ranged = _ranged(df, order, partitions)
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part", "left")
                 .withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("long"))
                 .drop("_part", "_pos", "_offset"))


def ordered_lag(df: DataFrame, key: str, order: list[str], value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``key`` in ``order`` (null for the first).

    Rows equal in ``key`` and every ``order`` column follow each other in an
    unspecified order.
    """
    full = [key, *order]
    ranged = _ranged(df, full, partitions)
    w = Window.partitionBy("_part").orderBy(*full)
    local = ranged.withColumns({"_pos": F.row_number().over(w), "_pkey": F.lag(key).over(w),
                                "_pval": F.lag(value).over(w)})
    last = (ranged.groupBy("_part")
                  .agg(F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(*full)).alias("_l")))
    boundary = last.select(
        "_part", F.lag("_l").over(Window.orderBy("_part")).alias("_b"))
    joined = local.join(F.broadcast(boundary), "_part", "left")
    prev = (F.when(F.col("_pos") == 1, F.when(F.col("_b.k") == F.col(key), F.col("_b.v")))
             .otherwise(F.when(F.col("_pkey") == F.col(key), F.col("_pval"))))
    return joined.withColumn(out, prev).drop("_part", "_pos", "_pkey", "_pval", "_b")


def running(df: DataFrame, key: str, order: list[str], sums: list[str] = (), mins: list[str] = (),
            maxes: list[str] = (), partitions: int | None = None) -> DataFrame:
    """Replace each column of ``sums``, ``mins`` and ``maxes`` by its running value within ``key``, in ``order``.

    Rows of one key must differ in ``order``.
    """
    values, full = [*sums, *mins, *maxes], [key, *order]
    fold = {c: F.sum for c in sums} | {c: F.min for c in mins} | {c: F.max for c in maxes}
    ranged = _ranged(df, full, partitions)

    def folded(w: Window, source: str = "") -> dict:
        rows = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {c: fold[c](source + c).over(rows) for c in values}

    local = ranged.withColumns(folded(Window.partitionBy("_part", key).orderBy(*order)))
    last = local.groupBy("_part").agg(F.max_by(F.struct(F.col(key).alias("k"), *values), F.struct(*full)).alias("_l"))
    until = last.select("_part", F.struct("_l.k", *[v.alias(c) for c, v in folded(
        Window.partitionBy("_l.k").orderBy("_part"), "_l.").items()]).alias("_l"))
    boundary = until.select("_part", F.lag("_l").over(Window.orderBy("_part")).alias("_b"))
    joined = local.join(F.broadcast(boundary), "_part", "left")
    continued = F.col("_b").isNotNull() & F.col("_b.k").eqNullSafe(F.col(key))
    both = lambda c: F.coalesce(F.col(c) + F.col(f"_b.{c}"), F.col(c), F.col(f"_b.{c}"))
    add = {c: both(c) if c in sums else (F.least if c in mins else F.greatest)(c, f"_b.{c}") for c in values}
    return joined.withColumns({c: F.when(continued, v).otherwise(F.col(c)) for c, v in add.items()}).drop("_part", "_b")
