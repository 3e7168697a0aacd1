"""Nearest neighbours by exact distance: a set of queries against a pool, block by block.

Both sides are packed into blocks of rows. Each pair of blocks is one small matrix
computation that keeps the ``k`` nearest of its block for every query, so rows are
never paired one by one; the few kept per block are then ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPONENTS = tuple(f"V{i}" for i in range(1, 29))
QUERY_ROWS, POOL_ROWS = 1024, 4096  # of a block, about


def feature_vector(features: Column, names: tuple[str, ...] = COMPONENTS) -> Column:
    """Values of ``names`` in a feature map, 0 where missing or infinite; null if it has none of them."""
    values = [F.try_element_at(features, F.lit(n)) for n in names]
    finite = [F.when(F.abs(v) < float("inf"), v).otherwise(0.0) for v in values]
    return F.when(F.coalesce(*values).isNotNull(), F.array(*finite))


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Pack ``id, owner, vector`` into blocks of about ``size`` rows."""
    count = max(1, math.ceil(rows.count() / size))
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")).agg(F.collect_list(F.struct("id", "owner", "vector")).alias("r"))
    return packed.select(*[F.col(f"r.{c}").alias(f"{prefix}_{c}") for c in ("id", "owner", "vector")])


def _nearest_in_block(row: dict, k: int) -> tuple[list[str], list[str], list[float]]:
    """For each query of a pair of blocks, its ``k`` nearest of another owner, ties by id."""
    x, y = np.array(row["q_vector"]), np.array(row["p_vector"])
    square = np.zeros((len(x), len(y)))
    for i in range(x.shape[1]):
        square += (x[:, i, None] - y[None, :, i]) ** 2
    _, owners = np.unique(row["q_owner"] + row["p_owner"], return_inverse=True)
    distance = np.where(owners[:len(x), None] == owners[None, len(x):], np.inf, np.sqrt(square))
    ids, out = np.array(row["p_id"]), ([], [], [])
    reach = np.partition(distance, min(k, len(y)) - 1, axis=1)[:, min(k, len(y)) - 1]
    for q, d, far in zip(row["q_id"], distance, reach):
        near = np.flatnonzero((d <= far) & (d < np.inf))
        near = near[np.lexsort((ids[near], d[near]))[:k]]
        for column, values in zip(out, ([q] * len(near), ids[near].tolist(), d[near].tolist())):
            column.extend(values)
    return out


def nearest(queries: DataFrame, pool: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``pool`` for each of ``queries``: ``id, rank, neighbour, distance``.

    Both are written tables of ``id, owner, vector``; rows of the same owner are not neighbours.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = _nearest_in_block(batch.slice(i, 1).to_pylist()[0], k)
                yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.float64())],
                                                 ["id", "neighbour", "distance"])

    # Every block of queries meets every block of the pool; there are thousands of times fewer blocks than rows.
    pairs = _blocks(queries, QUERY_ROWS, "q").crossJoin(_blocks(pool, POOL_ROWS, "p"))
    found = pairs.mapInArrow(search, "id string, neighbour string, distance double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("id", "rank", "neighbour", "distance")
