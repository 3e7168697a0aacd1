"""Latest-row-wins stores kept as append-only logs.

A store (feature maps, customer profiles, review replies) is the log of every
input row ever merged into it; the current value of a key is the latest row
of that key, computed by partial aggregation (``max_by``) when the store is
read. A delivery may repeat a row; the log then holds the row once, with its
number of copies. Merging appends only the copies that the log does not hold
yet, so merging the same rows again changes nothing, batches may arrive in any
order, and no file of the log is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources import lake as lk
from txrisk.sources.tables import SOURCE_FILE, SOURCE_ROW

ROW_IDENTITY = "_row_identity"
COPIES = "_copies"


def with_row_identity(rows: DataFrame) -> DataFrame:
    """Identity of each input row: a digest of its content.

    A feed file replaced under the same name brings new content and so new rows.
    """
    content = [F.col(c) for c in rows.columns if c not in (SOURCE_FILE, SOURCE_ROW)]
    nulls = [c.isNull() for c in content]
    return rows.withColumn(ROW_IDENTITY, F.concat_ws("#", F.xxhash64(*content, *nulls), F.hash(*nulls, *content)))


def merge_into_log(spark: SparkSession, log_path: str, rows: DataFrame) -> DataFrame:
    """Append what ``rows`` (with a row identity) add to the log; return the log, whose ``_copies`` count each row's repeats."""
    content = [c for c in rows.columns if c != ROW_IDENTITY]
    counted = rows.groupBy(ROW_IDENTITY).agg(F.any_value(F.struct(*content)).alias("_row"), F.count(F.lit(1)).alias(COPIES))
    fresh = counted.select(ROW_IDENTITY, "_row.*", COPIES)
    if lk.table_exists(spark, log_path):
        known = lk.read_table(spark, log_path).groupBy(ROW_IDENTITY).agg(F.sum(COPIES).alias("_known"))
        more = F.col(COPIES) - F.coalesce(F.col("_known"), F.lit(0))
        fresh = fresh.join(known, ROW_IDENTITY, "left").withColumn(COPIES, more).filter(F.col(COPIES) > 0).drop("_known")
    lk.append_table(fresh, log_path)
    return lk.read_table(spark, log_path)
