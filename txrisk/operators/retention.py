"""Retention: split records into kept and archived sets by age.

Raw transactions are kept 90 days and audit lines 7 calendar years, counted
back from an as-of date. Records without a date are kept. The split is a
projection; writing the two sets (and compacting audit files to one file per
day) happens before anything could be removed, and nothing is removed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_DAYS = 90
AUDIT_YEARS = 7

RETENTION_COLUMNS = ["source_table", "record_key", "record_date", "bucket"]


def bucket(record_date: Column, cutoff: Column) -> Column:
    return F.when(record_date < cutoff, F.lit("archive")).otherwise(F.lit("keep"))


def transaction_retention(rows: DataFrame, as_of: Column) -> DataFrame:
    """Transactions (with ``transaction_date``) bucketed at as_of minus 90 days."""
    cutoff = F.date_sub(as_of, RAW_DAYS)
    return rows.select(F.lit("txn_raw").alias("source_table"), F.col("transaction_id").alias("record_key"),
                       F.col("transaction_date").alias("record_date"),
                       bucket(F.col("transaction_date"), cutoff).alias("bucket"))


def audit_path_date(path: Column) -> Column:
    """Date of an audit log path '.../YYYY/MM/DD/...'; null when the path has none."""
    m = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)"
    y, mo, d = (F.regexp_extract(path, m, i) for i in (2, 3, 4))
    return F.when(path.rlike(m), F.try_make_timestamp(y.cast("int"), mo.cast("int"), d.cast("int"),
                                                     F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def audit_retention(lines: DataFrame, as_of: Column) -> DataFrame:
    """Audit lines bucketed at as_of minus 7 calendar years (29 Feb maps to 28 Feb)."""
    cutoff = F.add_months(as_of, -12 * AUDIT_YEARS)
    d = audit_path_date(F.col("path"))
    return lines.select(F.lit("audit_lines").alias("source_table"), F.col("path").alias("record_key"),
                        d.alias("record_date"), bucket(d, cutoff).alias("bucket"))
