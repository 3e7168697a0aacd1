"""Text formatting of amounts and values inside reason strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_dp(value: Column) -> Column:
    """A number with two decimals; null prints as 'None'."""
    return F.coalesce(F.format_string("%.2f", value), F.lit("None"))


def dollars(value: Column) -> Column:
    """'$' followed by the amount with two decimals."""
    return F.concat(F.lit("$"), two_dp(value))


def joined(parts: list[Column], sep: str = "; ") -> Column:
    """Non-null parts joined by ``sep`` (empty text when none)."""
    return F.concat_ws(sep, *parts)
