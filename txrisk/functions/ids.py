"""Stable identifiers derived from content or source position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(*parts: Column, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``sep``."""
    return F.sha2(F.concat_ws(sep, *parts), 256)


def uuid_like(*parts: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex) derived from a hash of the parts."""
    h = sha256_hex(*parts)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
