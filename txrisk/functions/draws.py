"""Deterministic pseudo-random draws from a hash of (seed, purpose, key).

Draws depend only on the seed, the purpose label and the row key, never on
partitioning or task order, so re-running or retrying a task reproduces the
same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_SCALE = float(1 << 53)


def uniform(seed: int, purpose: str, *key: Column) -> Column:
    """Uniform double in [0, 1)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *key)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_SCALE)


def uniform_int(seed: int, purpose: str, low: int, high: int, *key: Column) -> Column:
    """Uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(uniform(seed, purpose, *key) * (high - low + 1))).cast("int")


def uniform_cents(seed: int, purpose: str, low: float, high: float, *key: Column) -> Column:
    """Uniform amount in [low, high] rounded to cents."""
    return F.round(F.lit(low) + uniform(seed, purpose, *key) * (high - low), 2)


def normal(seed: int, purpose: str, mean: float, sd: float, *key: Column) -> Column:
    """Normal draw by the Box-Muller transform of two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, purpose + ":u1", *key)  # in (0, 1]
    u2 = uniform(seed, purpose + ":u2", *key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def pick(seed: int, purpose: str, values: list[str], *key: Column) -> Column:
    """One of ``values`` with equal probability."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = uniform_int(seed, purpose, 1, len(values), *key)
    return F.element_at(arr, idx)


def pick_weighted(seed: int, purpose: str, weighted: list[tuple[str, float]], *key: Column) -> Column:
    """One of the values, with the given relative weights."""
    total = sum(w for _, w in weighted)
    u = uniform(seed, purpose, *key) * total
    expr = None
    acc = 0.0
    for value, w in weighted[:-1]:
        acc += w
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    last = F.lit(weighted[-1][0])
    return last if expr is None else expr.otherwise(last)
