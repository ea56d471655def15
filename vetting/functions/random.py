"""Seeded random draws from hashes of a row id.

``rand(seed)`` depends on how rows are split into partitions; a hash of
(seed, stream, row id) does not, so generated tables are identical whatever
the partitioning.  Each independent quantity uses its own ``stream`` number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(seed: int, stream: int, row_id: Column) -> Column:
    """A uniform draw in (0, 1) from the top 53 bits of a seeded 64-bit hash."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), row_id), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, stream: int, row_id: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """A normal draw by the Box-Muller transform of two uniform draws."""
    u1 = uniform(seed, 2 * stream, row_id)
    u2 = uniform(seed, 2 * stream + 1, row_id)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def uniform_between(seed: int, stream: int, row_id: Column, low: float, high: float) -> Column:
    return F.lit(low) + F.lit(high - low) * uniform(seed, stream, row_id)


def integer_between(seed: int, stream: int, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high], both ends included."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, stream, row_id) * F.lit(span))).cast("long")


def choice(seed: int, stream: int, row_id: Column, values: list) -> Column:
    """One of ``values``, each equally likely."""
    idx = F.floor(uniform(seed, stream, row_id) * F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
