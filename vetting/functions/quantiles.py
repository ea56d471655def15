"""Exact and approximate quantiles of a numeric column without gathering it in one place.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which does not scale.  :func:`exact_quantile` instead brackets the
wanted order statistics with ``percentile_approx`` (whose sketches merge per
task) and sorts only the distinct values inside the bracket, over all tasks.
The driver sees one row count per task and the one or two values asked for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetting.session import checkpointed

DEFAULT_ACCURACY = 10_000


def _at_ranks(values: DataFrame, ranks: list[int]) -> list[float]:
    """The values at the given 0-based ranks of ``values``: distinct ``v``, each with its number of rows ``n``."""
    ordered = checkpointed(values.repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    sizes = sorted(ordered.groupBy("part").agg(F.sum("n")).collect())
    running = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    out = []
    for rank in ranks:
        below = 0
        for part, size in sizes:
            if rank < below + size:
                break
            below += size
        reached = ordered.filter(F.col("part") == part).withColumn("upto", running).filter(F.col("upto") > rank - below)
        out.append(reached.agg(F.min("v")).first()[0])
    return out


def exact_quantile(df: DataFrame, column: str, q: float, accuracy: int = DEFAULT_ACCURACY,
                   total: int | None = None) -> float | None:
    """The ``q`` quantile of a column with linear interpolation between order statistics.

    Equal to numpy's default ``percentile`` (and Spark's exact ``percentile``):
    position ``q * (n - 1)`` in ascending order.  NULLs are ignored; no values give None.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    v = F.col(column)
    n = total if total is not None else df.filter(v.isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k = int(math.floor(pos))
    ranks = [k] if k + 1 >= n else [k, k + 1]
    # The sketch's rank error is at most n / accuracy, so the bracket reaches twice that far to both sides.
    share = [max(0.0, ranks[0] / n - 2 / accuracy), min(1.0, (ranks[-1] + 1) / n + 2 / accuracy)]
    low, high = df.agg(F.percentile_approx(v, share, accuracy)).first()[0]
    if low == high:
        return float(low)
    inside = v.between(low, high)
    below, held = df.agg(F.count_if(v < low), F.count_if(inside)).first()
    if not below <= ranks[0] <= ranks[-1] < below + held:
        inside, below = v.isNotNull(), 0
    counts = df.filter(inside).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    found = _at_ranks(counts, [r - below for r in ranks])
    return float(found[0] + (pos - k) * (found[-1] - found[0]))


def approx_quantile(df: DataFrame, column: str, q: float, accuracy: int = DEFAULT_ACCURACY) -> float | None:
    """A quantile whose rank is within ``n / accuracy`` of the exact one, from one pass of merged sketches."""
    return df.agg(F.percentile_approx(column, q, accuracy)).first()[0]
