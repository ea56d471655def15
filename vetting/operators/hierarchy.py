"""Chains of managers followed to their end, however long, in few steps.

Every row starts with a pointer to its parent.  In each step all pointers jump
to where their target points, so their reach doubles and a chain of a thousand
levels takes ten steps.  No step gathers a chain or a manager's staff in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.verdicts import FAIL, PASS
from vetting.session import stored


def _follow(open_rows: DataFrame, closed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Close every row whose chain reaches one of ``closed``; returns all closed rows and those that never do.

    ``open_rows``: ``id``, ``next`` and ``steps`` to it.  ``closed``: ``id``,
    ``line_end``, ``end`` and ``levels`` to it (NULL where levels have no meaning).
    """
    reached = closed
    while True:
        rows = open_rows
        ends = reached.select(F.col("id").alias("next"), "line_end", "end", "levels")
        ahead = rows.select(F.col("id").alias("next"), F.col("next").alias("after"), F.col("steps").alias("more"))
        moved = stored(rows.join(ends, "next", "left").join(ahead, "next", "left"), "chain-steps")
        newly = moved.where("line_end is not null").select("id", "line_end", "end", (F.col("steps") + F.col("levels")).alias("levels"))
        if newly.isEmpty():
            break
        reached = reached.unionByName(newly)
        open_rows = moved.where("line_end is null").select("id", F.col("after").alias("next"), (F.col("steps") + F.col("more")).alias("steps"))
    return reached, open_rows


def _least_of_loops(rows: DataFrame) -> DataFrame:
    """The smallest ``id`` of each loop, from rows (``id``, ``next``) that all lead into one."""
    rows = rows.select("id", "next", F.col("next").alias("least"))
    before = None
    while True:
        ahead = rows.select(F.col("id").alias("next"), F.col("next").alias("after"), F.col("least").alias("later"))
        rows = stored(rows.join(ahead, "next").select("id", F.col("after").alias("next"), F.least("least", "later").alias("least")), "loop-steps")
        # Once no row finds a smaller number ahead, each has seen its whole loop.
        seen = rows.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]
        if seen == before:
            return rows.where("id = least").select("id")
        before = seen


def reporting_lines(rows: DataFrame, key: str, parent: str, version: str) -> DataFrame:
    """One row per ``key`` with the end of its chain of parents.

    A key's ``parent`` is that of its latest row by ``version``; ties go to the
    greatest parent, NULL being the lowest.  ``line_end`` is 'top' where the
    chain ends at a row without a parent, 'missing' where it reaches a number
    that no row has as ``key``, and 'loop' where it comes back to a number; being
    one's own parent is a loop.  ``end_<key>`` is that top row, that missing
    number or the smallest number in the loop, ``levels`` the steps to it (NULL
    for loops), and ``line_check`` is 'PASS' for 'top', else 'FAIL'.
    """
    latest = rows.groupBy(qcol(key).cast("long").alias("id")).agg(F.max(F.struct(qcol(version).alias("v"), qcol(parent).cast("long").alias("p"))).alias("latest"))
    nodes = stored(latest.select("id", F.col("latest.p").alias("next")), "chain-rows")
    tops = nodes.where("next is null").select("id", F.lit("top").alias("line_end"), F.col("id").alias("end"), F.lit(0).alias("levels"))
    unknown = nodes.where("next is not null").select(F.col("next").alias("id")).distinct().join(nodes.select("id"), "id", "left_anti")
    missing = unknown.select("id", F.lit("missing").alias("line_end"), F.col("id").alias("end"), F.lit(0).alias("levels"))

    steps = nodes.where("next is not null").withColumn("steps", F.lit(1))
    closed, endless = _follow(steps, stored(tops.unionByName(missing), "chain-ends"))
    looping = stored(nodes.join(endless.select("id"), "id"), "loop-rows")
    if not looping.isEmpty():
        least = _least_of_loops(looping).select("id", F.lit("loop").alias("line_end"), F.col("id").alias("end"), F.lit(None).cast("int").alias("levels"))
        least = stored(least, "loop-ends")
        rest = looping.join(least.select("id"), "id", "left_anti").withColumn("steps", F.lit(1))
        closed = closed.unionByName(_follow(rest, least)[0])
    ends = nodes.join(closed, "id")
    return ends.select(F.col("id").alias(key), F.col("next").alias(parent), "line_end", F.col("end").alias(f"end_{key}"), "levels",
                       F.when(F.col("line_end") == "top", PASS).otherwise(FAIL).alias("line_check"))
