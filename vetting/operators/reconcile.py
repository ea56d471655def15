"""Reconciling two tables: as sets of rows, column by column, and row by row in order.

Set reconciliation treats both tables as sets: repeats are ignored, NULL
equals NULL, text compares exactly and numbers without tolerance.  A changed
row counts once in each direction.  Positional reconciliation instead pairs
row *i* of the source with row *i* of the target in a stated order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.timestamps import ts_literal
from vetting.functions.verdicts import PASS, FAIL, verdict
from vetting.session import checkpointed
from vetting.operators.tally import N_A, N_B, AlignedPair, only_in_source, set_summary, tally

RESULT_COLUMNS = [
    "source", "target", "a_minus_b", "a_minus_b_result", "b_minus_a", "b_minus_a_result",
    "diff_columns", "run_date",
]


def reconcile(pair: AlignedPair, source_label: str, target_label: str,
              run_ts: datetime | str | None = None) -> DataFrame:
    """One reconciliation row: set differences both ways, verdicts and differing columns."""
    s = set_summary(pair)
    return s.select(
        F.lit(source_label).alias("source"),
        F.lit(target_label).alias("target"),
        F.col("a_minus_b"),
        verdict(F.col("a_minus_b")).alias("a_minus_b_result"),
        F.col("b_minus_a"),
        verdict(F.col("b_minus_a")).alias("b_minus_a_result"),
        F.col("diff_columns"),
        ts_literal(run_ts).alias("run_date"),
    )


def diff_columns(pair: AlignedPair) -> DataFrame:
    """One row naming the columns whose sets of distinct values differ, or '' if none."""
    return set_summary(pair).select("diff_columns")


def source_minus_target(pair: AlignedPair) -> DataFrame:
    """Each distinct source row that equals no target row, once."""
    return only_in_source(pair)


def record_count_check(pair: AlignedPair) -> DataFrame:
    """Distinct row counts of both sides and 'PASS' when they are equal."""
    counts = tally(pair).agg(F.count_if(F.col(N_A) > 0).alias("source_distinct"),
                             F.count_if(F.col(N_B) > 0).alias("target_distinct"))
    same = F.col("source_distinct") == F.col("target_distinct")
    return counts.select("*", F.when(same, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("record_count_check"))


POSITION = "_pos"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def number_rows(df: DataFrame, order_cols: list[str], group_col: str | None = None) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row in ascending order (NULLs first).

    A global ``row_number()`` would run in one task.  Instead the rows are
    range-partitioned and sorted, each row gets its partition index and local
    number, and a tiny table of partition sizes (one row per partition) gives
    each partition its offset.  The sorted data is checkpointed first: range
    bounds come from a sample, and freezing them keeps positions stable if a
    task is re-run after an executor is lost.  A random last sort key lets the
    range partitioning split rows that are equal in ``order_cols``.

    With ``group_col``, positions restart at 1 for each value of that column
    (used to number several tables in one sort); a partition may then hold
    the end of one group and the start of the next.
    """
    groups = [group_col] if group_col else []
    keys = groups + list(order_cols)
    ordered = df.withColumn("_tie", F.rand(1)).orderBy(*[qcol(c).asc_nulls_first() for c in keys], "_tie").drop("_tie")
    ordered = checkpointed(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    gcols = [qcol(g) for g in groups]
    sizes = ordered.groupBy(*gcols, part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_size"), F.min(local).alias("_first"))
    # One row per (group, partition), so a running sum over it is small and bounded.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if groups:
        w = Window.partitionBy(*gcols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*gcols, "_part", "_first",
                           F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    numbered = ordered.withColumn("_part", part).join(F.broadcast(offsets), groups + ["_part"])
    return numbered.select(
        *[qcol(c) for c in df.columns], (F.col("_offset") + local - F.col("_first") + 1).alias(POSITION)
    )


def reconcile_by_position(pair: AlignedPair, order_by: list[str], source_label: str, target_label: str,
                          null_safe: bool = False, run_ts: datetime | str | None = None) -> DataFrame:
    """Pair row *i* of the source with row *i* of the target and count rows without a match.

    Each side is ordered by ``order_by`` and then by the remaining columns in
    order, ascending with NULLs first, so fully equal rows are interchangeable.
    A pair matches when every column is equal; unless ``null_safe``, a NULL on
    either side makes the pair differ, even against its own copy.  Positions
    beyond the other side's length never match.
    """
    cols = pair.columns
    order = list(order_by) + [c for c in cols if c not in order_by]
    # Both sides are numbered by one sort and one checkpoint, tagged by side.
    both = pair.source.withColumn("_side", F.lit(0)).unionByName(pair.target.withColumn("_side", F.lit(1)))
    numbered = number_rows(both, order, group_col="_side")
    side = numbered.select("_side", POSITION, *[qcol(c) for c in cols])
    a = side.filter(F.col("_side") == 0).select(
        POSITION, *[qcol(c).alias(f"_a{i}") for i, c in enumerate(cols)], F.lit(True).alias("_has_a"))
    b = side.filter(F.col("_side") == 1).select(
        POSITION, *[qcol(c).alias(f"_b{i}") for i, c in enumerate(cols)], F.lit(True).alias("_has_b"))
    j = a.join(b, POSITION, "full_outer")
    both = F.col("_has_a").isNotNull() & F.col("_has_b").isNotNull()
    equal = []
    for i in range(len(cols)):
        x, y = F.col(f"_a{i}"), F.col(f"_b{i}")
        equal.append(F.coalesce(x.eqNullSafe(y) if null_safe else (x == y), F.lit(False)))
    match = both
    for e in equal:
        match = match & e
    names = F.array(*[F.lit(c) for c in cols])
    flags = F.array(*[F.max(both & ~e) for e in equal])
    out = j.agg(
        F.count_if(F.col("_has_a").isNotNull() & ~match).alias("a_minus_b"),
        F.count_if(F.col("_has_b").isNotNull() & ~match).alias("b_minus_a"),
        flags.alias("_flags"),
    )
    diff = F.array_join(
        F.filter(F.transform(names, lambda n, i: F.when(F.coalesce(F.element_at(F.col("_flags"), i + 1), F.lit(False)), n)),
                 lambda n: n.isNotNull()),
        ", ",
    )
    return out.select(
        F.lit(source_label).alias("source"),
        F.lit(target_label).alias("target"),
        F.col("a_minus_b").cast("long").alias("a_minus_b"),
        verdict(F.col("a_minus_b")).alias("a_minus_b_result"),
        F.col("b_minus_a").cast("long").alias("b_minus_a"),
        verdict(F.col("b_minus_a")).alias("b_minus_a_result"),
        diff.alias("diff_columns"),
        ts_literal(run_ts).alias("run_date"),
    )
