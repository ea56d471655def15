"""Declarative data-quality constraints grouped into named, levelled checks.

A :class:`Check` is an immutable list of constraints.  Verifying it runs one
shared aggregate for every size, completeness and membership constraint, and
one grouping per uniqueness constraint, then reports one row per constraint.

Metrics and their pass rule:

* ``hasSize(predicate)``: the row count; passes when the predicate holds.
* ``isComplete(c)``: non-NULL rows over all rows; passes at exactly 1.
* ``isUnique(c)``: among non-NULL values, rows whose value occurs once over
  non-NULL rows; passes at exactly 1.
* ``isContainedIn(c, values)``: rows whose value is NULL or listed, over all
  rows; passes at exactly 1.  A set test, compared exactly.

A ratio with no rows under it is NULL and fails.  A check's status is
'Success' when all its constraints pass, and otherwise its level.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetting.functions.columns import qcol

SUCCESS = "Success"
FAILURE = "Failure"
LEVELS = ("Warning", "Error")


@dataclass(frozen=True)
class Constraint:
    kind: str
    name: str
    column: str | None = None
    predicate: Callable[[Column], Column] | None = None
    values: tuple = ()


@dataclass(frozen=True)
class Check:
    name: str
    level: str = "Warning"
    constraints: tuple[Constraint, ...] = field(default_factory=tuple)

    def __post_init__(self):
        if self.level not in LEVELS:
            raise ValueError(f"check level must be one of {LEVELS}")

    def _add(self, c: Constraint) -> Check:
        return replace(self, constraints=self.constraints + (c,))

    def has_size(self, predicate: Callable[[Column], Column], name: str = "hasSize") -> Check:
        """The row count satisfies ``predicate``, a function from the count Column to a boolean Column."""
        return self._add(Constraint("size", name, predicate=predicate))

    def is_complete(self, column: str) -> Check:
        return self._add(Constraint("complete", f"isComplete({column})", column))

    def is_unique(self, column: str) -> Check:
        return self._add(Constraint("unique", f"isUnique({column})", column))

    def is_contained_in(self, column: str, values: Sequence) -> Check:
        return self._add(Constraint("contained", f"isContainedIn({column})", column, values=tuple(values)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def constraint_metrics(df: DataFrame, check: Check) -> DataFrame:
    """One row per constraint: ``ordinal``, ``constraint``, ``metric_value``, ``passed``."""
    shared = [c for c in check.constraints if c.kind != "unique"]
    parts: list[DataFrame] = []
    if shared:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(check.constraints):
            if c.kind == "complete":
                aggs.append(F.count(qcol(c.column)).alias(f"_m{i}"))
            elif c.kind == "contained":
                col = qcol(c.column)
                aggs.append(F.count_if(col.isNull() | col.isin(*c.values)).alias(f"_m{i}"))
        one = df.agg(*aggs)
        entries = []
        for i, c in enumerate(check.constraints):
            if c.kind == "size":
                metric = F.col("_rows").cast("double")
                passed = F.coalesce(c.predicate(F.col("_rows")), F.lit(False))
            elif c.kind in ("complete", "contained"):
                metric = _ratio(F.col(f"_m{i}"), F.col("_rows"))
                passed = F.coalesce(metric == 1.0, F.lit(False))
            else:
                continue
            entries.append(F.struct(F.lit(i).alias("ordinal"), F.lit(c.name).alias("constraint"),
                                    metric.alias("metric_value"), passed.alias("passed")))
        parts.append(one.select(F.inline(F.array(*entries))))
    for i, c in enumerate(check.constraints):
        if c.kind != "unique":
            continue
        col = qcol(c.column)
        groups = df.filter(col.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        metric = _ratio(F.sum(F.when(F.col("_n") == 1, 1).otherwise(0)), F.sum("_n"))
        parts.append(groups.agg(metric.alias("metric_value")).select(
            F.lit(i).alias("ordinal"), F.lit(c.name).alias("constraint"), F.col("metric_value"),
            F.coalesce(F.col("metric_value") == 1.0, F.lit(False)).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate_constraint(df: DataFrame, check: Check) -> DataFrame:
    """``constraint``, ``metric_value`` and ``constraint_status`` per constraint."""
    m = constraint_metrics(df, check)
    return m.select("constraint", "metric_value",
                    F.when(F.col("passed"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("constraint_status"))


def verify(df: DataFrame, *checks: Check) -> DataFrame:
    """The constraint report: check, check_level, check_status, constraint, constraint_status, constraint_message."""
    reports = []
    for check in checks:
        m = constraint_metrics(df, check).select(
            F.lit(check.name).alias("check"), F.lit(check.level).alias("check_level"), "*")
        reports.append(m)
    metrics = reports[0]
    for r in reports[1:]:
        metrics = metrics.unionByName(r)
    return report(metrics)


def report(metrics: DataFrame) -> DataFrame:
    """The constraint report from metric rows (check, check_level, constraint, metric_value, passed)."""
    # A check has a handful of rows; the window groups them by check.
    every = F.min(F.col("passed").cast("int")).over(Window.partitionBy("check"))
    message = F.when(
        F.col("passed"), F.lit("")
    ).otherwise(F.concat(F.lit("metric "), F.coalesce(F.col("metric_value").cast("string"), F.lit("NULL (no rows)")),
                         F.lit(" does not meet "), F.col("constraint")))
    return metrics.select(
        "check", "check_level",
        F.when(every == 1, F.lit(SUCCESS)).otherwise(F.col("check_level")).alias("check_status"),
        "constraint",
        F.when(F.col("passed"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("constraint_status"),
        message.alias("constraint_message"),
    )
