"""How far the distributions of two tables' columns lie apart.

The measure is the greatest gap between both sides' cumulative shares (the
Kolmogorov-Smirnov distance).  Values are counted per side and sorted over all
tasks at once; each task adds up its own stretch and returns only its totals
and its extreme gaps, which are then shifted by what came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol
from vetting.functions.verdicts import FAIL, PASS
from vetting.session import checkpointed


def _order_key(name: str, t: T.DataType) -> Column:
    """A value as (whole, real, text), of which one is set, in the order of its column; NULL has none."""
    value, whole, real, text = qcol(name), None, None, None
    if isinstance(t, T.TimestampType):
        whole = F.unix_micros(value)
    elif isinstance(t, T.TimestampNTZType):
        whole = F.unix_micros(F.convert_timezone(F.lit("UTC"), F.current_timezone(), value).cast("timestamp"))
    elif isinstance(t, T.DateType):
        whole = F.unix_date(value).cast("long")
    elif isinstance(t, (T.IntegralType, T.BooleanType)):
        whole = value.cast("long")
    elif isinstance(t, T.NumericType):
        real = value.cast("double")
    else:
        text = value.cast("string")
    parts = {"whole": (whole, "long"), "real": (real, "double"), "text": (text, "string")}
    return F.struct(*[(F.lit(None) if part is None else part).cast(kind).alias(n) for n, (part, kind) in parts.items()])


def _stretches(rows: tuple[int, int]):
    """For sorted (column, a, b): per column of the task, rows of both sides and the extreme gaps of their running shares."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            column, a, b = (batch.column(c).to_numpy() for c in ("column", "a", "b"))
            for c in np.unique(column):
                at = column == c
                held = found.setdefault(int(c), [0, 0, 0.0, 0.0])
                sums = held[0] + np.cumsum(a[at]), held[1] + np.cumsum(b[at])
                gap = sums[0] / rows[0] - sums[1] / rows[1]
                held[:] = int(sums[0][-1]), int(sums[1][-1]), min(held[2], float(gap.min())), max(held[3], float(gap.max()))
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(("column", "a", "b", "low", "high"), (c, *held))) for c, held in found.items()],
                                             pa.schema([("column", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]))

    return add_up


def column_drift(source: DataFrame, target: DataFrame, most: float = 0.01) -> DataFrame:
    """One row per column of ``source``, paired with ``target``'s by name, with the greatest gap between their distributions.

    At a value, a side's share is that of its rows with this value or one before
    it: numbers by size, times by time, text by code point, NULL first.
    ``max_gap`` is the greatest difference between both shares, and
    ``drift_check`` is 'FAIL' where it exceeds ``most``.  Repeated rows count
    each.  Both sides must have the same types; other types than numbers, text
    and times compare as text.  Decimals compare as doubles.  An empty side has
    a share of 0 everywhere.
    """
    types = {f.name: f.dataType for f in source.schema.fields}

    def cells(df: DataFrame, a: int, b: int) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(i).alias("column"), _order_key(c, types[c]).alias("key")) for i, c in enumerate(source.columns)])
        return df.select(F.explode(keys).alias("cell")).select("cell.column", "cell.key.*", F.lit(a).alias("a"), F.lit(b).alias("b"))

    value = ["column", "whole", "real", "text"]
    counts = cells(source, 1, 0).unionByName(cells(target, 0, 1)).groupBy(*value).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ordered = checkpointed(counts.repartitionByRange(*value).sortWithinPartitions(*value))
    rows = ordered.where("column = 0").agg(F.coalesce(F.sum("a"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0))).first()
    held = max(rows[0], 1), max(rows[1], 1)

    parts = ordered.select("column", "a", "b").mapInArrow(_stretches(held), "column int, a long, b long, low double, high double")
    parts = checkpointed(parts.withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def start(side: str, total: int) -> Column:
        return F.coalesce(F.sum(side).over(before), F.lit(0)) / F.lit(total)

    shifted = parts.withColumn("start", start("a", held[0]) - start("b", held[1]))
    gaps = shifted.groupBy("column").agg(F.max(F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high")))).alias("max_gap"))
    nulls = ordered.where("whole is null and real is null and text is null").select("column", F.col("a").alias("source_nulls"), F.col("b").alias("target_nulls"))
    names = source.sparkSession.createDataFrame(list(enumerate(source.columns)), "column int, column_name string")
    # One row per column on every side of these joins.
    drift = names.join(gaps, "column", "left").join(nulls, "column", "left").withColumn("max_gap", F.coalesce("max_gap", F.lit(0.0)))
    return drift.select("column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("source_nulls", "target_nulls")], "max_gap",
                        F.when(F.col("max_gap") > most, FAIL).otherwise(PASS).alias("drift_check"))
