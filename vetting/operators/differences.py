"""Value-level differences between two tables with a common key, as a repair list."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol
from vetting.functions.types import as_plain_text
from vetting.operators.tally import N_A, N_B, align, tally


def _written(name: str, t: T.DataType) -> Column:
    """A value as text: plain decimals, ISO dates, timestamps in UTC with six decimals."""
    value = qcol(name)
    if isinstance(t, T.TimestampType):
        seconds = (F.unix_micros(value).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
        value = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return as_plain_text(value, t)


def field_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys and columns whose sets of distinct values differ, with the values that only one side holds.

    Returns ``key``, ``column_name``, ``source_only`` and ``target_only``, both
    ascending with NULL first.  A key that one side lacks gives one row, for the
    key column itself.  Columns are those of ``source`` and must be in
    ``target``.  Whole rows are compared first, and only the rows of keys that
    differ are split into values.  Values are compared one by one before any
    list is built, so a key with very many rows is spread over tasks.
    """
    pair = align(source, source.columns, target, source.columns)
    rows = tally(pair)
    differing = rows.filter((F.col(N_A) == 0) | (F.col(N_B) == 0)).select(qcol(key).alias("_key")).distinct()
    rows = rows.join(differing, qcol(key).eqNullSafe(F.col("_key")), "left_semi")
    types = {f.name: f.dataType for f in pair.source.schema.fields}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _written(c, types[c]).alias("value")) for c in pair.columns])
    held = (rows.select(qcol(key).alias("key"), F.explode(cells).alias("cell"), (F.col(N_A) > 0).alias("a"), (F.col(N_B) > 0).alias("b"))
            .groupBy("key", F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
            .agg(F.bool_or("a").alias("in_source"), F.bool_or("b").alias("in_target")))

    def only(side: str, other: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(side) & ~F.col(other), F.struct("value"))))["value"]

    differ = held.filter("in_source <> in_target").groupBy("key", "column_name").agg(
        only("in_source", "in_target").alias("source_only"), only("in_target", "in_source").alias("target_only"))
    missing = F.bool_or(F.col("column_name") == key).over(Window.partitionBy("key"))
    return (differ.withColumn("missing", missing).filter(~F.col("missing") | (F.col("column_name") == key))
            .select(F.col("key").alias(key), "column_name", "source_only", "target_only"))
