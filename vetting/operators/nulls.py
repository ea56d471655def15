"""NULL counting: one aggregate per table, whatever the number of columns.

Every column's count is a ``count_if(c IS NULL)`` inside one ``agg``, so a
table is scanned once; the one-row result is then turned into one row per
column.  Only SQL NULL counts: empty strings, blanks and NaN are values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.timestamps import ts_literal
from vetting.functions.verdicts import verdict


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``ordinal`` (1-based), ``column_name`` and ``number_of_nulls``."""
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "ordinal int, column_name string, number_of_nulls bigint")
    counts = df.agg(*[F.count_if(qcol(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.col(f"_n{i}").cast("long").alias("number_of_nulls"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(rows))


def null_check_table(df: DataFrame, schema_name: str, table_name: str,
                     run_ts: datetime | str | None = None, columns: list[str] | None = None) -> DataFrame:
    """NULL count and verdict per column, in table order."""
    return null_counts(df, columns).select(
        F.lit(schema_name).alias("schema_name"),
        F.lit(table_name).alias("table_name"),
        F.col("column_name"),
        verdict(F.col("number_of_nulls")).alias("null_check"),
        F.col("number_of_nulls"),
        ts_literal(run_ts).alias("run_date"),
    )


def null_check_column(df: DataFrame, schema_name: str, table_name: str, column_name: str,
                      run_ts: datetime | str | None = None) -> DataFrame:
    """NULL count and verdict of one column."""
    return null_check_table(df, schema_name, table_name, run_ts, [column_name])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of every table, zeros included, without verdicts.

    One aggregate per table; the per-table results are stacked.
    """
    parts = [
        null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "number_of_nulls", "ordinal")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_with_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows holding a NULL in at least one of the given columns (all columns by default)."""
    cols = list(columns) if columns is not None else df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | qcol(c).isNull()
    return df.filter(cond)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with no missing value: no NULL anywhere and no NaN in floating columns."""
    return df.na.drop(how="any")


def column_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, NULLs, empty strings (text columns only), approximate distinct values, min and max.

    One aggregate over the table, like :func:`null_counts`.  Distinct counts
    come from HyperLogLog sketches that merge per task, with relative
    standard deviation ``rsd``; minimum and maximum are reported as text and
    are NULL for types without an order (maps).
    """
    from pyspark.sql import types as T

    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = qcol(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        text = isinstance(f.dataType, T.StringType)
        if text:
            aggs.append(F.count_if(c == F.lit("")).alias(f"_e{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
        ordered = not isinstance(f.dataType, T.MapType)
        if ordered:
            aggs.append(F.min(c).cast("string").alias(f"_lo{i}"))
            aggs.append(F.max(c).cast("string").alias(f"_hi{i}"))
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("long").alias("rows"),
            F.col(f"_n{i}").cast("long").alias("nulls"),
            (F.col(f"_e{i}") if text else F.lit(None)).cast("long").alias("empty_strings"),
            F.col(f"_d{i}").cast("long").alias("approx_distinct"),
            (F.col(f"_lo{i}") if ordered else F.lit(None)).cast("string").alias("min_value"),
            (F.col(f"_hi{i}") if ordered else F.lit(None)).cast("string").alias("max_value"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*entries))).select(F.lit(table_name).alias("table_name"), "*")
