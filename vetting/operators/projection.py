"""Row-preserving projections and filters used before a check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol, resolve_names, split_names


def empty_to_null(df: DataFrame) -> DataFrame:
    """In text columns, the empty string becomes NULL; nothing is trimmed, other columns are untouched.

    One ``select``, so the rewrite stays inside the scan's code-generated stage.
    """
    exprs = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if isinstance(f.dataType, T.StringType):
            exprs.append(F.nullif(c, F.lit("")).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def project_columns(df: DataFrame, names: str | list[str]) -> DataFrame:
    """Keep the listed columns in list order; names are trimmed, matched without case, output as stored."""
    return df.select(*[qcol(c) for c in resolve_names(df, split_names(names))])


def numeric_columns(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Keep integer, floating and decimal columns in table order; text, dates and booleans are dropped."""
    skip = {c.lower() for c in (exclude or [])}
    keep = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name.lower() not in skip]
    return df.select(*[qcol(c) for c in keep])


def bounded_extract(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` of that order (a top-n, merged per task)."""
    if n < 0:
        raise ValueError("n must be non-negative")
    if order_by:
        return df.orderBy(*[qcol(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def anomalous_rows(scored: DataFrame) -> DataFrame:
    """Rows labelled -1 by the anomaly detector."""
    return scored.filter(F.col("anomaly") == -1)
