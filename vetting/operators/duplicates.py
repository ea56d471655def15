"""Duplicate keys.

A key is duplicated when two or more rows share its value; NULL is a value
like any other, so all rows with a NULL key form one group.  The check counts
every row of a repeated group (keys 1,1,1,2,2,3 give 5).  Grouping uses
Spark's partial aggregation, so a key holding a third of all rows is first
counted inside each task and never ships its rows through the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.timestamps import ts_literal
from vetting.functions.verdicts import verdict


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key value held by more than one row, with ``count``, its number of rows."""
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def duplicate_total(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``number_of_duplicates``, the rows of all repeated key groups, 0 if none."""
    return duplicate_keys(df, keys).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("number_of_duplicates"))


def duplicate_check(df: DataFrame, schema_name: str, table_name: str, keys: list[str],
                    run_ts: datetime | str | None = None, key_label: str = "column_name") -> DataFrame:
    """Duplicate count and verdict for a key; ``key_label`` names the key column of the result."""
    return duplicate_total(df, keys).select(
        F.lit(schema_name).alias("schema_name"),
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(keys)).alias(key_label),
        verdict(F.col("number_of_duplicates")).alias("duplicate_check"),
        F.col("number_of_duplicates"),
        ts_literal(run_ts).alias("run_date"),
    )


def latest_versions(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """One row per key value: the row with the greatest ``version_col``, plus ``versions``, its row count.

    Rows tied on the version are compared on the remaining columns, so the
    choice is deterministic; identical re-loaded rows are interchangeable.
    One grouping keeps the best row per key in each task before the shuffle,
    so a key held by many rows sends one row per task.
    """
    rest = [c for c in df.columns if c not in keys and c != version_col]
    best = F.max(F.struct(qcol(version_col), *[qcol(c) for c in rest])).alias("_best")
    grouped = df.groupBy(*[qcol(k) for k in keys]).agg(best, F.count(F.lit(1)).alias("versions"))
    by_name = {**{k: qcol(k) for k in keys}, **{c: F.col(f"_best.`{c}`") for c in [version_col] + rest}}
    return grouped.select(*[by_name[c].alias(c) for c in df.columns], "versions")
