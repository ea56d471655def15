"""Comparing two datasets that should hold the same rows, such as two exports of one table.

The four file-comparison verdicts (record count, NULLs, duplicate keys,
source minus target) come from one tally of both sides, grouped again by
key, in a single action.  Columns pair by name, with an optional rename map
for columns the two sides name differently; text columns have the empty
string turned into NULL first.  The key only affects the duplicate verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.types import align_pair
from vetting.functions.verdicts import PASS, FAIL, verdict
from vetting.operators.projection import empty_to_null
from vetting.operators.tally import align_by_name, key_and_row_summary


def _pass_if(cond) -> F.Column:
    return F.when(cond, F.lit(PASS)).otherwise(F.lit(FAIL))


def _per_side(a: DataFrame, b: DataFrame, value_a, value_b, name_a: str, name_b: str) -> DataFrame:
    """One row holding one aggregate per side, from a single union (no join of two results)."""
    ta = a.select(F.lit(0).alias("_side"), value_a.alias("_v"))
    tb = b.select(F.lit(1).alias("_side"), value_b.alias("_v"))
    u = ta.unionByName(tb)
    return u.agg(
        F.coalesce(F.sum(F.when(F.col("_side") == 0, F.col("_v"))), F.lit(0)).cast("long").alias(name_a),
        F.coalesce(F.sum(F.when(F.col("_side") == 1, F.col("_v"))), F.lit(0)).cast("long").alias(name_b),
    )


def _any_null(df: DataFrame) -> F.Column:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | qcol(c).isNull()
    return cond


def pair_null_check(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows with a NULL in any column on each side, and 'PASS' when both are 0."""
    out = _per_side(source, target, F.when(_any_null(source), 1).otherwise(0),
                    F.when(_any_null(target), 1).otherwise(0), "source_null_rows", "target_null_rows")
    return out.withColumn(
        "null_check", _pass_if((F.col("source_null_rows") == 0) & (F.col("target_null_rows") == 0)))


def pair_duplicate_check(source: DataFrame, target: DataFrame, source_key: list[str],
                         target_key: list[str] | None = None) -> DataFrame:
    """Rows in repeated key groups within each side (NULL keys form one group), and a verdict.

    Both sides are stacked and grouped once on (side, key); a key shared across
    the two sides is not a duplicate.
    """
    target_key = target_key or source_key
    s_types = {f.name: f.dataType for f in source.schema.fields}
    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_cols, t_cols = [], []
    for i, (ks, kt) in enumerate(zip(source_key, target_key)):
        x, y = align_pair(qcol(ks), s_types[ks], qcol(kt), t_types[kt])
        s_cols.append(x.alias(f"_k{i}"))
        t_cols.append(y.alias(f"_k{i}"))
    u = source.select(F.lit(0).alias("_side"), *s_cols).unionByName(target.select(F.lit(1).alias("_side"), *t_cols))
    groups = u.groupBy("_side", *[f"_k{i}" for i in range(len(s_cols))]).agg(F.count(F.lit(1)).alias("_n"))
    rep = F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)
    out = groups.agg(
        F.coalesce(F.sum(F.when(F.col("_side") == 0, rep)), F.lit(0)).cast("long").alias("source_duplicates"),
        F.coalesce(F.sum(F.when(F.col("_side") == 1, rep)), F.lit(0)).cast("long").alias("target_duplicates"),
    )
    return out.withColumn(
        "duplicate_check", _pass_if((F.col("source_duplicates") == 0) & (F.col("target_duplicates") == 0)))


def compare_files(source: DataFrame, target: DataFrame, key: list[str],
                  rename: dict[str, str] | None = None) -> DataFrame:
    """The four file-comparison verdicts as one row.

    ``record_count_check``: same number of distinct rows.  ``null_check``: no
    NULL in any column of either side after the empty-string rule.
    ``duplicate_check``: no key value on more than one row within a side.
    ``source_minus_target``: every distinct source row occurs in the target.
    """
    pair = align_by_name(empty_to_null(source), empty_to_null(target), rename)
    s = key_and_row_summary(pair, key)
    return s.select(
        _pass_if(F.col("distinct_a") == F.col("distinct_b")).alias("record_count_check"),
        _pass_if((F.col("null_rows_a") == 0) & (F.col("null_rows_b") == 0)).alias("null_check"),
        _pass_if((F.col("dup_rows_a") == 0) & (F.col("dup_rows_b") == 0)).alias("duplicate_check"),
        verdict(F.col("a_minus_b")).alias("source_minus_target"),
    )
