"""Referential integrity: child keys that have no parent row.

Child rows are first grouped by key (partial aggregation turns a key held by
a third of all rows into one record per task), and only the distinct keys
meet the parent keys in a left-anti join.  Spark's adaptive execution
broadcasts the parent side when its measured size is small and otherwise
keeps the shuffle join, so no side is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.types import align_pair
from vetting.functions.verdicts import verdict


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child key values absent from the parent, with ``rows``, their child row count."""
    c_type = dict((f.name, f.dataType) for f in child.schema.fields)[child_key]
    p_type = dict((f.name, f.dataType) for f in parent.schema.fields)[parent_key]
    ck, pk = align_pair(qcol(child_key), c_type, qcol(parent_key), p_type)
    keys = child.select(ck.alias("_k")).filter(F.col("_k").isNotNull()).groupBy("_k").agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(pk.alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return keys.join(parents, "_k", "left_anti").withColumnRenamed("_k", child_key)


def integrity_check(child: DataFrame, child_label: str, child_key: str,
                    parent: DataFrame, parent_label: str, parent_key: str) -> DataFrame:
    """One row: the relation, orphan key values, the child rows holding them, and a verdict."""
    orphans = orphan_keys(child, child_key, parent, parent_key)
    return orphans.agg(
        F.count(F.lit(1)).cast("long").alias("orphan_keys"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
    ).select(
        F.lit(child_label).alias("child"), F.lit(child_key).alias("child_key"),
        F.lit(parent_label).alias("parent"), F.lit(parent_key).alias("parent_key"),
        "orphan_keys", "orphan_rows", verdict(F.col("orphan_keys")).alias("integrity_check"),
    )
