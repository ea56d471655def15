"""Rows that a migration gave a new key: finding the old row without a common key.

Two rows match when their names are nearly the same and most other fields are
equal.  Rows that agree in so many fields also agree in some small set of them,
so each row is listed under a few such sets and meets only rows listed alike.
No match is missed, and no table is compared with another pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol

EDGE_SPACE = r"(?U)^\s+|\s+$"


def shared_sets(fields: list[str], least_equal: int) -> list[tuple[str, ...]]:
    """Sets of ``least_equal - 1`` fields such that any ``least_equal`` fields include one; earlier fields are preferred."""
    missing = set(combinations(fields, least_equal))
    choices = list(combinations(fields, max(1, least_equal - 1)))
    chosen = []
    while missing:
        best = max(choices, key=lambda c: sum(set(c) <= set(m) for m in missing))
        chosen.append(best)
        missing = {m for m in missing if not set(best) <= set(m)}
    return chosen


def _listed(rows: DataFrame, sets: Iterable[tuple[str, ...]], prefix: str) -> DataFrame:
    """``rows`` once for each of ``sets`` in which they have no NULL, with a hash of its number and values."""
    keys = [F.when(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in s]), F.xxhash64(F.lit(i), *s)) for i, s in enumerate(sets)]
    listed = rows.withColumn("_listed", F.explode(F.array_compact(F.array(*keys))))
    return listed.select("_listed", *[F.col(c).alias(f"{prefix}{c}") for c in rows.columns])


def match_new_keys(source: DataFrame, target: DataFrame, key: str, name: str, fields: list[str],
                   least_equal: int = 4, most_edits: int = 2) -> DataFrame:
    """For every ``key`` that only ``target`` has, the ``source`` row it stands for.

    Rows match if their names are at most ``most_edits`` edits apart (case and
    outer white space ignored) and at least ``least_equal`` of ``fields`` are
    equal; NULL equals nothing.  Of several matches the one with the most equal
    fields is taken, then the fewest edits, then the smallest source key.

    Returns ``key``, ``source_<key>``, ``equal_fields``, ``name_edits`` and
    ``match_kind``: 'renumbered' if the target lacks the source key, 'copied' if
    it has it too, 'unknown' without a match.  ``fields`` should list those with
    the most different values first, as rows meet by them.
    """
    plain = F.lower(F.regexp_replace(qcol(name), EDGE_SPACE, ""))

    def narrow(df: DataFrame) -> DataFrame:
        return df.select(qcol(key).alias("key"), plain.alias("name"), *[qcol(f).alias(f"f{i}") for i, f in enumerate(fields)]).distinct()

    old, new = narrow(source), narrow(target)
    added = new.join(old.select("key").distinct(), "key", "left_anti")
    sets = shared_sets([f"f{i}" for i in range(len(fields))], least_equal)
    met = (_listed(added.where("name is not null"), sets, "t_").join(_listed(old.where("name is not null"), sets, "s_"), "_listed"))

    def same(i: int) -> Column:
        return F.coalesce((F.col(f"t_f{i}") == F.col(f"s_f{i}")).cast("int"), F.lit(0))

    matches = (met.withColumn("equal", reduce(add, map(same, range(len(fields))))).where(F.col("equal") >= least_equal)
               .withColumn("edits", F.levenshtein("t_name", "s_name", most_edits)).where("edits >= 0"))
    best = matches.groupBy(F.col("t_key").alias("key")).agg(F.min(F.struct((-F.col("equal")).alias("unequal"), "edits", "s_key")).alias("best"))
    there = target.select(qcol(key).alias("s_key"), F.lit(True).alias("there")).distinct()
    found = added.select("key").distinct().join(best, "key", "left").withColumn("s_key", F.col("best.s_key")).join(there, "s_key", "left")
    kind = F.when(F.col("s_key").isNull(), "unknown").when(F.col("there"), "copied").otherwise("renumbered")
    return found.select(F.col("key").alias(key), F.col("s_key").alias(f"source_{key}"), (-F.col("best.unequal")).alias("equal_fields"),
                        F.col("best.edits").alias("name_edits"), kind.alias("match_kind"))
