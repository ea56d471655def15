"""Columns of a table that nearly always determine another, found by grouping rows in memory-sized blocks.

Rows that are equal in a column are brought together once, for each column.
Rows that are equal in a set of columns are then together as well, in the
blocks of any column of the set, so larger sets are judged without moving rows
again.  Only sets of columns that all have very frequent values are counted
over all tasks.  Sets that can no longer be the smallest are skipped.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.session import stored

#: Rows of a block on average.
BLOCK_ROWS = 100_000
#: A column with a block of more than so many times BLOCK_ROWS has values too frequent for one task.
LARGEST_BLOCK = 3
TALLY = "set long, column int, most long, rows long"


def _members(columns: int) -> list[int]:
    return [i for i in range(columns.bit_length()) if columns >> i & 1]


def _packed(names: list[str]):
    """One block as a row: numbers for the values of each column, 0 for NULL, without rows that are alone in the block's column."""

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        column = int(block["column"].iloc[0])
        _, group, sizes = np.unique(block[names[column]].to_numpy(), return_inverse=True, return_counts=True)
        repeated = block[sizes[group] > 1]
        numbers = []
        for name in names:
            hashes = repeated[name].to_numpy()
            numbers.append(np.where(hashes == 0, 0, np.unique(hashes, return_inverse=True)[1] + 1).astype(np.uint32))
        return pd.DataFrame({"column": [column], "rows": [len(repeated)], "cells": [np.stack(numbers).tobytes()]})[: len(repeated)]

    return pack


def _most_frequent(group: np.ndarray, values: np.ndarray) -> int:
    """How many rows have the most frequent value of their group."""
    cells = np.sort(group.astype(np.uint64) << np.uint64(32) | values)
    starts = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
    of_group = cells[starts] >> np.uint64(32)
    return int(np.maximum.reduceat(np.diff(starts, append=len(cells)), np.flatnonzero(np.diff(of_group, prepend=~of_group[:1]))).sum())


def _tallied(blocks: DataFrame, width: int, judged: dict[int, dict[int, list[int]]]) -> DataFrame:
    """TALLY of each block for the sets that ``judged`` lists for its column, with the columns they may determine."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most, rows = Counter(), Counter()
        for batch in batches:
            for column, packed in zip(batch["column"], batch["cells"]):
                cells = np.frombuffer(packed, np.uint32).reshape(width, -1)
                for columns, others in judged.get(column, {}).items():
                    key, filled = np.zeros(cells.shape[1], np.uint64), np.ones(cells.shape[1], bool)
                    for i in _members(columns):
                        key = (key ^ cells[i]) * np.uint64(0x9E3779B97F4A7C15)
                        key ^= key >> np.uint64(32)
                        filled &= cells[i] > 0
                    at = np.flatnonzero(filled)
                    _, group, sizes = np.unique(key[at], return_inverse=True, return_counts=True)
                    repeated = sizes[group] > 1
                    at, group = at[repeated], group[repeated]
                    for other in others if len(at) else ():
                        most[columns, other] += _most_frequent(group, cells[other][at])
                        rows[columns, other] += len(at)
        yield pd.DataFrame([(*k, most[k], n) for k, n in rows.items()], columns=["set", "column", "most", "rows"])

    return blocks.where(F.col("column").isin(list(judged))).select("column", "cells").mapInPandas(tally, TALLY)


def _counted(hashed: DataFrame, judged: dict[int, list[int]]) -> DataFrame:
    """TALLY of the sets in ``judged``, counted over all tasks."""
    sets = F.arrays_zip(F.lit([_members(s) for s in judged]).alias("members"), F.lit(list(judged.values())).alias("others"))
    values = F.array(*hashed.columns)
    rows = hashed.select(values.alias("values"), F.posexplode(sets).alias("place", "chosen"))
    own = F.transform("chosen.members", lambda i: F.get("values", i))
    rows = rows.where(~F.array_contains(own, F.lit(0).cast("long"))).select("place", F.xxhash64(own).alias("group"), "values", F.explode("chosen.others").alias("column"))
    counts = rows.groupBy("place", "column", "group", F.get("values", F.col("column")).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    groups = counts.groupBy("place", "column", "group").agg(F.max("rows").alias("most"), F.sum("rows").alias("rows")).where("rows > 1")
    names = F.array(*[F.lit(s).cast("long") for s in judged])
    return groups.groupBy("place", "column").agg(F.sum("most").alias("most"), F.sum("rows").alias("rows")).select(F.get(names, F.col("place")).alias("set"), "column", "most", "rows")


def column_dependencies(df: DataFrame, least_share: float = 0.95) -> DataFrame:
    """The smallest sets of columns that determine another column of ``df`` on nearly all rows that can tell.

    Rows equal in all columns count once.  A set is judged on its repeated rows:
    those without NULL in it that equal another row in all of it.  If every
    group of them had the value that is most frequent in it, ``share`` is how
    many rows would be right; NULL is a value there.  A set determines a column
    from ``least_share`` on, and is returned if no part of it does.

    Returns ``determinant`` (names in table order, joined by ', '),
    ``dependent``, ``repeated_rows`` and ``share``.  Values are compared by
    64-bit hashes.  The number of sets can double with every column, so wide
    tables should be cut to the columns in question; 62 are the most.
    """
    names = df.columns
    if len(names) > 62:
        raise ValueError("too many columns to search all sets of them")
    hashes = [f"v{i}" for i in range(len(names))]  # 0 stands for NULL
    hashed = stored(df.distinct().select(*[F.when(qcol(c).isNotNull(), F.xxhash64(qcol(c))).otherwise(0).alias(v) for c, v in zip(names, hashes)]), "distinct-rows")
    blocks = -(-hashed.count() // BLOCK_ROWS) or 1
    placed = hashed.select("*", F.posexplode(F.array(*hashes)).alias("column", "value")).where("value <> 0")
    placed = placed.select(*hashes, "column", F.pmod("value", F.lit(blocks)).alias("block"))
    sizes = placed.groupBy("column", "block").count().groupBy("column").agg(F.max("count").alias("largest")).collect()  # a row per column
    small = [r["column"] for r in sizes if r["largest"] <= LARGEST_BLOCK * BLOCK_ROWS]
    packed = placed.where(F.col("column").isin(small)).groupBy("column", "block").applyInPandas(_packed(hashes), "column int, rows long, cells binary")
    packed = stored(packed, "column-blocks")
    repeated = dict.fromkeys(small, 0) | {r["column"]: r["rows"] for r in packed.groupBy("column").agg(F.sum("rows").alias("rows")).collect()}
    found: list[tuple[int, int, int, float]] = []

    def open_for(columns: int) -> list[int]:
        """Columns that no part of this set determines yet."""
        done = {a for s, a, *_ in found if s & columns == s}
        return [a for a in range(len(names)) if not columns >> a & 1 and a not in done]

    sets = [0]
    while sets:
        # Each larger set comes from the one without its last column.
        added = {s: [c for c in range(s.bit_length(), len(names)) if open_for(s | 1 << c)] for s in sets}
        added = {s: columns for s, columns in added.items() if columns}
        if not added:
            break
        in_blocks: dict[int, dict[int, list[int]]] = defaultdict(dict)
        over_all: dict[int, list[int]] = {}
        for larger in (s | 1 << c for s, columns in added.items() for c in columns):
            least = min((i for i in _members(larger) if i in repeated), key=repeated.get, default=None)
            (over_all if least is None else in_blocks[least])[larger] = open_for(larger)
        tallies = _tallied(packed, len(names), dict(in_blocks))
        if over_all:
            tallies = tallies.unionByName(_counted(hashed, over_all))
        shares = tallies.groupBy("set", "column").agg(F.sum("most").alias("most"), F.sum("rows").alias("rows")).collect()  # a row per set and column
        sets = sorted({r["set"] for r in shares})
        found += [(r["set"], r["column"], r["rows"], r["most"] / r["rows"]) for r in shares if r["most"] / r["rows"] >= least_share]

    rows = [(", ".join(n for i, n in enumerate(names) if s >> i & 1), names[a], n, share) for s, a, n, share in found]
    return df.sparkSession.createDataFrame(rows, "determinant string, dependent string, repeated_rows long, share double")
