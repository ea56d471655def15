"""Intermediate tables, lookups of group values and connected components, all free of hot keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.session import work_dir, write_stored

#: A group is broadcast when it holds more than this share of all rows, so at most 1 / share groups ever are.
HOT_SHARE = 0.001


def id_text(name: str) -> Column:
    """An id column as text, for Python code that works on batches: pandas rounds long ids that stand next to a NULL."""
    return F.col(name).cast("string").alias(name)


def id_number(name: str) -> Column:
    """The id column that ``id_text`` turned into text."""
    return F.col(name).cast("long").alias(name)


#: Wide tables are shuffled in so many parts, one after the other, so that only one part's shuffle files are on disk.
PARTS = 4


def in_parts(df: DataFrame, key: str) -> list[DataFrame]:
    """``df`` split into PARTS by a hash of ``key``; rows with equal keys stay together."""
    return [df.where(F.pmod(F.xxhash64(key), F.lit(PARTS)) == part) for part in range(PARTS)]


#: For each open ``temporary_tables`` block, the folders written inside it.
_written: list[list[str]] = []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def saved(df: DataFrame, name: str, *more: DataFrame) -> DataFrame:
    """``df``, and the rows of ``more`` after it, written once as Parquet under the shared checkpoint folder and read back."""
    path = work_dir(df.sparkSession, name)
    if _written:
        _written[-1].append(path)
    write_stored(path, df, *more)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove all that ``saved`` writes inside the with block at its end; what is needed later must be stored by then."""
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            remove(spark, path)


@contextmanager
def briefly_saved(df: DataFrame, name: str, *more: DataFrame) -> Iterator[DataFrame]:
    """As ``saved``, but the files are removed at the end of the with block, for wide tables of which little is needed later."""
    path = work_dir(df.sparkSession, name)
    try:
        write_stored(path, df, *more)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove(df.sparkSession, path)


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` to one row per ``key`` of ``groups``, where a key may hold a third of all rows.

    ``groups`` has the number of rows of each key in ``size``.  The few keys
    with more than HOT_SHARE of all rows reach their rows by broadcast, so
    those rows never meet in one task; all others go through an ordinary join.
    Both inputs are read twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.where(F.col(size) > total * HOT_SHARE)
    frequent = rows.join(F.broadcast(hot), key)
    rare = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups, key, "left")
    return frequent.unionByName(rare)


def _neighbours(edges: DataFrame, both: bool) -> DataFrame:
    """Each edge as (node, other, least), least being the smallest of the node and its others.

    With ``both`` an edge counts for both of its ends, otherwise for its larger end only.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if both:
        pairs = saved(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))), "edge-ends")
    least = pairs.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    least = saved(least.withColumn("least", F.least("node", "least")), "least-neighbours")
    return attach(pairs, least, "node", "degree")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with long node ids in columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node it is connected to,
    for every node on an edge but the smallest of each component.  Alternates
    the large-star and small-star steps of Kiveris et al. (2014) until no edge
    changes: the number of rounds grows with the logarithm of a component's
    size, and no step gathers a component in one task.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        large = (_neighbours(edges, both=True).where("other > node")
                 .select(F.col("other").alias("a"), F.col("least").alias("b")).distinct())
        large = saved(large, "edges")
        small = _neighbours(large, both=False)
        small = (small.select(F.col("node").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.where("other <> least").select(F.col("other").alias("a"), F.col("least").alias("b"))))
        edges = saved(small.distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
