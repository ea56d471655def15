"""Shards of nearly equal size for training jobs, cut from one sorted order of the documents.

Splitters come from a sample of keys in which a document's chance follows its
size.  They cut the key range into many small ranges; a range that still holds
too much, such as a text with very many copies, is subdivided.  Exact totals per
range then give every document its place in the whole order and its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetting.llm.tables import saved

#: Sampled keys per range; more make the first ranges more even.
SAMPLES_PER_RANGE = 20


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """At most ranges - 1 key values that cut the rows into ranges of similar size."""
    drawn = rows.where(F.rand(7) * F.lit(float(total)) < F.col("size") * F.lit(float(SAMPLES_PER_RANGE * ranges)))
    found = drawn.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    return sorted(set(found or []))


def _range_of(key, splitters: list[int]):
    """Number of splitters that are not above ``key``, found in two short scans."""
    if not splitters:
        return F.lit(0)
    step = max(1, int(len(splitters) ** 0.5))
    blocks = [splitters[i : i + step] for i in range(0, len(splitters), step)]

    def not_above(values):
        return F.size(F.filter(values, lambda v: v <= key))

    block = F.greatest(not_above(F.lit([b[0] for b in blocks])) - 1, F.lit(0))
    inner = F.get(F.array(*[F.lit(b) for b in blocks]), block)
    return (block * step + not_above(inner)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 24, ranges_per_shard: int = 64) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) in a shard so that shard sizes differ by no more than a document.

    A row's size is the UTF-8 length of its text (NULL: none) plus 8 for its id.
    Rows are ordered by a hash of the text, so copies mostly share a shard.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    row's place in the shard without gaps from 0.  Repeated rows each get a slot.
    With fewer documents than shards some shards stay empty.  Extra columns are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                             F.xxhash64(text).alias("key")), "shard-keys")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * ranges_per_shard
    ranged = rows.withColumn("range", _range_of(F.col("key"), _splitters(rows, total, ranges)))

    # At most as many rows as ranges, and at most three times as many after subdividing.
    share = F.lit(total / ranges)
    parts = ranged.groupBy("range").agg(F.sum("size").alias("held")).select(
        "range", F.when(F.col("held") > 2 * share, F.ceil(F.col("held") / share)).otherwise(1).alias("parts"))
    cells = saved(ranged.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), "parts")).drop("parts"), "shard-cells")
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("rows")).select(
        "range", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))

    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")
    placed = (cells.join(F.broadcast(starts), ["range", "part"])
              .withColumn("start", start).withColumn("place", F.col("rows_before") + F.count("*").over(inside) - 1)
              .select("doc_id", "size", "text_crc32", "place", F.floor(F.col("start") * shards / F.lit(total)).cast("int").alias("shard")))
    placed = saved(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
