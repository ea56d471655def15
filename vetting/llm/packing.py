"""Best-fit packing of documents into training sequences of fixed length.

Bins are ordered by the space they have left and carry a bitmap of the sources
and duplicate clusters inside.  A document goes to the fullest bin it fits in
that has neither its source nor its cluster yet: the search starts at its own
length and moves on to roomier bins until one is compatible.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.tables import id_number, id_text, saved


class Bins:
    """Open bins by remaining space and bitmap; bins alike in both are interchangeable."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_space: dict[int, dict[int, list[int]]] = defaultdict(dict)
        self.spaces = 0  # bit s is set where a bin has s left
        self.used: list[int] = []

    def place(self, length: int, marks: int) -> tuple[int, int]:
        """Put an item into the tightest compatible bin, or a new one; returns the bin and the offset inside."""
        above = self.spaces >> length
        space = length
        while above:
            step = (above & -above).bit_length() - 1
            space, above = space + step, above >> step
            for held, bins in self.by_space[space].items():
                if not held & marks:
                    number = bins.pop()
                    if not bins:
                        del self.by_space[space][held]
                        if not self.by_space[space]:
                            self.spaces &= ~(1 << space)
                    return self._put(number, space, length, held | marks)
            above, space = above >> 1, space + 1
        self.used.append(0)
        return self._put(len(self.used) - 1, self.capacity, length, marks)

    def _put(self, number: int, space: int, length: int, marks: int) -> tuple[int, int]:
        self.used[number] += length
        left = space - length
        if left:
            self.by_space[left].setdefault(marks, []).append(number)
            self.spaces |= 1 << left
        return number, self.capacity - space


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item, longest first; items must fit into a bin."""
    source_bits: dict = {}
    repeated = {c for c, n in Counter(clusters).items() if n > 1}
    cluster_bits: dict = {}
    # One bitmap: sources have the even bits, clusters the odd ones. A cluster with one item cannot conflict.
    marks = [(1 << 2 * source_bits.setdefault(s, len(source_bits)))
             | (1 << 2 * cluster_bits.setdefault(c, len(cluster_bits)) + 1 if c in repeated else 0)
             for s, c in zip(sources, clusters)]
    bins, out = Bins(capacity), [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        out[i] = bins.place(lengths[i], marks[i])
    return out


def _filled(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """The pieces of ``items`` with their place in bins of their own."""
    sizes = items["size"].astype("int64")
    rest = sizes % capacity
    packed = items[rest > 0]
    places = pack(rest[rest > 0].tolist(), packed["source"].tolist(), packed["cluster"].tolist(), capacity)
    ends = pd.DataFrame({"bin": [b for b, _ in places], "offset": [o for _, o in places], "doc_id": packed["doc_id"],
                         "start": (sizes - rest)[rest > 0], "length": rest[rest > 0]})
    first = max((b for b, _ in places), default=-1) + 1
    whole = (sizes // capacity).to_numpy()
    begins = np.repeat(np.cumsum(whole) - whole, whole)
    full = pd.DataFrame({"bin": first + np.arange(whole.sum()), "offset": 0, "doc_id": items["doc_id"].repeat(whole),
                         "start": (np.arange(whole.sum()) - begins) * capacity, "length": capacity})
    empty = pd.DataFrame({"bin": None, "offset": None, "doc_id": items["doc_id"][sizes == 0], "start": 0, "length": 0})
    return pd.concat([part.astype({"bin": "Int64", "offset": "Int64"}) for part in (ends, full, empty)])


def pack_documents(docs: DataFrame, capacity: int = 8192, rows_per_run: int = 20_000, task_bytes: int = 1 << 30) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``capacity`` bytes.

    A text longer than a sequence fills whole sequences first; only its rest is
    packed with others.  No sequence holds two packed pieces of one source or of
    equal texts (A-Z lower-cased).  Rows are dealt evenly over tasks, about one
    for each ``task_bytes`` of text but as many as a shuffle has while there are
    rows enough; a task packs runs of about ``rows_per_run`` rows one by one.

    Returns one row per piece: ``sequence`` (task, run and bin), ``offset`` in the
    sequence, ``doc_id``, ``start`` in the text's UTF-8 bytes and ``length``.  A
    NULL or empty text has one piece of length 0 without a sequence.  NULL
    sources count as one source; repeated rows are packed like copies.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(id_text("doc_id"), F.octet_length(text).cast("long").alias("size"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                             F.xxhash64(F.lower(text)).alias("cluster")), "packing-items")
    count, held = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shuffled = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(math.ceil(count / rows_per_run), max(shuffled, math.ceil(held / task_bytes))))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, waiting = 0, []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= rows_per_run:
                yield _filled(pd.concat(waiting, ignore_index=True), capacity).assign(run=run)
                run, waiting = run + 1, []
        if sum(map(len, waiting)):
            yield _filled(pd.concat(waiting, ignore_index=True), capacity).assign(run=run)

    pieces = rows.repartition(tasks).mapInPandas(fill, "run long, bin long, offset long, doc_id string, start long, length long")
    pieces = pieces.withColumn("task", F.spark_partition_id())
    sequence = F.when(F.col("bin").isNotNull(), F.format_string("%d-%d-%d", "task", "run", "bin"))
    return pieces.select(sequence.alias("sequence"), "offset", id_number("doc_id"), "start", "length")
