"""Removal of lines that many documents share, such as menus, notices and boilerplate.

Every long enough line becomes a 128-bit hash with its document and position.
The hashes are range-partitioned and sorted by (hash, document, position), and
each task streams through its range: of a line found in enough documents, the
occurrences in the first document in sort order stay and the others go.  What
comes back is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from vetting.session import checkpointed

SPACE = b" \t\n\x0b\x0c\r"
#: Stands for a missing doc_id, below every real one.
NO_ID = -(2**63)


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, A-Z lower-cased."""
    return line.strip(SPACE).lower()


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(text).alias("text_hash"), text.alias("whole"))


def line_hashes(docs: DataFrame, least_length: int) -> DataFrame:
    """``h1, h2, doc, text_hash, position, lines`` for every line with a key of at least ``least_length`` characters."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text_hash, text in zip(batch["doc"], batch["text_hash"], batch["whole"]):
                lines = text.encode("utf-8", "replace").split(b"\n")
                for position, line in enumerate(lines):
                    key = line_key(line)
                    if _long_enough(key, least_length):
                        digest = xxhash.xxh3_128_intdigest(key)
                        out.append(((digest >> 64) - 2**63, (digest & (2**64 - 1)) - 2**63, doc, text_hash, position, len(lines)))
            yield pd.DataFrame(out, columns=["h1", "h2", "doc", "text_hash", "position", "lines"])

    return _identified(docs).select("doc", "text_hash", "whole").mapInPandas(
        explode, "h1 long, h2 long, doc long, text_hash long, position int, lines int")


def _divided(ordered: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """For lines whose occurrences lie in several tasks: their first document and number of documents.

    At most one line per task boundary, so the result is no longer than the number of tasks.
    """
    key = F.struct("h1", "h2")
    ends = sorted(ordered.groupBy("part").agg(F.min(key).alias("low"), F.max(key).alias("high")).collect())
    keys = sorted({tuple(a.high) for a, b in zip(ends, ends[1:]) if a.high == b.low})
    if not keys:
        return {}
    chosen = ordered.sparkSession.createDataFrame(keys, "h1 long, h2 long")
    counts = ordered.join(F.broadcast(chosen), ["h1", "h2"]).groupBy("h1", "h2").agg(F.max("doc"), F.countDistinct("doc"))
    return {(r[0], r[1]): (r[2], r[3]) for r in counts.collect()}


def _repeats(divided: dict[tuple[int, int], tuple[int, int]], least_documents: int):
    """A stream over sorted line hashes that returns the occurrences to drop."""

    def drop(rows: pd.DataFrame, known: dict) -> pd.DataFrame:
        h1, h2, doc = (rows[c].to_numpy() for c in ("h1", "h2", "doc"))
        new_line = np.concatenate(([True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])))
        new_doc = new_line | np.concatenate(([True], doc[1:] != doc[:-1]))
        starts = np.flatnonzero(new_line)
        first, documents = doc[starts].copy(), np.add.reduceat(new_doc.astype(np.int64), starts)
        if known:
            for i in {0, len(starts) - 1}:
                if (found := known.get((h1[starts[i]], h2[starts[i]]))) is not None:
                    first[i], documents[i] = found
        line = np.cumsum(new_line) - 1
        return rows[(documents[line] >= least_documents) & (doc != first[line])]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc", "text_hash", "position", "lines"]
        known, held = dict(divided), None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            last = (int(rows["h1"].iloc[-1]), int(rows["h2"].iloc[-1]))
            tail = int(((rows["h1"] != last[0]) | (rows["h2"] != last[1])).to_numpy()[::-1].argmax())
            tail = tail or len(rows)  # rows of the last line, which may go on in the next batch
            open_rows = rows.iloc[len(rows) - tail :]
            if last not in known and open_rows["doc"].nunique() >= least_documents:
                known[last] = (int(open_rows["doc"].iloc[0]), least_documents)
            if last in known:  # decided: nothing of it has to wait
                held = None
            else:
                held, rows = open_rows, rows.iloc[: len(rows) - tail]
            if len(rows):
                yield drop(rows, known)[columns]
        if held is not None:
            yield drop(held, known)[columns]

    return stream


def _bitmap(n_lines: int, dropped: list[int]) -> bytes:
    keep = np.ones(n_lines, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


@F.pandas_udf(BinaryType())
def _bitmaps(lines: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([_bitmap(n, g) for n, g in zip(lines, gone)], dtype=object)


def keep_bitmaps(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``doc, text_hash, keep`` for documents that lose lines; ``keep`` has one bit per line, packed and compressed."""
    order = ["h1", "h2", F.desc("doc"), "text_hash", "position"]
    ordered = (line_hashes(docs, least_length).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    ordered = checkpointed(ordered)
    dropped = ordered.drop("part").mapInPandas(
        _repeats(_divided(ordered), least_documents), "doc long, text_hash long, position int, lines int")
    gathered = dropped.groupBy("doc", "text_hash").agg(F.max("lines").alias("lines"), F.collect_set("position").alias("gone"))
    return gathered.select("doc", "text_hash", _bitmaps("lines", "gone").alias("keep"))


def _kept_lines(text: str, keep: bytes | None) -> tuple[int, int, str]:
    lines = text.split("\n")
    if keep is None:
        return len(lines), 0, text
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines)).astype(bool)
    kept = [line for line, stays in zip(lines, bits) if stays]
    return len(lines), len(lines) - len(kept), "\n".join(kept)


@F.pandas_udf(StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("kept_text", StringType()))
def _cut(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_kept_lines(t, k) for t, k in zip(text, keep)], columns=["n_lines", "n_dropped", "kept_text"])


def drop_shared_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines that many documents share.

    Lines are compared without white space at their ends and with A-Z
    lower-cased.  A line of at least ``least_length`` characters found in at
    least ``least_documents`` documents stays only in the document with the
    largest doc_id that holds it; there every occurrence stays.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept_text``
    for every row.  A NULL or empty text is one empty line.  Rows that share a
    doc_id count as one document; rows without one count together as the
    document with the smallest id.  Extra columns are ignored, and a document
    that loses every line keeps an empty text.
    """
    bitmaps = keep_bitmaps(docs, least_length, least_documents)
    rows = _identified(docs).join(bitmaps, ["doc", "text_hash"], "left")
    return rows.select("doc_id", _cut("whole", "keep").alias("cut")).select("doc_id", "cut.*")
