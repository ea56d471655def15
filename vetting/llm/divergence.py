"""How far the word use of a language's sources lies apart, for auditing what a corpus is made of.

Counting.  A batch of texts stays where it is, in one Arrow buffer.  A pointer
to the start of every term is sorted by the term behind it, eight letters at a
time: pointers that agree so far and have more to compare go on to the next
eight.  Equal terms then lie side by side, and the length of each run gives the
term's occurrences and documents per source.  Only these sums leave the task.

Comparing.  Each source has a smoothed share of every term that its language
keeps.  Shares and their differences are whole numbers of billionths, so the
result is exact and does not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetting.llm.tables import saved

BILLION = 1_000_000_000

#: Texts are counted in slices of about this many bytes, so scratch memory stays small.
SLICE = 1 << 23

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _terms(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each term in ``data``, where a new text begins at each of ``texts``."""
    inside = np.concatenate(([False], _LETTER[data], [False]))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[texts] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut)))


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms at ``starts`` and a flag for each that differs from the one before; equal terms keep their order."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def letters(chosen: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(ends[chosen] - starts[chosen] - depth, 0, 8)
        found = eights[np.minimum(starts[chosen] + depth, len(data))].astype(np.uint64)
        unused = (np.uint64(64) - np.uint64(8) * left.astype(np.uint64)) % np.uint64(64)
        return np.where(left > 0, found >> unused << unused, np.uint64(0))

    key = letters(np.arange(len(starts)), 0)
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))[: len(order)]
    depth = 8
    while len(order):
        run = np.cumsum(new) - 1
        unsettled = np.bincount(run, (ends - starts)[order] > depth) > 0
        at = np.flatnonzero((unsettled & (np.bincount(run) > 1))[run])
        if not len(at):
            break
        key = letters(order[at], depth)
        finer = np.lexsort((key, run[at]))
        order[at], key = order[at][finer], key[finer]
        new[at[1:]] |= key[1:] != key[:-1]
        depth += 8
    return order, new


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about SLICE bytes of text, at least one text each."""
    ends = np.cumsum(batch.column("size").to_numpy())
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, "right")))
        yield batch.slice(at, to - at)
        at = to


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``lang, source, term, uses, texts`` of one slice."""
    names: dict[tuple[str, str], int] = {}
    code = np.array([names.setdefault(n, len(names)) for n in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())])
    by_group = np.argsort(code, kind="stable")
    code = code[by_group]
    text = batch.column("text").take(pa.array(by_group)).cast(pa.large_string())
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = _LOWER[np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]

    starts, ends = _terms(data, bounds)
    order, new = sort_pointers(data, starts, ends)
    owner = np.searchsorted(bounds, starts[order], "right") - 1
    source = code[owner]
    new[1:] |= source[1:] != source[:-1]
    heads = np.flatnonzero(new)
    new_text = new | np.concatenate(([True], owner[1:] != owner[:-1]))[: len(owner)]
    uses = np.diff(np.append(heads, len(order)))
    texts = np.add.reduceat(new_text.astype(np.int64), heads) if len(heads) else uses

    first = order[heads]
    lengths = ends[first] - starts[first]
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    letters = data[np.repeat(starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]
    term = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
    keys = list(names)
    langs, sources = (pa.array([k[i] for k in keys], pa.string()).take(pa.array(source[heads])) for i in (0, 1))
    return pa.RecordBatch.from_arrays([langs, sources, term, pa.array(uses), pa.array(texts)], ["lang", "source", "term", "uses", "texts"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, uses, texts``: partial sums, several rows per term and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                yield _counted(part)

    return docs.select("lang", "source", "text", F.octet_length("text").alias("size")).mapInArrow(
        count, "lang string, source string, term string, uses long, texts long")


def share(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(BILLION * (uses + 1) / total), digit group by digit group so that nothing overflows."""
    left, out = uses + 1, 0
    for _ in range(3):
        whole, left = np.divmod(left * 1000, total)
        out = out * 1000 + whole
    return out + 1


def _pair_sums(languages: dict[str, tuple[list[str], np.ndarray]]):
    """For rows of kept terms: the differences of every two sources of a language, summed over the task's terms."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for name in batch.column("lang").unique().to_pylist():
                sources, totals = languages[name]
                value = sums.setdefault(name, np.zeros((len(sources), len(sources)), np.int64))
                rows = batch.filter(pc.equal(batch.column("lang"), name))
                block = max(1, (1 << 20) // len(sources))
                for at in range(0, len(rows), block):
                    listed = rows.column("sources").slice(at, block)
                    row = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
                    source = pc.index_in(listed.flatten(), pa.array(sources, pa.string())).to_numpy()
                    count = np.zeros((len(listed), len(sources)), np.int64)
                    count[row, source] = rows.column("uses").slice(at, block).flatten().to_numpy()
                    p = share(count, totals)
                    for other in range(len(sources)):
                        q = p[:, other, None]
                        value[:, other] += (np.square(p - q) // q).sum(axis=0)
        for name, value in sums.items():
            sources = languages[name][0]
            for i, source in enumerate(sources):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(sources)), pa.array([source] * len(sources)), pa.array(sources), pa.array(value[i])],
                                                 ["lang", "source", "item", "value"])

    return add_up


def _exact_share(uses: str, total: str):
    return F.expr(f"1 + (cast({uses} + 1 as decimal(20,0)) * {BILLION}) div {total}")


def source_divergence(docs: DataFrame, least_documents: int = 3, terms_per_source: int = 200) -> DataFrame:
    """Compare the word use of the sources of each language in ``docs`` (``text``, ``lang``, ``source``).

    A term is a run of letters (all characters beyond ASCII count as letters)
    with A-Z lower-cased.  A language keeps the terms found in at least
    ``least_documents`` of its documents.  Each source, and the language as a
    whole, has a share p of every kept term: one more than its uses, over the
    uses of all kept terms plus their number, in billionths.  The difference of
    two shares is floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has each other source of the language with the differences
    summed over all kept terms.  Part ``term`` has the terms that the source
    uses more than the language does, up to rank ``terms_per_source``.  Ranks
    start at 1, for the largest value; equal values go by item.

    NULL texts, languages and sources count as ''.  A source without any kept
    term is compared with the others all the same.  Repeated rows count each.
    Extra columns are ignored; an empty table gives an empty result.  The number
    of sources must suit a result with a row for every two of a language.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts"))
    kept = saved(counts.groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.sum("uses").alias("lang_uses"), F.collect_list("source").alias("sources"), F.collect_list("uses").alias("uses"))
        .where(F.col("texts") >= least_documents).drop("texts"), "kept-terms")
    uses = (kept.select("lang", "term", "lang_uses", F.explode(F.arrays_zip("sources", "uses")).alias("of"))
            .select("lang", "term", "lang_uses", F.col("of.sources").alias("source"), F.col("of.uses").alias("uses")))

    size = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = docs.select("lang", "source").distinct().join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
    totals = totals.join(size, "lang", "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
    totals = saved(totals.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))), "source-totals")
    languages: dict[str, tuple[list, list]] = {}
    for row in totals.orderBy("lang", "source").collect():  # one row per source of a language
        names, sums = languages.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        sums.append(row["total"] + row["terms"])

    pairs = kept.select("lang", "sources", "uses").mapInArrow(
        _pair_sums({lang: (names, np.array(sums, np.int64)) for lang, (names, sums) in languages.items()}), "lang string, source string, item string, value long")
    every = totals.select("lang", "source").join(totals.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = every.join(pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    own = (uses.join(totals, ["lang", "source"])
           .withColumn("p", _exact_share("uses", "(total + terms)")).withColumn("q", _exact_share("lang_uses", "(lang_total + terms)")).where("p > q"))
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(own).where(F.col("rank") <= terms_per_source))
