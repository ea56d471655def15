"""Toxicity of texts, scored by a factorization machine over hashed terms.

The terms of a text are its words, their beginnings (inflected forms of an
insult share one), a mark for beginnings that several of its words have, and its
length.  Besides a weight, every term has a short vector; the product of two
vectors is the weight of both terms together.  So the machine learns that an
insult weighs more next to the mention of a group, or that a doubtful word says
little in a long text, which a sum of weights cannot express.

Only terms that toxic and clean examples use differently take part.  They are
chosen by counts over a sample of examples, and the machine is fitted to the
same sample, whose size is a parameter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.tables import saved

BUCKETS = 1 << 20
STEM = 6

#: Letters stay, A-Z in lower case; every other ASCII character separates words.
_WORDS = bytes(c + 32 if 65 <= c < 91 else c if 97 <= c < 123 or c >= 128 else 32 for c in range(256))


def hashed_terms(text: str | None) -> np.ndarray:
    """The sorted distinct buckets of a text's terms; an empty text has only that of its length."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    forms = set(words)
    stems = Counter(word[:STEM] for word in forms)
    terms = [b"#%d" % len(words).bit_length(), *forms]
    for stem, n in stems.items():
        terms.append(b"^" + stem)
        if n > 1:
            terms.append(b"^^" + stem)
    return np.unique(np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms)) % BUCKETS).astype(np.int32)


class FactorizationMachine(NamedTuple):
    """``bias``, and for each of the ``terms`` a ``weight`` and a row of ``factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """How likely a text with these hashed terms is toxic, from 0 to 1."""
        at = np.searchsorted(self.terms, found)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == found] if len(self.terms) else at[:0]
        own = self.factors[at]
        total = self.bias + self.weights[at].sum() + 0.5 * (np.square(own.sum(axis=0)) - np.square(own).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_machine(terms: np.ndarray, present: np.ndarray, toxic: np.ndarray, factors: int = 8, passes: int = 20,
                penalty: float = 3e-4, rate: float = 0.02, seed: int = 1) -> FactorizationMachine:
    """Fit by steps of Adam to ``present``, one row per example and one 0/1 column per term, and 0/1 labels ``toxic``.

    The rarer toxic examples weigh more, by the square root of how rare they are.
    """
    n, m = present.shape
    draw = np.random.default_rng(seed)
    odds = (toxic.sum() + 1) / (n - toxic.sum() + 1)
    weight = np.where(toxic == 1, max(1.0, odds**-0.5), 1.0)
    # Column 0 is the weight, the others are the factors; the last row's weight is the bias.
    state = np.zeros((m + 1, factors + 1), np.float32)
    state[:m, 1:] = draw.normal(0, 0.05, (m, factors))
    state[m, 0] = np.log(odds * weight.max(initial=1.0))
    mean, square, step = np.zeros_like(state), np.zeros_like(state), 0
    for _ in range(passes if m else 0):
        order = draw.permutation(n)
        for at in range(0, n, 256):
            rows = order[at : at + 256]
            x = present[rows].astype(np.float32)
            v = state[:m, 1:]
            sums = x @ v
            total = state[m, 0] + x @ state[:m, 0] + 0.5 * (np.square(sums).sum(axis=1) - x @ np.square(v).sum(axis=1))
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic[rows]) * weight[rows] / len(rows)
            error = error.astype(np.float32)
            slope = np.zeros_like(state)
            seen = error @ x
            slope[:m, 0] = seen
            slope[:m, 1:] = x.T @ (error[:, None] * sums) - seen[:, None] * v
            slope[:m] += penalty * state[:m]
            slope[m, 0] = error.sum()
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (np.square(slope) - square)
            state -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(terms, float(state[m, 0]), state[:m, 0].copy(), state[:m, 1:].copy())


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from learning: one in five by the CRC-32 of its id's digits, and those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0)) == 0


def _with_terms(docs: DataFrame) -> DataFrame:
    """``terms`` of each ``text`` next to ``toxic``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([hashed_terms(text) for text in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), terms], ["toxic", "terms"])

    return docs.select("toxic", "text").mapInArrow(find, "toxic int, terms array<int>")


def learn(docs: DataFrame, labels: DataFrame, examples: int = 10_000, terms: int = 1000, least_deviation: float = 4.0) -> FactorizationMachine:
    """Fit a machine to at most ``examples`` rows of ``docs`` (``doc_id``, ``text``) whose ``toxic`` in ``labels`` is 0 or 1.

    Examples are drawn by a hash of their id; rows that are held out are never
    drawn.  At most ``terms`` terms take part: those whose share among toxic
    examples lies furthest from that among clean ones, by at least
    ``least_deviation`` standard deviations.  Without examples of both kinds
    every text gets the same score.
    """
    drawn = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & ~held_out())
    drawn = saved(drawn.orderBy(F.xxhash64("doc_id"), "toxic").limit(examples), "toxicity-examples")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    sample = saved(_with_terms(texts).limit(examples), "toxicity-terms")

    toxic, clean = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ones, zeros = sample.agg(toxic, clean).first()
    share = (F.col("ones") + F.col("zeros")) / F.lit(ones + zeros)
    gap = F.abs(F.col("ones") / F.lit(max(ones, 1)) - F.col("zeros") / F.lit(max(zeros, 1)))
    deviation = gap / F.sqrt(share * (1 - share) * F.lit(1 / max(ones, 1) + 1 / max(zeros, 1)))
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(toxic.alias("ones"), clean.alias("zeros"))
    telling = (counts.where((F.col("ones") + F.col("zeros") >= 3) & (share < 1)).select("term", deviation.alias("deviation"))
               .where(F.col("deviation") >= least_deviation).orderBy(F.desc("deviation"), "term").limit(terms))
    chosen = np.array(sorted(row["term"] for row in telling.collect()), np.int32) if ones and zeros else np.empty(0, np.int32)

    rows = sample.select("toxic", F.array_intersect("terms", F.lit(chosen.tolist()).cast("array<int>")).alias("terms")).collect()
    rows.sort(key=lambda row: (row["terms"], row["toxic"]))  # one order however the rows were split
    present = np.zeros((len(rows), len(chosen)), np.uint8)
    for i, row in enumerate(rows):
        present[i, np.searchsorted(chosen, row["terms"])] = 1
    return fit_machine(chosen, present, np.array([row["toxic"] for row in rows], np.int64))


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 10_000) -> DataFrame:
    """Score every ``text`` of ``docs`` with a machine that learns from ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id``; ``held_out``, whether the row was kept from learning;
    ``score``, from 0 to 1 for toxic; and ``predicted``, 1 from a score of 0.5.
    At most ``examples`` rows are learned from; every row is scored, by its text
    alone.  A NULL text counts as empty.  Repeated rows are scored alike; extra
    columns are ignored.
    """
    machine = learn(docs, labels, examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([machine.score(hashed_terms(text)) for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
