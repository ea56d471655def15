"""Quality rules for documents: fixed limits first, then robust multivariate outliers.

Each document becomes a vector of transformed text statistics.  For every
language and source, the location and spread of those vectors are estimated by
the minimum covariance determinant: the three quarters of the documents that
lie closest together decide, so junk cannot shift what counts as normal.  A
document far from its group by Mahalanobis distance is rejected.  Small sources are judged
by their whole language, small languages by all documents.  The estimates are
refined by concentration steps that aggregate over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.tables import id_number, id_text, saved
from vetting.llm.words import SPACE, window_hashes, word_hashes

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Entries of the statistics vector with the least spread that a group is assumed to have in each.
FEATURES = {"word_length": 0.12, "symbol_share": 0.06, "repeat_share": 0.15, "dup_line_share": 0.15, "distinct_share": 0.15}

#: Median of the chi-square distribution with one degree of freedom per feature.
MEDIAN_DISTANCE = 4.351


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs more than once, first occurrences included."""
    if len(words) <= window:
        return 0
    runs = window_hashes(words, window)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    starts = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    depth = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(depth) > 0).sum())


def _statistics(text: str) -> tuple:
    data = text.encode("utf-8", "replace")
    raw = np.frombuffer(data, np.uint8)
    words = word_hashes(data)
    chars = int((~SPACE[raw] & ((raw & 0xC0) != 0x80)).sum())
    symbols = int(SYMBOL[raw].sum())
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    duplicates, repeats, n = len(lines) - len(set(lines)), repeated_words(words), len(words)
    if not n:
        return 0, 0, symbols, 0, 0, None
    # Distinct words are compared within runs of one length, so that long texts do not look repetitive.
    run = words[: n - n % 50].reshape(-1, 50) if n >= 50 else words.reshape(1, -1)
    distinct = 1 + (np.diff(np.sort(run, axis=1), axis=1) != 0).sum(axis=1).mean()
    vector = [np.log(chars / n), np.sqrt(symbols / chars), np.sqrt(repeats / n), np.sqrt(duplicates / len(lines)),
              np.log(distinct / run.shape[1])]
    return n, chars, symbols, duplicates, repeats, vector


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``lang``, ``source``, the counts of COUNTS and the ``vector`` of FEATURES for every row."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([_statistics(t or "") for t in batch["text"]], columns=[*COUNTS, "vector"], index=batch.index)
            yield pd.concat([batch.drop(columns="text"), found], axis=1)

    kept = [F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")]
    schema = ", ".join(f"{c} long" for c in COUNTS)
    measured = docs.select(id_text("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"), *kept).mapInPandas(
        measure, f"doc_id string, text_hash long, lang string, source string, {schema}, vector array<double>")
    return measured.select(id_number("doc_id"), *measured.columns[1:])


def _pairs():
    return [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]


def _with_precision(groups: DataFrame) -> DataFrame:
    """Add to each group's ``mean`` and ``covariance`` (upper triangle) the inverse of its covariance matrix."""
    p, floor = len(FEATURES), np.array(list(FEATURES.values())) ** 2

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for triangle in batch["covariance"]:
                full = np.zeros((p, p))
                for (i, j), value in zip(_pairs(), triangle):
                    full[i, j] = full[j, i] = value
                out.append(np.linalg.inv(full + np.diag(floor)).ravel().tolist())
            yield batch[["group", "mean"]].assign(precision=out)

    return groups.select("group", "mean", "covariance").mapInPandas(invert, "group string, mean array<double>, precision array<double>")


def _distances(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` of modelled groups with their squared Mahalanobis ``distance``; Spark picks the join by the model's size."""
    p = len(FEATURES)
    off = [F.col("vector")[i] - F.col("mean")[i] for i in range(p)]
    terms = [off[i] * off[j] * F.col("precision")[i * p + j] * (1 if i == j else 2) for i, j in _pairs()]
    return rows.join(model, "group").withColumn("distance", sum(terms[1:], terms[0]))


def _start(rows: DataFrame) -> DataFrame:
    """First model of each group: medians and quartile ranges, no correlation."""
    quartiles = [F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(len(FEATURES))]
    found = rows.groupBy("group").agg(*quartiles)
    spread = [((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0) for i, j in _pairs()]
    return _with_precision(found.select("group", F.array(*[F.col(f"q{i}")[1] for i in range(len(FEATURES))]).alias("mean"),
                                        F.array(*spread).alias("covariance")))


def _concentrate(rows: DataFrame, model: DataFrame, share: float) -> DataFrame:
    """One concentration step: a new model from the ``share`` of each group that is closest to the old one."""
    placed = _distances(rows, model).select("group", "vector", "distance")
    limits = saved(placed.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("limit")), "outlier-limits")
    means = [F.avg(F.col("vector")[i]) for i in range(len(FEATURES))]
    covariances = [F.covar_pop(F.col("vector")[i], F.col("vector")[j]) for i, j in _pairs()]
    inner = placed.join(limits, "group").where("distance <= limit")
    return _with_precision(inner.groupBy("group").agg(F.array(*means).alias("mean"), F.array(*covariances).alias("covariance")))


def _judges(sound: DataFrame, least_rows: int) -> DataFrame:
    """For every language ``l`` and source ``s``: the ``group`` that judges its documents, and all groups it ``counts_for``.

    A source with fewer than ``least_rows`` documents is judged by its whole
    language, and one of a language with fewer than that by all documents.
    """
    lang, source = F.coalesce("lang", F.lit("?")), F.coalesce("source", F.lit("?"))
    sources = saved(sound.groupBy(lang.alias("l"), source.alias("s")).agg(F.count("*").alias("rows")), "outlier-sources")
    languages = saved(sources.groupBy("l").agg(F.sum("rows").alias("lang_rows"), F.min("rows").alias("smallest")), "outlier-languages")
    rare = not languages.where(F.col("lang_rows") < least_rows).isEmpty()
    own, whole, everything = F.to_json(F.array("l", "s")), F.to_json(F.array("l")), F.lit("[]")
    large, common = F.col("rows") >= least_rows, F.col("lang_rows") >= least_rows
    counts_for = [F.when(large, own), F.when(common & (F.col("smallest") < least_rows), whole), F.when(F.lit(rare), everything)]
    return saved(sources.join(languages, "l").select(
        "l", "s", F.when(large, own).when(common, whole).otherwise(everything).alias("group"),
        F.array_compact(F.array(*counts_for)).alias("counts_for")), "outlier-groups")


def judge_documents(docs: DataFrame, cutoff: float = 60.0, share: float = 0.75, steps: int = 4, least_rows: int = 200) -> DataFrame:
    """``doc_id``, ``text_hash``, text counts, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    A document fails the base rules with fewer than 20 words or with over 30 %
    of its words in repeated runs of eight.  Of the others, those whose squared
    distance from their language and source exceeds ``cutoff`` are rejected;
    distances are scaled so that a group's median is that of a normal sample.
    A source with fewer than ``least_rows`` documents of a language is too small
    for estimates of its own: those of the whole language judge it, or those of
    all documents where the language is that small as well.  So every document
    that passes the base rules has a distance.

    A NULL or empty text has no words and fails.  NULL languages and sources
    form groups of their own.  Repeated rows are judged alike; extra columns are
    ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = saved(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    lang, source = F.coalesce("lang", F.lit("?")), F.coalesce("source", F.lit("?"))
    groups = _judges(measured.where("not base_failed"), least_rows)
    sound = measured.where("not base_failed").join(groups, (lang == F.col("l")) & (source == F.col("s"))).drop("l", "s")
    sound = saved(sound, "grouped-statistics")
    members = sound.select(F.explode("counts_for").alias("group"), "vector")
    model = saved(_start(members), "outlier-model")
    for _ in range(steps):
        model = saved(_concentrate(members, model, share), "outlier-model")
    scale = _distances(members, model).groupBy("group").agg((F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE).alias("scale"))
    model = saved(model.join(scale, "group").withColumn("scale", F.greatest("scale", F.lit(0.5))), "outlier-model")
    judged = _distances(sound, model).withColumn("distance", F.col("distance") / F.col("scale"))
    columns = ["doc_id", "text_hash", *COUNTS, "base_failed"]
    return (judged.select(*columns, "distance", (F.col("distance") <= cutoff).alias("kept"))
            .unionByName(measured.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))))
