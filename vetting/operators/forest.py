"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

Fitting never copies the data once per tree:

1. every row gets a seeded hash of its key; the ``trees * m`` rows with the
   smallest hashes form a sample pool (``m = min(sample_size, rows)``).  A
   hash threshold filter keeps a few times that many rows before the exact
   smallest are taken, so the pool costs one pass and a bounded sort;
2. each tree draws ``m`` pool rows without replacement: the ``m`` smallest of
   a second seeded hash, ranked by a window over only the draws under a
   hash threshold (about ``3m`` per tree, checked, with all draws as the
   fallback);
3. ``groupBy(tree_id).applyInPandas`` grows each tree from its ``m`` rows
   with a generator seeded by (seed, tree_id); the node table (at most
   ``trees * (2m - 1)`` rows) is the model.

Scoring broadcasts the node table and walks all trees for a batch of rows
at once in a vectorised pandas UDF.  The score offset is the exact
interpolated ``contamination`` quantile of the training scores, found by
:func:`vetting.functions.quantiles.exact_quantile`.

Because the draws come from hashes, the same seed and input give the same
forest whatever the partitioning.  Scores are not those of other
implementations, whose random draws differ.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol
from vetting.functions.quantiles import approx_quantile, exact_quantile
from vetting.session import checkpointed

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = ("tree_id int, node_id int, feature int, threshold double, left_child int, right_child int, "
               "size int, depth int")


def average_path_length(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def feature_vector(features: list[str], vector: str | None = None) -> Column:
    """The features as one ``array<double>``, NULL and NaN read as 0; ``vector`` names a column that holds it already."""
    if vector:
        return qcol(vector)
    values = [qcol(c).cast("double") for c in features]
    return F.array(*[F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v) for v in values])


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node_id, feature, threshold, left, right, size, depth) rows.

    A node splits a feature chosen at random among those not constant in the
    node, at a uniform point between its minimum and maximum, until it holds
    one row, its rows are all equal, or it reaches ``max_depth``.
    """
    nodes: list[list] = []
    stack = [(np.arange(X.shape[0]), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(idx.size), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if idx.size <= 1 or depth >= max_depth:
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        f = int(candidates[rng.integers(candidates.size)])
        t = float(rng.uniform(lo[f], hi[f]))
        if t <= lo[f]:
            t = float(np.nextafter(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[node_id][1] = f
        nodes[node_id][2] = t
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """A fitted forest: the node table, the feature order and the stored score offset."""

    nodes: pd.DataFrame
    features: list[str]
    sample_size: int
    n_trees: int
    contamination: float
    seed: int
    offset: float | None = None
    vector: str | None = None
    _packed: dict = field(default=None, repr=False)

    # -- scoring -------------------------------------------------------------
    def _pack(self) -> dict:
        if self._packed is None:
            nd = self.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
            starts = np.concatenate([[0], np.cumsum(nd.groupby("tree_id").size().to_numpy())[:-1]])
            start_of = dict(zip(sorted(nd["tree_id"].unique()), starts))
            shift = nd["tree_id"].map(start_of).to_numpy()
            left = nd["left_child"].to_numpy()
            right = nd["right_child"].to_numpy()
            self._packed = {
                "roots": np.asarray(starts, dtype=np.int64),
                "feature": nd["feature"].to_numpy(np.int64),
                "threshold": nd["threshold"].to_numpy(np.float64),
                "left": np.where(left >= 0, left + shift, -1).astype(np.int64),
                "right": np.where(right >= 0, right + shift, -1).astype(np.int64),
                "leaf_path": (nd["depth"].to_numpy(float) + average_path_length(nd["size"].to_numpy())),
                "max_depth": int(nd["depth"].max()),
            }
        return self._packed

    def _path_udf(self, spark: SparkSession):
        packed = spark.sparkContext.broadcast(self._pack())

        @F.pandas_udf(T.DoubleType())
        def mean_path(vectors: pd.Series) -> pd.Series:
            p = packed.value
            n = len(vectors)
            if not n:
                return pd.Series([], dtype=float)
            X = np.stack(vectors)
            node = np.broadcast_to(p["roots"], (n, p["roots"].size)).copy()
            rows = np.arange(n)[:, None]
            for _ in range(p["max_depth"]):
                f = p["feature"][node]
                inner = f >= 0
                if not inner.any():
                    break
                x = X[rows, np.where(inner, f, 0)]
                nxt = np.where(x < p["threshold"][node], p["left"][node], p["right"][node])
                node = np.where(inner, nxt, node)
            return pd.Series(p["leaf_path"][node].mean(axis=1))

        return mean_path

    def path_lengths(self, df: DataFrame) -> DataFrame:
        """Adds ``mean_path_length`` over the trees."""
        udf = self._path_udf(df.sparkSession)
        return df.withColumn("mean_path_length", udf(feature_vector(self.features, self.vector)))

    def raw_scores(self, df: DataFrame) -> DataFrame:
        """Adds ``mean_path_length`` and ``raw_score`` = -(2 ** (-mean path length / c(m)))."""
        cm = float(average_path_length([self.sample_size])[0]) or 1.0
        out = self.path_lengths(df)
        return out.withColumn("raw_score", -F.pow(F.lit(2.0), -F.col("mean_path_length") / F.lit(cm)))

    def scorer(self, spark: SparkSession) -> Callable[[Column], Column]:
        """A function from a column of feature vectors to their anomaly scores."""
        cm = float(average_path_length([self.sample_size])[0]) or 1.0
        mean_path = self._path_udf(spark)
        return lambda vector: -F.pow(F.lit(2.0), -mean_path(vector) / F.lit(cm)) - F.lit(float(self.offset))

    def label(self, raw: DataFrame, offset: float | None = None) -> DataFrame:
        """From ``raw_score``: ``anomaly_score`` = raw - offset and ``anomaly`` (-1 when below 0, else 1)."""
        off = self.offset if offset is None else offset
        if off is None:
            raise ValueError("the model has no offset; fit it or set one")
        score = F.col("raw_score") - F.lit(float(off))
        return raw.withColumn("anomaly_score", score).withColumn(
            "anomaly", F.when(F.col("anomaly_score") < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Every input column plus ``anomaly_score`` and ``anomaly``."""
        out = self.label(self.raw_scores(df))
        return out.drop("mean_path_length", "raw_score")

    # -- description ---------------------------------------------------------
    def tree_summary(self, spark: SparkSession) -> DataFrame:
        """One row per tree: tree_id, sample_size, node_count, max_depth and the stored offset."""
        g = self.nodes.groupby("tree_id").agg(node_count=("node_id", "size"), max_depth=("depth", "max")).reset_index()
        rows = [(int(r.tree_id), int(self.sample_size), int(r.node_count), int(r.max_depth),
                 None if self.offset is None else float(self.offset)) for r in g.itertuples()]
        return spark.createDataFrame(rows, "tree_id int, sample_size int, node_count int, max_depth int, offset double")

    # -- persistence -----------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Nodes as Parquet and parameters as JSON under ``path`` (which must not exist yet)."""
        base = path.rstrip("/")
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{base}/nodes")
        meta = {"features": self.features, "vector": self.vector,
                "sample_size": self.sample_size, "n_trees": self.n_trees,
                "contamination": self.contamination, "seed": self.seed, "offset": self.offset}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{base}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForestModel:
        base = path.rstrip("/")
        meta = json.loads(spark.read.text(f"{base}/metadata").first()[0])
        nodes = spark.read.parquet(f"{base}/nodes").toPandas()
        return cls(nodes=nodes, features=meta["features"], sample_size=meta["sample_size"],
                   n_trees=meta["n_trees"], contamination=meta["contamination"], seed=meta["seed"],
                   offset=meta["offset"], vector=meta["vector"])


@dataclass
class IsolationForest:
    """Estimator: ``fit(df)`` returns an :class:`IsolationForestModel` with its offset set.

    ``key`` tells rows apart, so that equal rows are drawn independently.  The
    features are columns of their own or, if ``vector`` is given, the elements
    of that ``array<double>`` column, named by ``features``.
    """

    features: list[str]
    key: list[str]
    n_trees: int = 100
    sample_size: int = 256
    contamination: float = 0.01
    seed: int = 42
    exact_offset: bool = True
    vector: str | None = None

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("an isolation forest needs key columns to draw its samples")

    def _pool(self, df: DataFrame, rows: int, m: int) -> DataFrame:
        """The ``min(rows, trees * m)`` rows with the smallest seeded key hashes, with their features."""
        base = df.select(feature_vector(self.features, self.vector).alias("_v"), *[qcol(k).alias(f"_k{j}") for j, k in enumerate(self.key)])
        key_cols = [F.col(f"_k{j}") for j in range(len(self.key))]
        hashed = base.withColumn("_h", F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), *key_cols), 11))
        pool_size = min(rows, self.n_trees * m)
        if pool_size >= rows:
            return checkpointed(hashed)
        # Keep about four times the pool by a hash threshold in one pass over the data, freeze that
        # bounded set, and take the exact smallest hashes from it.
        fraction = min(1.0, 4.0 * pool_size / rows + 1e-9)
        while True:
            kept = checkpointed(hashed.filter(F.col("_h") < F.lit(int(fraction * float(1 << 53)))))
            if fraction >= 1.0 or kept.count() >= pool_size:
                break
            fraction = min(1.0, fraction * 4.0)
        return checkpointed(kept.orderBy(F.col("_h"), *key_cols).limit(pool_size))

    def grow(self, df: DataFrame, rows: int | None = None) -> IsolationForestModel:
        """Grow the trees; the returned model has no offset yet."""
        spark = df.sparkSession
        rows = df.count() if rows is None else rows
        if rows == 0:
            raise ValueError("cannot fit an isolation forest on no rows")
        m = min(self.sample_size, rows)
        max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
        pool = self._pool(df, rows, m)
        # The pool is bounded (trees * m rows), so giving every pool row one draw per tree stays bounded.
        draws = pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(self.n_trees - 1))).alias("tree_id"))
        draws = draws.withColumn(
            "_g", F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), F.col("tree_id"), F.col("_h")), 11))
        candidates = self._candidates(draws, min(rows, self.n_trees * m), m)
        ranked = candidates.withColumn("_r", F.row_number().over(Window.partitionBy("tree_id").orderBy("_g", "_h")))
        sample = ranked.filter(F.col("_r") <= m).select("tree_id", "_g", "_v")
        seed = self.seed

        def grow_one(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("_g", kind="mergesort")
            tree_id = int(pdf["tree_id"].iloc[0])
            X = np.stack(pdf["_v"])
            rng = np.random.default_rng([seed, tree_id])
            out = pd.DataFrame(grow_tree(X, rng, max_depth),
                               columns=["node_id", "feature", "threshold", "left_child", "right_child", "size", "depth"])
            out.insert(0, "tree_id", tree_id)
            return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32", "left_child": "int32",
                               "right_child": "int32", "size": "int32", "depth": "int32"})

        nodes = sample.groupBy("tree_id").applyInPandas(grow_one, NODE_SCHEMA).toPandas()
        return IsolationForestModel(nodes=nodes, features=list(self.features), sample_size=m, n_trees=self.n_trees,
                                    contamination=self.contamination, seed=self.seed, vector=self.vector)

    def _candidates(self, draws: DataFrame, pool_size: int, m: int) -> DataFrame:
        """Draws that can be among a tree's ``m`` smallest: those under a hash threshold.

        About ``3m + 64`` draws per tree pass; a per-tree count (one row per
        tree) confirms every tree kept at least ``m``, else all draws are
        ranked, so the samples are exact either way.
        """
        fraction = (3.0 * m + 64.0) / pool_size
        if fraction >= 1.0:
            return draws
        kept = draws.filter(F.col("_g") < F.lit(int(fraction * float(1 << 53))))
        counts = [r["count"] for r in kept.groupBy("tree_id").count().collect()]
        if len(counts) < self.n_trees or min(counts) < m:
            return draws
        return kept

    def offset_of(self, raw: DataFrame, rows: int) -> float:
        """The ``contamination`` quantile of training raw scores, exact or approximate."""
        if self.exact_offset:
            return exact_quantile(raw, "raw_score", self.contamination, total=rows)
        return approx_quantile(raw, "raw_score", self.contamination)

    def fit(self, df: DataFrame) -> IsolationForestModel:
        rows = df.count()
        model = self.grow(df, rows)
        model.offset = self.offset_of(checkpointed(model.raw_scores(df).select("raw_score")), rows)
        return model


def fit_and_score(df: DataFrame, forest: IsolationForest) -> tuple[IsolationForestModel, DataFrame]:
    """Fit on ``df`` and score the same rows.

    Every row is scored once and checkpointed with its raw score, which serves
    both the offset and the returned rows.  Returns the model and every input
    column plus ``mean_path_length``, ``raw_score``, ``anomaly_score`` and
    ``anomaly``.
    """
    rows = df.count()
    model = forest.grow(df, rows)
    scored = checkpointed(model.raw_scores(df))
    model.offset = forest.offset_of(scored, rows)
    return model, model.label(scored)
