"""Anomaly jobs over the account table: isolation-forest fitting, scoring, labelling and persistence.

Every job fits on all account rows with 100 trees, samples of
``min(256, rows)`` rows, contamination 0.01 and seed 42, hashing
``account_id`` to draw samples, so each job sees the same forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.operators import features as ft
from vetting.operators import projection as proj
from vetting.operators.explain import explain_anomalies as explain, typical_values
from vetting.operators.forest import IsolationForest, fit_and_score
from vetting.operators.forest_ml import IsolationForestDetector, IsolationForestDetectorModel
from vetting.plans.accounts import ACCOUNT_FEATURES, ACCOUNT_KEY, AS_OF, NUMERIC, accounts
from vetting.session import checkpointed, work_dir
from vetting.sinks.files import write_csv

SEED = 42
CONTAMINATION = 0.01
EXTRACT_ROWS = 10_000


def account_forest(exact_offset: bool = True, features: list[str] | None = None,
                   vector: str | None = None) -> IsolationForest:
    return IsolationForest(features or NUMERIC, [ACCOUNT_KEY], n_trees=100, sample_size=256,
                           contamination=CONTAMINATION, seed=SEED, exact_offset=exact_offset, vector=vector)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the numeric account features and describe each tree."""
    model = account_forest().fit(accounts(spark, data_dir))
    return model.tree_summary(spark)


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean path length, stored offset and anomaly score of every account."""
    model, scored = fit_and_score(accounts(spark, data_dir), account_forest())
    return scored.select(ACCOUNT_KEY, "mean_path_length", F.lit(model.offset).alias("offset"), "anomaly_score")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score and -1/1 label of every account, cut at the exact contamination quantile."""
    _, scored = fit_and_score(accounts(spark, data_dir), account_forest())
    return scored.select(ACCOUNT_KEY, "anomaly_score", "anomaly")


def anomaly_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As forest_predict, with the offset from one pass of mergeable quantile sketches (rank error <= 1e-4)."""
    _, scored = fit_and_score(accounts(spark, data_dir), account_forest(exact_offset=False))
    return scored.select(ACCOUNT_KEY, "anomaly_score", "anomaly")


def _detect(spark: SparkSession, data_dir: str) -> DataFrame:
    df = accounts(spark, data_dir)
    _, scored = fit_and_score(df, account_forest())
    return scored.select(*df.columns, "anomaly_score", "anomaly")


def detect_anomalies(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every account with its anomaly score and label; the scored rows are also written as CSV to ``output``."""
    scored = _detect(spark, data_dir)
    write_csv(scored, output or work_dir(spark, "scored_accounts"))
    return scored


def anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts labelled -1, for the anomaly listing."""
    return proj.anomalous_rows(_detect(spark, data_dir)).select(
        ACCOUNT_KEY, "account_name", "annual_revenue_usd", "anomaly_score", "anomaly")


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account labelled -1, the feature that makes it stand out most, next to that feature's median."""
    df = accounts(spark, data_dir)
    model, scored = fit_and_score(df, account_forest())
    flagged = proj.anomalous_rows(scored).select(ACCOUNT_KEY, *NUMERIC, "anomaly_score")
    return explain(model, flagged, typical_values(df, NUMERIC)).drop(*NUMERIC).select(
        ACCOUNT_KEY, "anomaly_score", "main_feature", "feature_value", "typical_value", "score_if_typical")


def train_account_anomaly_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Assemble the wide feature matrix, fit the forest, save it to ``output``, and describe each tree."""
    df = accounts(spark, data_dir)
    vectors, names = ft.assemble_features(df, ACCOUNT_FEATURES, AS_OF, keep=[ACCOUNT_KEY])
    model = account_forest(features=names, vector="features").fit(vectors)
    model.save(spark, output or work_dir(spark, "account_forest"))
    return model.tree_summary(spark).select(
        "tree_id", "sample_size", "node_count", "max_depth", F.lit(len(names)).alias("feature_count"))


def forest_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save to a new folder with ML persistence, load back and score every account with the loaded model."""
    df = accounts(spark, data_dir)
    detector = IsolationForestDetector(inputCols=NUMERIC, keyCols=[ACCOUNT_KEY], numTrees=100, sampleSize=256,
                                       contamination=CONTAMINATION, seed=SEED)
    folder = work_dir(spark, "account_forest")
    detector.fit(df).write().save(folder)
    loaded = IsolationForestDetectorModel.load(folder)
    return loaded.transform(df).select(ACCOUNT_KEY, "anomaly_score", "anomaly")


def extract_for_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 10,000 account rows, checkpointed so the written CSV and the result are the same rows."""
    extract = checkpointed(proj.bounded_extract(accounts(spark, data_dir), EXTRACT_ROWS))
    write_csv(extract, work_dir(spark, "account_extract"))
    return extract
