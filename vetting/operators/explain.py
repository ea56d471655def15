"""Reasons for anomalies: which feature, if it were typical, would make a row look most normal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetting.functions.quantiles import exact_quantile
from vetting.operators.forest import IsolationForestModel, feature_vector


def typical_values(df: DataFrame, features: list[str]) -> list[float]:
    """The median of each feature over all rows, NULL and NaN read as 0."""
    values = df.select(feature_vector(features).alias("v")).select(*[F.col("v")[i].alias(f"f{i}") for i in range(len(features))])
    return [exact_quantile(values, f"f{i}", 0.5) for i in range(len(features))]


def explain_anomalies(model: IsolationForestModel, scored: DataFrame, typical: list[float]) -> DataFrame:
    """Adds to each row of ``scored`` (with ``anomaly_score``) the feature that makes it stand out most.

    The row is scored again with one feature at a time set to its ``typical``
    value.  ``main_feature`` is the one whose change raises the score most, the
    first in feature order if several do; ``score_if_typical`` is that score,
    and ``feature_value`` and ``typical_value`` are what the row has there and
    what is typical.  All changed rows are scored in one pass, without a shuffle.
    """
    names, score = F.lit(model.features), model.scorer(scored.sparkSession)

    def with_typical(feature: int) -> Column:
        return F.transform("_own", lambda x, i: F.when(i == feature, F.lit(float(typical[feature]))).otherwise(x))

    rescored = scored.withColumn("_own", feature_vector(model.features, model.vector))
    rescored = rescored.withColumn("_scores", F.array(*[score(with_typical(f)) for f in range(len(typical))]))
    best = F.array_position("_scores", F.array_max("_scores")).cast("int") - 1
    rescored = rescored.withColumn("_best", best)
    return rescored.select(*scored.columns, F.get(names, "_best").alias("main_feature"), F.get("_own", "_best").alias("feature_value"),
                           F.get(F.lit([float(t) for t in typical]), "_best").alias("typical_value"), F.get("_scores", "_best").alias("score_if_typical"))
