"""Reasons for anomalies, checked by scoring every changed row anew."""

import math
import statistics

import pytest

from vetting.operators.explain import explain_anomalies, typical_values
from vetting.operators.forest import IsolationForest, fit_and_score
from vetting.plans import anomaly
from vetting.plans.accounts import ACCOUNT_KEY, NUMERIC


def test_reasons_match_scores_of_changed_accounts(spark, sf001):
    found = {r.account_id: r for r in anomaly.explain_anomalies(spark, sf001).collect()}
    df = spark.read.parquet(f"{sf001}/account_profile.parquet")
    listed = {r.account_id: r.anomaly_score for r in anomaly.anomalous_rows(spark, sf001).collect()}
    assert {k: r.anomaly_score for k, r in found.items()} == pytest.approx(listed)

    rows = {r.account_id: [float(r[c] or 0) for c in NUMERIC] for r in df.collect()}
    medians = [statistics.median(v[i] for v in rows.values()) for i in range(len(NUMERIC))]
    changed = [(k, f, *[medians[i] if i == f else v for i, v in enumerate(rows[k])]) for k in found for f in range(len(NUMERIC))]
    table = spark.createDataFrame(changed, f"{ACCOUNT_KEY} long, f int, " + ", ".join(f"{c} double" for c in NUMERIC))
    model = anomaly.account_forest().fit(df)
    scores = {(r.account_id, r.f): r.anomaly_score for r in model.transform(table).collect()}
    for key, r in found.items():
        best = max(range(len(NUMERIC)), key=lambda f: (scores[key, f], -f))
        assert r.main_feature == NUMERIC[best]
        assert math.isclose(r.score_if_typical, scores[key, best], abs_tol=1e-12)
        assert (r.feature_value, r.typical_value) == (rows[key][best], medians[best])


def test_a_row_extreme_in_one_feature_is_explained_by_it(spark):
    """Made-up rows: one has an extreme ``b``, another an extreme ``c``; NULL counts as 0."""
    rows = [(i, float(i % 10), float(i % 7), float(i % 5) or None) for i in range(1000)] + [(1000, 5.0, 900.0, 2.0), (1001, 5.0, 3.0, -900.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    model, scored = fit_and_score(df, IsolationForest(["a", "b", "c"], ["id"], contamination=0.002))
    typical = typical_values(df, ["a", "b", "c"])
    assert typical == [statistics.median(r[i] or 0 for r in rows) for i in (1, 2, 3)]
    found = {r.id: r for r in explain_anomalies(model, scored.where("id >= 1000"), typical).collect()}
    assert (found[1000].main_feature, found[1000].feature_value) == ("b", 900.0)
    assert (found[1001].main_feature, found[1001].feature_value) == ("c", -900.0)
    assert all(r.score_if_typical > r.anomaly_score for r in found.values())
