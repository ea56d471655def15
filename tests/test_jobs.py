"""Packaged jobs without reference SQL, checked by their laws, by brute force, or by round trips."""

import math
import re

import pandas as pd
import pytest

from vetting.operators.forest import average_path_length
from vetting.plans import accounts, anomaly, catalog, checks, dashboards, reconciliation, rules, streams
from vetting.sources import files


def test_forest_fit_describes_each_tree(spark, sf001):
    rows = anomaly.forest_fit(spark, sf001).collect()
    assert sorted(r.tree_id for r in rows) == list(range(100))
    for r in rows:
        assert r.sample_size == 256 and r.node_count % 2 == 1 and r.node_count <= 511 and r.max_depth <= 8
        assert -1.0 < r.offset < 0.0
    assert len({r.offset for r in rows}) == 1


def test_forest_score_identity_and_bounds(spark, sf001):
    rows = anomaly.forest_score(spark, sf001).collect()
    cm = float(average_path_length([256])[0])
    for r in rows:
        raw = -(2 ** (-r.mean_path_length / cm))
        assert math.isclose(r.anomaly_score, raw - r.offset, rel_tol=1e-9, abs_tol=1e-12)
        assert 0 < r.mean_path_length <= 8 + cm


def test_exact_and_approximate_cuts(spark, sf001):
    exact = {r.account_id: r.anomaly for r in anomaly.forest_predict(spark, sf001).collect()}
    approx = {r.account_id: r.anomaly for r in anomaly.anomaly_threshold_approx(spark, sf001).collect()}
    n = len(exact)
    flagged = sum(1 for v in exact.values() if v == -1)
    assert abs(flagged - (0.01 * (n - 1) + 1)) <= 1
    assert abs(sum(1 for v in approx.values() if v == -1) - flagged) <= 0.001 * n + 1


def test_detected_rows_keep_every_column_and_listing_is_a_filter(spark, sf001):
    scored = anomaly.detect_anomalies(spark, sf001)
    base = spark.read.parquet(f"{sf001}/account_profile.parquet")
    assert scored.columns == base.columns + ["anomaly_score", "anomaly"]
    assert scored.drop("anomaly_score", "anomaly").exceptAll(base).count() == 0
    flagged = scored.filter("anomaly = -1").count()
    assert 0.005 * base.count() <= flagged <= 0.02 * base.count()
    listing = anomaly.anomalous_rows(spark, sf001)
    assert listing.count() == flagged
    assert listing.exceptAll(scored.select(*listing.columns)).count() == 0


def test_wide_model_summary(spark, sf001):
    rows = anomaly.train_account_anomaly_model(spark, sf001).collect()
    _, names = accounts.ft.assemble_features(accounts.accounts(spark, sf001), accounts.ACCOUNT_FEATURES, accounts.AS_OF)
    assert {r.feature_count for r in rows} == {len(names)} and len(rows) == 100


def test_saved_model_scores_like_the_original(spark, sf001):
    loaded = {r.account_id: (r.anomaly_score, r.anomaly) for r in anomaly.forest_save_load(spark, sf001).collect()}
    original = {r.account_id: (r.anomaly_score, r.anomaly) for r in anomaly.forest_predict(spark, sf001).collect()}
    assert loaded == original


def test_extract_is_written_and_reads_back(spark, sf001):
    extract = anomaly.extract_for_anomaly(spark, sf001)
    base = spark.read.parquet(f"{sf001}/account_profile.parquet")
    assert extract.count() == min(10_000, base.count()) and extract.exceptAll(base).count() == 0


def _plain(v):
    v = None if v is None else str(v).strip()
    return float(v) if v is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) else None


def test_assembled_features_match_a_pandas_reference(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/account_profile.parquet").toPandas()
    got = {r.account_id: r.features for r in accounts.assemble_features(spark, sf001).collect()}
    as_of = pd.Timestamp("2026-07-01T12:00:00")
    flags = sorted({f"{c}_{v}" for c in accounts.CATEGORICAL for v in pdf[c].dropna().unique()})
    for _, row in pdf.iterrows():
        vec = []
        for c in accounts.NUMERIC:
            v = row[c]
            vec.append(0.0 if v is None or pd.isna(v) else float(v))
        for c in accounts.NUMERIC_TEXT:
            v = _plain(row[c])
            vec.append(0.0 if v is None or math.isnan(v) else v)
        for c in accounts.DATES:
            t = None if row[c] is None else str(row[c]).strip()
            d = pd.to_datetime(t, format="%Y-%m-%d", errors="coerce") if t and re.fullmatch(r"\d{4}-\d{2}-\d{2}", t) else pd.NaT
            vec.append(0.0 if pd.isna(d) else float(math.floor((as_of - d).total_seconds() / 86400)))
        for f in flags:
            vec.append(1.0 if any(f == f"{c}_{row[c]}" for c in accounts.CATEGORICAL if row[c] is not None) else 0.0)
        assert got[row.account_id] == pytest.approx(vec), row.account_id


def test_one_hot_map_has_every_flag(spark, sf001):
    rows = accounts.one_hot(spark, sf001).collect()
    keys = {frozenset(r.flags) for r in rows}
    assert len(keys) == 1
    assert sum(1 for k in next(iter(keys)) if k.startswith("reseller_flag_")) == 3


def test_positional_rules_cover_every_reconcile_rule(spark, sf001):
    rows = rules.reconcile_rules_positional(spark, sf001).collect()
    assert sorted(r.rule_id for r in rows) == [15, 16, 17, 18, 19]
    assert all(r.a_minus_b_result == ("FAIL" if r.a_minus_b else "PASS") for r in rows)


def test_export_stream_equals_batch_export(spark, sf001):
    stream = streams.crosstab_export_stream(spark, sf001)
    batch = dashboards.export_crosstabs(spark, sf001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_list_tables_lists_the_hr_namespace(spark, sf001):
    names = {r.table_name for r in catalog.list_tables(spark, sf001).collect()}
    assert {"employee", "department", "salgrade", "bonus"} <= names


JOBS = [reconciliation.reconcile_tables, reconciliation.reconcile_by_position, checks.compare_files,
        checks.null_profile_schema, checks.referential_integrity, rules.null_rules, rules.duplicate_rules,
        rules.reconcile_rules, rules.reconcile_rules_positional, rules.validation_suite, accounts.assemble_features,
        accounts.one_hot, accounts.verify_constraints, dashboards.page_load_report, dashboards.export_crosstabs,
        dashboards.page_load_percentiles, anomaly.detect_anomalies, streams.streaming_constraint_check]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_survive_tables_with_nulls_repeats_and_broken_rules(spark, data_root, job):
    job(spark, f"{data_root}/odd").collect()


def test_csv_reader_rejects_nothing_silently(spark, scratch):
    spark.createDataFrame([("a",)], "x string").write.csv(scratch, header=True)
    assert files.scan_csv(spark, scratch).collect() == [("a",)]
