"""NULL and duplicate checks, projections and file comparison on small tables built here."""

import pytest

from vetting.operators import compare as cmp
from vetting.operators import duplicates as dup
from vetting.operators import nulls
from vetting.operators import projection as proj


def test_only_sql_null_counts_and_empty_strings_become_null_only_when_asked(spark):
    df = spark.createDataFrame([("",), (" ",), (" - ",), (None,)], "c string")
    assert nulls.null_check_column(df, "s", "t", "c").first().number_of_nulls == 1
    assert nulls.null_check_column(proj.empty_to_null(df), "s", "t", "c").first().number_of_nulls == 2


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "k int")
    r = nulls.null_check_column(df, "s", "t", "k").first()
    assert (r.null_check, r.number_of_nulls) == ("PASS", 0)
    d = dup.duplicate_check(df, "s", "t", ["k"]).first()
    assert (d.duplicate_check, d.number_of_duplicates) == ("PASS", 0)


def test_duplicates_count_every_row_of_a_repeated_group(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 1, 2, 2, 3]], "k int")
    r = dup.duplicate_check(df, "s", "t", ["k"]).first()
    assert (r.duplicate_check, r.number_of_duplicates) == ("FAIL", 5)


def test_null_keys_form_one_group(spark):
    two = spark.createDataFrame([(None,), (None,), (1,)], "k int")
    assert dup.duplicate_check(two, "s", "t", ["k"]).first().number_of_duplicates == 2
    one = spark.createDataFrame([(None,), (1,)], "k int")
    assert dup.duplicate_check(one, "s", "t", ["k"]).first().duplicate_check == "PASS"


def test_composite_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "x int, y string")
    assert dup.duplicate_check(df, "s", "t", ["x", "y"]).first().number_of_duplicates == 2


def test_null_profile_scans_each_table_once(spark, sf0001):
    emp = spark.read.parquet(f"{sf0001}/employee.parquet")
    plan = nulls.null_check_table(emp, "hr", "employee")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_rows_with_nulls_and_complete_rows_partition_the_input(spark, sf001):
    emp = spark.read.parquet(f"{sf001}/employee.parquet")
    both = nulls.rows_with_nulls(emp).unionByName(nulls.drop_incomplete_rows(emp))
    assert both.exceptAll(emp).count() == 0 and emp.exceptAll(both).count() == 0


def test_empty_to_null_is_idempotent_and_leaves_other_types(spark):
    df = spark.createDataFrame([("", 1, " x "), ("a", None, "")], "s string, n int, t string")
    once = proj.empty_to_null(df)
    assert once.collect() == proj.empty_to_null(once).collect()
    assert once.collect()[0] == (None, 1, " x ")


def test_project_columns_trims_ignores_case_and_keeps_stored_names(spark):
    df = spark.createDataFrame([(1, "a", 2)], "Empno int, ename string, sal int")
    out = proj.project_columns(df, " SAL, empno ,ename")
    assert out.columns == ["sal", "Empno", "ename"]
    with pytest.raises(ValueError):
        proj.project_columns(df, "sal, nope")


def test_numeric_columns_drop_text_dates_and_booleans(spark):
    df = spark.createDataFrame([(1, "2", True, 1.5)], "a bigint, b string, c boolean, d double")
    assert proj.numeric_columns(df).columns == ["a", "d"]


def test_bounded_extract_is_a_sub_multiset(spark, sf001):
    emp = spark.read.parquet(f"{sf001}/employee.parquet")
    out = proj.bounded_extract(emp, 100)
    assert out.count() == 100 and out.exceptAll(emp).count() == 0
    ordered = proj.bounded_extract(emp, 5, order_by=["empno"]).collect()
    assert [r.empno for r in ordered] == [r.empno for r in emp.orderBy("empno").limit(5).collect()]


def side(spark, keys):
    return spark.createDataFrame([(str(k), "x") for k in keys], "id string, payload string")


def test_file_comparison_extra_target_row_fails_only_the_record_count(spark):
    r = cmp.compare_files(side(spark, [1, 2]), side(spark, [1, 2, 3]), ["id"]).first()
    assert r.asDict() == {"record_count_check": "FAIL", "null_check": "PASS", "duplicate_check": "PASS",
                          "source_minus_target": "PASS"}


def test_file_comparison_repeated_key_fails_only_duplicates(spark):
    r = cmp.compare_files(side(spark, [1, 1, 2]), side(spark, [1, 2]), ["id"]).first()
    assert r.asDict() == {"record_count_check": "PASS", "null_check": "PASS", "duplicate_check": "FAIL",
                          "source_minus_target": "PASS"}


def test_file_comparison_renames_and_treats_empty_as_null(spark):
    a = spark.createDataFrame([("1", "")], "emp_no string, phone string")
    b = spark.createDataFrame([(1, None)], "employee_id bigint, phone string")
    r = cmp.compare_files(a, b, ["emp_no"], {"emp_no": "employee_id"}).first()
    assert r.source_minus_target == "PASS" and r.null_check == "FAIL"


def test_pair_checks(spark):
    a = spark.createDataFrame([(1, None), (1, "a")], "k int, v string")
    b = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    n = cmp.pair_null_check(a, b).first()
    assert (n.source_null_rows, n.target_null_rows, n.null_check) == (1, 0, "FAIL")
    d = cmp.pair_duplicate_check(a, b, ["k"]).first()
    assert (d.source_duplicates, d.target_duplicates, d.duplicate_check) == (2, 0, "FAIL")


def test_band_lookup(spark):
    from vetting.operators.bands import assign_bands

    values = spark.createDataFrame([(1, 5), (2, 10), (3, 11), (4, None), (5, 100), (6, -3), (7, 0)], "id int, v int")
    bands = spark.createDataFrame([("a", 0, 10), ("b", 11, 20), ("c", 15, 40), ("z", 0, 0)], "label string, lo int, hi int")
    got = {r.id: r.band for r in assign_bands(values, "v", bands, "lo", "hi", "label").collect()}
    assert got == {1: "a", 2: "a", 3: "b", 4: None, 5: None, 6: None, 7: "z"}
    empty = spark.createDataFrame([], "label string, lo int, hi int")
    assert {r.band for r in assign_bands(values, "v", empty, "lo", "hi", "label").collect()} == {None}


def test_one_wide_band_over_many_narrow_ones(spark):
    from vetting.operators.bands import assign_bands

    narrow = spark.range(20_000).selectExpr("CAST(id AS STRING) AS label", "id * 10.0D AS lo", "id * 10.0D + 4 AS hi")
    bands = narrow.unionByName(spark.createDataFrame([("wide", -1e9, 1e9)], narrow.schema))
    values = spark.range(0, 200_000, 7).selectExpr("CAST(id AS DOUBLE) AS v")
    for r in assign_bands(values, "v", bands, "lo", "hi", "label").collect():
        assert r.band == (str(int(r.v // 10)) if r.v % 10 <= 4 else "wide")


def test_freshness_passes_up_to_the_allowed_lag(spark):
    from vetting.operators.freshness import freshness_check

    for latest, lag, verdict in [("2026-06-30 00:00:00", 86_400, "PASS"), ("2026-06-29 23:59:59.999999", 86_400, "FAIL"),
                                 ("2026-07-01 00:00:00.5", -1, "PASS"), (None, None, "FAIL")]:
        df = spark.createDataFrame([(latest,), (None,)], "t string").selectExpr("CAST(t AS TIMESTAMP) AS t")
        r = freshness_check(df, "x", "t", "2026-07-01T00:00:00Z").first()
        assert (r.lag_seconds, r.freshness_check) == (lag, verdict)


def test_latest_versions_keep_the_newest_row_and_count_versions(spark):
    rows = [(1, "a", 10), (1, "b", 20), (1, "b", 20), (2, None, 5), (2, "z", 5), (3, "x", None)]
    df = spark.createDataFrame(rows, "k int, name string, ts int")
    got = {r.k: (r.name, r.ts, r.versions) for r in dup.latest_versions(df, ["k"], "ts").collect()}
    assert got == {1: ("b", 20, 3), 2: ("z", 5, 2), 3: ("x", None, 1)}


def test_column_profile_matches_exact_counts(spark, sf001):
    import pandas as pd

    emp = spark.read.parquet(f"{sf001}/employee.parquet")
    got = {r.column_name: r for r in nulls.column_profile(emp, "hr.employee").collect()}
    pdf = emp.toPandas()
    for c in emp.columns:
        r = got[c]
        col = pdf[c]
        assert r.rows == len(pdf) and r.nulls == int(col.isna().sum())
        exact = col.dropna().nunique()
        assert abs(r.approx_distinct - exact) <= max(3, 0.05 * exact)
        if c in ("ename", "job"):
            assert r.empty_strings == int((col == "").sum())
        else:
            assert r.empty_strings is None
    assert got["sal"].min_value == str(int(pd.to_numeric(pdf["sal"]).min()))
    assert got["empno"].max_value == str(int(pdf["empno"].max()))
