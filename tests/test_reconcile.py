"""Set and positional reconciliation on small tables built here, including NULLs and repeats."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from vetting.operators import reconcile as rc
from vetting.operators.tally import align, align_by_name, set_summary

SCHEMA = "k int, v string"


def pair(spark, a_rows, b_rows, schema=SCHEMA):
    return align_by_name(spark.createDataFrame(a_rows, schema), spark.createDataFrame(b_rows, schema))


def summary(spark, a_rows, b_rows, schema=SCHEMA):
    return set_summary(pair(spark, a_rows, b_rows, schema)).first()


def test_repeats_ignored_and_null_equals_null(spark):
    s = summary(spark, [(1, "x"), (1, "x"), (None, "x")], [(1, "x"), (None, "x")])
    assert (s.a_minus_b, s.b_minus_a, s.diff_columns) == (0, 0, "")


def test_swapped_values_differ_as_rows_but_not_as_columns(spark):
    s = summary(spark, [(1, "a"), (2, "b")], [(1, "b"), (2, "a")])
    assert (s.a_minus_b, s.b_minus_a, s.diff_columns) == (2, 2, "")


def test_changed_row_counts_once_each_way_and_names_its_column(spark):
    s = summary(spark, [(1, "a"), (2, "b")], [(1, "a"), (2, "c")])
    assert (s.a_minus_b, s.b_minus_a, s.diff_columns) == (1, 1, "v")


def test_missing_row_can_list_an_unedited_column(spark):
    s = summary(spark, [(1, "a"), (2, "b")], [(1, "a")])
    assert (s.a_minus_b, s.b_minus_a, s.diff_columns) == (1, 0, "k, v")


def test_empty_tables(spark):
    s = summary(spark, [], [])
    assert (s.a_minus_b, s.b_minus_a, s.distinct_a, s.distinct_b, s.diff_columns) == (0, 0, 0, 0, "")


def test_table_reconciles_with_itself(spark, sf0001):
    emp = spark.read.parquet(f"{sf0001}/employee.parquet")
    s = set_summary(align_by_name(emp, emp)).first()
    assert (s.a_minus_b, s.b_minus_a, s.diff_columns) == (0, 0, "")


def test_null_and_collision_prone_values_are_not_merged(spark):
    # Row hashes of (NULL, 'a') and ('a', NULL) collide; grouping on values keeps them apart.
    schema = "x string, y string"
    s = summary(spark, [(None, "a")], [("a", None)], schema)
    assert (s.a_minus_b, s.b_minus_a) == (1, 1)


def test_numeric_pairs_widen_and_text_pairs_compare_as_text(spark):
    a = spark.createDataFrame([(1, "7")], "k int, v string")
    b = spark.createDataFrame([(1, 7)], "k bigint, v bigint")
    s = set_summary(align(a, ["k", "v"], b, ["k", "v"])).first()
    assert (s.a_minus_b, s.b_minus_a) == (0, 0)


@pytest.mark.parametrize("number, other, other_type, equal", [
    (1e-13, "0", "string", False), (1e-13, "0.0000000000001", "string", True),
    (0.1234567890123456, "0.1234567890123456", "string", True), (-1.25e10, "-12500000000", "string", True),
    (1234567890.5, "1234567890.5", "string", True), (-0.0, "0", "string", True), (100.0, "100", "string", True),
    (9007199254740992.0, 9007199254740993, "bigint", False), (9007199254740992.0, 9007199254740992, "bigint", True),
])
def test_doubles_compare_by_all_their_digits(spark, number, other, other_type, equal):
    a = spark.createDataFrame([(number,)], "v double")
    b = spark.createDataFrame([(other,)], f"v {other_type}")
    assert set_summary(align(a, ["v"], b, ["v"])).first().a_minus_b == (0 if equal else 1)


def test_decimals_and_doubles_compare_as_numbers(spark):
    a = spark.sql("SELECT * FROM VALUES (CAST(1.50 AS DECIMAL(9,2))), (CAST(20 AS DECIMAL(9,2))), (CAST(0.05 AS DECIMAL(9,2))) AS t(v)")
    b = spark.createDataFrame([(1.5,), (20.0,), (0.05,)], "v double")
    assert set_summary(align(a, ["v"], b, ["v"])).first().a_minus_b == 0


def test_equal_rows_are_split_when_numbered(spark):
    df = spark.range(0, 40_000, 1, 8).selectExpr("IF(id % 2 = 0, 7, CAST(id AS INT)) AS k")
    numbered = rc.number_rows(df, ["k"]).selectExpr("k", "_pos").collect()
    assert sorted(r._pos for r in numbered) == list(range(1, 40_001))
    held = df.withColumn("_tie", F.rand(1)).repartitionByRange(8, "k", "_tie").groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in held.collect()) < 10_000


def test_unequal_column_lists_are_an_error(spark):
    a = spark.createDataFrame([(1, "a")], SCHEMA)
    with pytest.raises(ValueError):
        align(a, ["k", "v"], a, ["k"])


def test_unpaired_column_is_an_error(spark):
    a = spark.createDataFrame([(1, "a")], SCHEMA)
    b = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        align_by_name(a, b)


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from([None, "a", "b", ""])), max_size=12)


@settings(max_examples=25, deadline=None)
@given(rows, rows)
def test_tally_equals_subtract_and_swapping_swaps(spark, a_rows, b_rows):
    a = spark.createDataFrame(a_rows, SCHEMA)
    b = spark.createDataFrame(b_rows, SCHEMA)
    s = set_summary(align_by_name(a, b)).first()
    assert s.a_minus_b == a.subtract(b).count()
    assert s.b_minus_a == b.subtract(a).count()
    assert s.distinct_a == a.distinct().count()
    t = set_summary(align_by_name(b, a)).first()
    assert (t.a_minus_b, t.b_minus_a) == (s.b_minus_a, s.a_minus_b)
    expected = [c for c in ("k", "v")
                if {r[0] for r in a.select(c).distinct().collect()} != {r[0] for r in b.select(c).distinct().collect()}]
    assert s.diff_columns == ", ".join(expected)


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    emp = spark.read.parquet(f"{sf0001}/employee.parquet")
    copy = spark.read.parquet(f"{sf0001}/employee_copy.parquet")
    one = set_summary(align_by_name(emp.coalesce(1), copy.coalesce(1))).first()
    many = set_summary(align_by_name(emp.repartition(7), copy.repartition(5))).first()
    assert one == many


def positional(spark, a_rows, b_rows, null_safe=False, schema=SCHEMA):
    return rc.reconcile_by_position(pair(spark, a_rows, b_rows, schema), ["k"], "s", "t", null_safe).first()


def test_positional_counts_rows_without_partner(spark):
    r = positional(spark, [(1, "a"), (2, "a"), (3, "a")], [(2, "a"), (3, "a")])
    assert (r.a_minus_b, r.b_minus_a) == (3, 2)
    s = summary(spark, [(1, "a"), (2, "a"), (3, "a")], [(2, "a"), (3, "a")])
    assert (s.a_minus_b, s.b_minus_a) == (1, 0)


def test_positional_null_never_matches_unless_null_safe(spark):
    r = positional(spark, [(1, None)], [(1, None)])
    assert (r.a_minus_b, r.b_minus_a, r.diff_columns) == (1, 1, "v")
    r = positional(spark, [(1, None)], [(1, None)], null_safe=True)
    assert (r.a_minus_b, r.b_minus_a, r.diff_columns) == (0, 0, "")


def test_positional_numbering_is_dense_across_partitions(spark):
    df = spark.range(0, 5000, 1, 9).selectExpr("CAST(id * 7 % 5000 AS INT) AS k", "'x' AS v")
    numbered = rc.number_rows(df, ["k", "v"])
    got = sorted((r.k, r._pos) for r in numbered.collect())
    assert [p for _, p in got] == list(range(1, 5001))


def test_value_keys_follow_grouping_equality(spark):
    schema = "d double, b binary, t timestamp, m map<string,int>"
    from datetime import datetime

    a = spark.createDataFrame([(0.0, bytearray(b"\x00\x01"), datetime(2026, 3, 29, 1, 30), {"x": 1, "y": 2}),
                               (float("nan"), None, None, None)], schema)
    b = spark.createDataFrame([(-0.0, bytearray(b"\x00\x01"), datetime(2026, 3, 29, 1, 30), {"y": 2, "x": 1}),
                               (float("nan"), None, None, None)], schema)
    s = set_summary(align_by_name(a, b)).first()
    assert (s.a_minus_b, s.b_minus_a, s.diff_columns) == (0, 0, "")
    c = spark.createDataFrame([(0.5, bytearray(b"\x00"), datetime(2026, 3, 29, 2, 30), {"x": 1}),
                               (float("nan"), None, None, None)], schema)
    s = set_summary(align_by_name(a, c)).first()
    assert (s.a_minus_b, s.b_minus_a, s.diff_columns) == (1, 1, "d, b, t, m")


def test_grouped_numbering_restarts_per_group(spark):
    a = spark.range(0, 3000, 1, 5).selectExpr("0 AS g", "CAST(id AS INT) AS k")
    b = spark.range(0, 2000, 1, 3).selectExpr("1 AS g", "CAST(id * 3 AS INT) AS k")
    numbered = rc.number_rows(a.unionByName(b), ["k"], group_col="g")
    got = {}
    for r in numbered.collect():
        got.setdefault(r.g, []).append((r.k, r._pos))
    for g, n in ((0, 3000), (1, 2000)):
        pairs = sorted(got[g])
        assert [p for _, p in pairs] == list(range(1, n + 1))
