"""Feature preparation: strict parsing, floored ages, one-hot flags and the assembled vector."""

from datetime import datetime, timedelta, timezone

from vetting.operators import features as ft

AS_OF = datetime(2026, 7, 1, 12, 0, tzinfo=timezone.utc)


def test_only_plain_decimals_parse(spark):
    values = ["3.0", " -2e3 ", ".5", "1,234.50", "1d", "none", "N/A", "NaN", "", None, "tbd", "+7", "1.", "inf"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    got = {r.id: r.v for r in ft.coerce_numeric(df, ["v"], keep=["id"]).collect()}
    assert [got[i] for i in range(len(values))] == [3.0, -2000.0, 0.5, None, None, None, None, None, None, None,
                                                     None, 7.0, 1.0, None]


def test_fill_missing_replaces_null_and_nan_only(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, -3, 0.0)], "id int, a bigint, b double")
    rows = ft.fill_missing(df, ["a", "b"], keep=["id"]).orderBy("id").collect()
    assert [(r.a, r.b) for r in rows] == [(0, 0.0), (-3, 0.0)]


def test_age_is_floored_and_future_is_negative(spark):
    d = (AS_OF - timedelta(hours=36)).strftime("%Y-%m-%d")  # 2026-06-30: its midnight is 36 h before, age 1
    tomorrow = (AS_OF + timedelta(days=1)).strftime("%Y-%m-%d")
    same_day = AS_OF.strftime("%Y-%m-%d")
    values = [d, tomorrow, same_day, "03/14/2024", "14-Mar-24", "0000-00-00", "unknown", "", None, "2026-02-30"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    got = {r.id: r.v for r in ft.age_in_days(df, ["v"], AS_OF, keep=["id"]).collect()}
    assert [got[i] for i in range(len(values))] == [1, -1, 0, None, None, None, None, None, None, None]


def test_age_of_25_hours_is_1_and_1_hour_ahead_is_minus_1(spark):
    from pyspark.sql import functions as F
    from vetting.functions.parsing import days_until

    as_of = datetime(2026, 7, 2, 1, 0, tzinfo=timezone.utc)  # 25 h after 2026-07-01 00:00
    df = spark.createDataFrame([("2026-07-01",)], "d string").select(F.to_date("d").alias("d"))
    assert df.select(days_until(F.col("d"), as_of)).first()[0] == 1
    ahead = datetime(2026, 6, 30, 23, 0, tzinfo=timezone.utc)  # 1 h before 2026-07-01 00:00
    assert df.select(days_until(F.col("d"), ahead)).first()[0] == -1


def test_one_hot_keeps_case_and_null_sets_no_flag(spark):
    df = spark.createDataFrame([(1, "ACTIVE", "Y"), (2, "active", None), (3, None, "N")], "id int, s string, f string")
    rows = {r.id: r.flags for r in ft.one_hot(df, ["s", "f"], keep=["id"]).collect()}
    assert set(rows[1]) == {"s_ACTIVE", "s_active", "f_Y", "f_N"}
    assert rows[2] == {"s_ACTIVE": False, "s_active": True, "f_Y": False, "f_N": False}
    assert rows[3]["s_ACTIVE"] is False and rows[3]["f_N"] is True


def test_a_column_may_have_any_number_of_values(spark):
    df = spark.range(20_000).selectExpr("id", "CAST(id AS STRING) AS c")
    out, names = ft.assemble_features(df, ft.FeatureSpec([], [], [], ["c"]), AS_OF, keep=["id"])
    assert len(names) == 20_000
    row = out.filter("id = 123").first()
    assert sum(row.features) == 1.0 and names[row.features.index(1.0)] == "c_123"


def test_assembled_vector_order_and_zeros(spark):
    df = spark.createDataFrame([(1, None, "12", "2026-06-30", "b"), (2, 5, "x", "bad", "a")],
                               "id int, n bigint, t string, d string, c string")
    spec = ft.FeatureSpec(["n"], ["t"], ["d"], ["c"])
    out, names = ft.assemble_features(df, spec, AS_OF, keep=["id"])
    assert names == ["n", "t", "d", "c_a", "c_b"]
    got = {r.id: r.features for r in out.collect()}
    assert got[1] == [0.0, 12.0, 1.0, 0.0, 1.0]
    assert got[2] == [5.0, 0.0, 0.0, 1.0, 0.0]
