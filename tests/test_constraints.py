"""Declarative constraints and the check report."""

from vetting.operators import constraints as cs


def statuses(df):
    return {r.constraint: r.constraint_status for r in df.collect()}


def test_each_constraint_kind(spark):
    df = spark.createDataFrame([(1, "Y", 1.0), (2, "y", None), (2, None, 3.0)], "k int, f string, x double")
    check = (cs.Check("c", "Warning").has_size(lambda n: n > 2).is_complete("x").is_unique("k")
             .is_contained_in("f", ["Y", "N"]))
    got = {r.constraint: r for r in cs.constraint_metrics(df, check).collect()}
    assert got["hasSize"].metric_value == 3.0 and got["hasSize"].passed
    assert abs(got["isComplete(x)"].metric_value - 2 / 3) < 1e-12
    assert abs(got["isUnique(k)"].metric_value - 1 / 3) < 1e-12
    assert abs(got["isContainedIn(f)"].metric_value - 2 / 3) < 1e-12


def test_unique_ignores_null_and_empty_ratio_fails(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "k int")
    assert statuses(cs.evaluate_constraint(df, cs.Check("c").is_unique("k"))) == {"isUnique(k)": "Success"}
    empty = spark.createDataFrame([], "k int")
    r = cs.evaluate_constraint(empty, cs.Check("c").is_complete("k")).first()
    assert r.metric_value is None and r.constraint_status == "Failure"


def test_check_status_takes_the_level_when_any_constraint_fails(spark):
    df = spark.createDataFrame([("y",)], "f string")
    report = cs.verify(df, cs.Check("Flags", "Error").has_size(lambda n: n > 0).is_contained_in("f", ["Y", "N"]))
    rows = report.collect()
    assert {r.check_status for r in rows} == {"Error"}
    assert statuses(report) == {"hasSize": "Success", "isContainedIn(f)": "Failure"}
    ok = cs.verify(df, cs.Check("Size", "Warning").has_size(lambda n: n == 1)).first()
    assert ok.check_status == "Success" and ok.constraint_message == ""
