"""Generated tables: distributions, ranges, keys and independence from partitioning."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from vetting.operators.generate import generate_hr_tables, generate_outlier_table
from vetting.plans import synthetic
from vetting.sources.files import scan_csv_inferred


def test_outlier_table_statistics(spark):
    t = generate_outlier_table(spark, 42)
    assert t.count() == 10_100
    normal = t.filter("row_id < 10000").agg(*[F.mean(c) for c in synthetic.FEATURES],
                                             *[F.stddev(c) for c in synthetic.FEATURES]).first()
    for i, (mean, sd) in enumerate([(50, 10), (30, 5), (100, 20)]):
        assert abs(normal[i] - mean) <= 0.03 * mean
        assert abs(normal[3 + i] - sd) <= 0.05 * sd
    planted = t.filter("row_id >= 10000")
    for c, lo, hi in [("feature1", 0, 100), ("feature2", 0, 60), ("feature3", 50, 150)]:
        r = planted.agg(F.min(c), F.max(c), F.mean(c)).first()
        assert lo <= r[0] and r[1] <= hi and abs(r[2] - (lo + hi) / 2) <= 0.15 * (lo + hi) / 2


def test_same_seed_same_rows_other_seed_other_rows(spark):
    a = generate_outlier_table(spark, 42).repartition(3).orderBy("row_id").collect()
    b = generate_outlier_table(spark, 42).coalesce(1).orderBy("row_id").collect()
    c = generate_outlier_table(spark, 43).orderBy("row_id").limit(5).collect()
    assert a == b and a[:5] != c


def test_hr_tables_ranges_and_keys(spark):
    as_of = date(2026, 7, 1)
    t = generate_hr_tables(spark, 9, as_of)
    emp = t["employee"]
    r = emp.agg(F.count("*"), F.countDistinct("empno"), F.min("sal"), F.max("sal"), F.min("doj"), F.max("doj"),
                F.min("deptno"), F.max("deptno"), F.min("bonus"), F.max("bonus")).first()
    assert r[0] == r[1] == 1000
    assert 10000 <= r[2] and r[3] <= 50000 and 1000 <= r[8] and r[9] <= 5000
    assert as_of - timedelta(days=1825) <= r[4] and r[5] <= as_of - timedelta(days=365)
    assert 1 <= r[6] and r[7] <= 10
    assert {x.job for x in emp.select("job").distinct().collect()} <= {"Manager", "Engineer", "Analyst", "Assistant"}
    assert t["department"].count() == 10 and t["salgrade"].count() == 5 and t["bonus"].count() == 1000
    assert emp.filter(F.col("ename") != F.concat(F.lit("Employee_"), F.col("empno").cast("string"))).count() == 0


def test_generated_outliers_are_flagged_more_often(spark, scratch):
    scored = synthetic.detect_outliers(generate_outlier_table(spark, 42), scratch)
    r = scored.agg(F.count_if(F.col("anomaly") == -1).alias("all"),
                   F.count_if((F.col("anomaly") == -1) & (F.col("row_id") >= 10000)).alias("planted")).first()
    assert 90 <= r.all <= 112
    assert r.planted / 100 >= 10 * (r.all - r.planted) / 10000


def test_outlier_constraints_fail_only_membership(spark):
    rows = {r.constraint: r for r in synthetic.verify_features(generate_outlier_table(spark, 42)).collect()}
    assert {k: v.constraint_status for k, v in rows.items()} == {
        "hasSize": "Success", "isComplete(feature1)": "Success", "isUnique(feature2)": "Success",
        "isContainedIn(feature3)": "Failure"}
    assert {v.check_status for v in rows.values()} == {"Warning"}


def test_generated_tables_are_as_large_as_the_stored_ones(spark, sf001, scratch):
    for table, least, job in (("account_profile", 10_000, synthetic.generate_outlier_table), ("employee", 1_000, synthetic.generate_hr_tables)):
        rows = max(least, spark.read.parquet(f"{sf001}/{table}.parquet").count())
        assert job(spark, sf001, f"{scratch}/{table}").count() == rows + (rows // 100 if least == 10_000 else 0)
    employee, bonus = (spark.read.parquet(f"{scratch}/employee/{t}") for t in ("employee", "bonus"))
    assert employee.count() == bonus.count() == rows and employee.exceptAll(generate_hr_tables(spark, 42, synthetic.AS_OF, rows)["employee"]).count() == 0


def test_inferred_csv_of_generated_table(spark, sf001, scratch):
    synthetic.generate_outlier_table(spark, sf001, scratch)
    back = scan_csv_inferred(spark, scratch)
    assert back.dtypes == [("row_id", "int"), ("feature1", "double"), ("feature2", "double"), ("feature3", "double")]
    want = generate_outlier_table(spark, 42).withColumn("row_id", F.col("row_id").cast("int"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
