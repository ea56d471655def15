"""Synthetic test tables: a three-feature table with planted outliers and four linked HR tables.

Rows come from ``spark.range``, so generation is spread over the cluster, and
every value is a seeded hash draw of the row id (see
:mod:`vetting.functions.random`), so a seed always gives the same tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.functions.random import choice, integer_between, normal, uniform_between

# Feature distributions of the outlier table: (name, normal mean, normal sd, planted low, planted high).
OUTLIER_FEATURES = [
    ("feature1", 50.0, 10.0, 0.0, 100.0),
    ("feature2", 30.0, 5.0, 0.0, 60.0),
    ("feature3", 100.0, 20.0, 50.0, 150.0),
]

# Value lists of the HR generator.
JOBS = ["Manager", "Engineer", "Analyst", "Assistant"]
LOCATIONS = ["New York", "London", "Paris", "Tokyo"]
# Salary bands (grade, min_sal, max_sal).
SALARY_GRADES = [(1, 10000, 20000), (2, 20001, 30000), (3, 30001, 40000), (4, 40001, 50000), (5, 50001, 60000)]


def generate_outlier_table(spark: SparkSession, seed: int = 42, n_normal: int = 10_000,
                           n_planted: int = 100) -> DataFrame:
    """``row_id`` 0.. then three features: normal rows first, then uniformly drawn planted rows."""
    rid = F.col("id")
    planted = rid >= F.lit(n_normal)
    cols = [rid.alias("row_id")]
    for i, (name, mean, sd, low, high) in enumerate(OUTLIER_FEATURES):
        cols.append(F.when(planted, uniform_between(seed, 100 + i, rid, low, high))
                    .otherwise(normal(seed, 10 + i, rid, mean, sd)).alias(name))
    return spark.range(n_normal + n_planted).select(*cols)


def generate_hr_tables(spark: SparkSession, seed: int, as_of: date, n_employees: int = 1000,
                       n_departments: int = 10) -> dict[str, DataFrame]:
    """Employee, department, salgrade and bonus tables with keys numbered from 1."""
    emp = spark.range(1, n_employees + 1).select(F.col("id").cast("int").alias("empno"))
    e = F.col("empno").cast("long")
    doj = F.date_sub(F.lit(as_of), integer_between(seed, 5, e, 365, 1825).cast("int"))
    employee = emp.select(
        "empno",
        F.concat(F.lit("Employee_"), F.col("empno").cast("string")).alias("ename"),
        integer_between(seed, 1, e, 10000, 50000).cast("int").alias("sal"),
        choice(seed, 2, e, JOBS).alias("job"),
        doj.alias("doj"),
        integer_between(seed, 3, e, 1, n_departments).cast("int").alias("deptno"),
        integer_between(seed, 4, e, 1, n_employees).cast("int").alias("manager_id"),
        integer_between(seed, 6, e, 1000, 5000).cast("int").alias("bonus"),
    )
    dept = spark.range(1, n_departments + 1).select(F.col("id").cast("int").alias("deptno"))
    department = dept.select(
        "deptno", F.concat(F.lit("Department_"), F.col("deptno").cast("string")).alias("dname"),
        choice(seed, 7, F.col("deptno").cast("long"), LOCATIONS).alias("location"))
    salgrade = spark.createDataFrame(SALARY_GRADES, "grade int, min_sal int, max_sal int")
    bonus = emp.select("empno", integer_between(seed, 8, e, 1000, 5000).cast("int").alias("bonus"))
    return {"employee": employee, "department": department, "salgrade": salgrade, "bonus": bonus}
