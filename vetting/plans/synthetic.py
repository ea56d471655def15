"""Generated test tables as large as the stored ones, for trying checks where real data may not go."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vetting.operators import constraints as cs
from vetting.operators import generate
from vetting.operators.forest import IsolationForest, fit_and_score
from vetting.session import work_dir
from vetting.sinks.files import write_csv
from vetting.sources.warehouse import read_table

FEATURES = ["feature1", "feature2", "feature3"]
AS_OF = date(2026, 7, 1)


def outlier_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The three-feature table with one planted row per hundred; as many other rows as there are accounts, 10,000 at least."""
    rows = max(10_000, read_table(spark, data_dir, "account_profile").count())
    return generate.generate_outlier_table(spark, seed, rows, rows // 100)


def generate_outlier_table(spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 42) -> DataFrame:
    """Write the three-feature table with planted outliers as CSV with a header to ``output`` and return it."""
    table = outlier_table(spark, data_dir, seed)
    write_csv(table, output or work_dir(spark, "outlier_table"))
    return table


def generate_hr_tables(spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 42, as_of: date = AS_OF) -> DataFrame:
    """Write four linked HR tables as Parquet under ``output`` and return the employees, as many as are stored, 1,000 at least."""
    rows = max(1_000, read_table(spark, data_dir, "employee").count())
    tables = generate.generate_hr_tables(spark, seed, as_of, rows)
    folder = (output or work_dir(spark, "hr_tables")).rstrip("/")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return tables["employee"]


def detect_outliers(table: DataFrame, output: str, seed: int = 42) -> DataFrame:
    """Fit and score an isolation forest on a three-feature table; the scored rows are also written as CSV to ``output``."""
    forest = IsolationForest(FEATURES, n_trees=100, sample_size=256, contamination=0.01, seed=seed, key=["row_id"])
    _, scored = fit_and_score(table, forest)
    result = scored.select("row_id", *FEATURES, "anomaly_score", "anomaly")
    write_csv(result, output)
    return result


def verify_features(table: DataFrame) -> DataFrame:
    """The warning-level quality check of a three-feature table."""
    check = (cs.Check("Data Quality Check", "Warning")
             .has_size(lambda n: n > 0)
             .is_complete("feature1")
             .is_unique("feature2")
             .is_contained_in("feature3", [150, 160, 170, 180, 190, 200]))
    return cs.verify(table, check)
