"""Jobs over the session catalog: registering the HR warehouse, listing it, loading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.functions.verdicts import verdict
from vetting.session import work_dir
from vetting.sinks import tables
from vetting.sources import files
from vetting.sources.warehouse import Warehouse, read_table


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the HR warehouse as catalog views and list the tables of namespace hr."""
    Warehouse.from_folder(spark, data_dir).register(spark)
    return tables.list_tables(spark, "hr")


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the HR warehouse and list the columns of hr.employee in stored order."""
    Warehouse.from_folder(spark, data_dir).register(spark)
    return tables.list_columns(spark, "hr.employee")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee Parquet file with its own schema, empty strings in text columns as NULL."""
    return files.scan_parquet(spark, f"{data_dir.rstrip('/')}/employee.parquet")


def load_checked_table(spark: SparkSession, name: str, rows: DataFrame, key: list[str],
                       location: str | None = None) -> DataFrame:
    """Create a typed table with a declared key, insert ``rows``, and check the key.

    Returns one row: table_name, rows_loaded, duplicate_check and number_of_duplicates.
    """
    namespace = name.rsplit(".", 1)[0] if "." in name else None
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    tables.create_table(spark, name, rows, key=key, location=location)
    tables.load_table(spark, name, rows)
    loaded = spark.table(name)
    declared = tables.declared_key(spark, name)
    # One grouping on the key gives both the row count and the rows of repeated keys.
    groups = loaded.groupBy(*[F.col(f"`{k}`") for k in declared]).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("number_of_duplicates"))
    return totals.select(F.lit(name).alias("table_name"), "rows_loaded",
                         verdict(F.col("number_of_duplicates")).alias("duplicate_check"), "number_of_duplicates")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employee into a new table hr.employee_loaded with declared key empno and check the key.

    The one-row outcome is computed while the table exists; the job then
    drops the catalog entry it created (its files stay in the run folder),
    so the hr namespace again lists only the warehouse's own tables.
    """
    name = "hr.employee_loaded"
    rows = read_table(spark, data_dir, "employee")
    try:
        outcome = load_checked_table(spark, name, rows, ["empno"], location=work_dir(spark, "employee_loaded"))
        return spark.createDataFrame(outcome.collect(), outcome.schema)
    finally:
        tables.drop_created_table(spark, name)
