"""Jobs over dashboard page-load captures and saved crosstab pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetting.operators import dashboards as db
from vetting.session import work_dir
from vetting.sinks.files import append_history
from vetting.sources.warehouse import read_table


def page_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock time and phase durations of every captured page load."""
    return db.page_timings(read_table(spark, data_dir, "page_loads"))


def speed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unitless speed index of every capture."""
    return db.speed_index(read_table(spark, data_dir, "page_loads"))


def page_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page-load record per capture."""
    return db.page_load_report(read_table(spark, data_dir, "page_loads"))


def append_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's page-load records to a new history partitioned by run_day, and read it back."""
    history = work_dir(spark, "page_load_history")
    append_history(db.history_records(read_table(spark, data_dir, "page_loads")), history)
    return spark.read.parquet(history).select(*db.REPORT_COLUMNS, "run_day")


def page_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of total load time per dashboard url."""
    return db.load_time_percentiles(read_table(spark, data_dir, "page_loads"))


def page_load_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboards and days whose 95th-percentile load time is over twice that of the seven days before."""
    return db.load_time_regressions(read_table(spark, data_dir, "page_loads"))


def extract_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell texts of every crosstab body row of the saved pages."""
    return db.extract_crosstabs(read_table(spark, data_dir, "crosstab_pages"))


def crosstab_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each sheet's latest crosstab gained and lost since the one before."""
    return db.crosstab_changes(read_table(spark, data_dir, "crosstab_pages"))


def export_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet's latest crosstab written as CSV files in a fresh export folder; returns the lines."""
    return db.export_crosstabs(read_table(spark, data_dir, "crosstab_pages"), work_dir(spark, "crosstabs"))


def page_load_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-time trend per day and dashboard url, from the page-load records of every capture."""
    return db.daily_load_summary(db.history_records(read_table(spark, data_dir, "page_loads")))
