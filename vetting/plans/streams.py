"""Streaming jobs: each reads one table of the folder as a stream into a fresh run folder.

A run folder (under the session's checkpoint folder) holds the query's
checkpoint and its outputs.  Running the underlying streaming functions again
with the same folders resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetting.session import work_dir
from vetting.streaming import checks as sc
from vetting.streaming import crosstabs as sx
from vetting.streaming import outages as so
from vetting.streaming.history import page_load_history_stream as history_stream, read_history
from vetting.streaming.sources import table_stream


def _source(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def page_load_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page_loads into a page-load history partitioned by run_day; returns the history."""
    run = work_dir(spark, "history_stream")
    history_stream(table_stream(spark, _source(data_dir, "page_loads")), f"{run}/history", f"{run}/checkpoint")
    return read_history(spark, f"{run}/history")


def streaming_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running NULL counts per employee column, from the employee table read as a stream."""
    run = work_dir(spark, "null_stream")
    rows = table_stream(spark, _source(data_dir, "employee"))
    sc.null_profile_stream(rows, f"{run}/counts", f"{run}/checkpoint")
    return sc.null_profile_result(spark, f"{run}/counts", rows.columns)


def streaming_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running duplicate-key check of bonus.empno, from the bonus table read as a stream."""
    run = work_dir(spark, "duplicate_stream")
    sc.duplicate_check_stream(table_stream(spark, _source(data_dir, "bonus")), ["empno"], f"{run}/check",
                              f"{run}/checkpoint")
    return sc.duplicate_check_result(spark, f"{run}/check")


def streaming_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warning-level capture check over page_loads read as a stream."""
    run = work_dir(spark, "capture_check_stream")
    sc.capture_check_stream(table_stream(spark, _source(data_dir, "page_loads")), f"{run}/keys",
                            f"{run}/checkpoint")
    return sc.capture_check_result(spark, f"{run}/keys")


def crosstab_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sheet crosstab files kept current from crosstab_pages read as a stream; returns the lines."""
    run = work_dir(spark, "crosstab_stream")
    sx.crosstab_export_stream(table_stream(spark, _source(data_dir, "crosstab_pages")), f"{run}/files",
                              f"{run}/state", f"{run}/checkpoint")
    return sx.current_lines(spark, f"{run}/state")


def page_load_outages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard's outages, kept right from page_loads read as a stream."""
    run = work_dir(spark, "outage_stream")
    so.outage_stream(table_stream(spark, _source(data_dir, "page_loads")), f"{run}/outages", f"{run}/checkpoint")
    return so.current_outages(spark, f"{run}/outages")
