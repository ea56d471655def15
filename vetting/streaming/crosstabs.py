"""Keeping per-sheet crosstab files current while saved pages arrive as a stream.

A newer page (by captured_at, then page_id) replaces its sheet's file; an older
page that arrives late changes nothing.  Each micro-batch records the lines of
the sheets it replaced, with the capture they came from, under
``<state>/lines/kind=changes/batch_id=<n>`` (overwritten if the batch is
replayed).  Every ``SNAPSHOT_EVERY``-th batch also writes the lines of all
sheets as ``kind=snapshot``, and readers start at the last snapshot, so a
batch's work does not grow with the number of batches before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.operators.dashboards import crosstab_lines, latest_pages
from vetting.sinks.sheets import write_sheet_files
from vetting.streaming.checks import SNAPSHOT_EVERY
from vetting.streaming.sources import run_available

LINES_SCHEMA = "dashboard string, sheet_index int, line_no int, line string, captured_at timestamp, page_id bigint"


def _current(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The latest lines of every sheet, up to batch ``before`` if given; a sheet without a crosstab has one row without a line."""
    log = spark.read.parquet(f"{state_dir.rstrip('/')}/lines")
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    start = log.filter("kind = 'snapshot'").agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    log = log.filter((F.col("batch_id") > start) | ((F.col("batch_id") == start) & (F.col("kind") == "snapshot")))
    latest = log.groupBy("dashboard", "sheet_index").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["dashboard", "sheet_index", "batch_id"]).drop("kind", "batch_id")


def crosstab_export_stream(pages: DataFrame, folder: str, state_dir: str, checkpoint: str) -> None:
    """Replace each sheet's file in ``folder`` whenever a newer page for it arrives."""
    lines_root = f"{state_dir.rstrip('/')}/lines"
    # A snapshot without lines, so that the first batch finds a log with these columns.
    pages.sparkSession.createDataFrame([], LINES_SCHEMA).write.mode("overwrite").parquet(f"{lines_root}/kind=snapshot/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        capture, sheet = F.struct("captured_at", "page_id"), ["dashboard", "sheet_index"]
        current = _current(spark, state_dir, batch_id)
        files = current.groupBy(*sheet).agg(F.max(capture).alias("written"))
        newer = latest_pages(batch).join(files, sheet, "left").filter(F.col("written").isNull() | (capture > F.col("written")))
        changes = f"{lines_root}/kind=changes/batch_id={batch_id}"
        crosstab_lines(newer, keep_empty=True, keep=["captured_at", "page_id"]).write.mode("overwrite").parquet(changes)
        lines = spark.read.schema(LINES_SCHEMA).parquet(changes)
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            kept = current.join(lines.select(*sheet).distinct(), sheet, "left_anti")
            kept.unionByName(lines).write.mode("overwrite").parquet(f"{lines_root}/kind=snapshot/batch_id={batch_id}")
        write_sheet_files(lines, folder).agg(F.sum("lines")).collect()

    run_available(pages.writeStream.foreachBatch(write), checkpoint)


def current_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every sheet's current lines: dashboard, sheet_index, line_no, line."""
    return _current(spark, state_dir).filter(F.col("line_no").isNotNull()).select("dashboard", "sheet_index", "line_no", "line")
