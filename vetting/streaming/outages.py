"""Outages of dashboards, kept right while captures arrive late and out of order.

Each micro-batch stores its captures by the day they were taken and works out
anew only the days of a dashboard that it touches: runs of captures that all
failed or all succeeded.  An outage inside a day is final until that day is
touched again.  Only a day's first and last run can belong to a longer outage,
so the report joins those across days and never reads single captures.

Everything a batch writes goes to folders with its number and is overwritten if
the batch is replayed, and a batch reads only what it and earlier ones wrote.  A
restart therefore neither loses nor repeats a capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetting.streaming.sources import run_available

#: A load that took longer than this failed, as did one that never finished.
LONGEST_LOAD_MS = 300_000

_RUN = ["url", "day", "run"]
_RUN_SCHEMA = ("url string, day date, run long, failed boolean, start struct<captured_at: timestamp, capture_id: long>, last_at timestamp, "
               "captures long, next_start timestamp, is_first boolean")


def _day_runs(captures: DataFrame) -> DataFrame:
    """Runs of equal outcome per dashboard and day, with what follows each on that day; copies of a capture count once."""
    order = Window.partitionBy("url", "day").orderBy("captured_at", "capture_id")
    changed = F.coalesce((F.col("failed") != F.lag("failed").over(order)).cast("int"), F.lit(0))
    marked = captures.dropDuplicates(["url", "day", "capture_id"]).withColumn("changed", changed)
    runs = marked.withColumn("run", F.sum("changed").over(order)).groupBy(*_RUN).agg(
        F.first("failed").alias("failed"), F.min(F.struct("captured_at", "capture_id")).alias("start"), F.max("captured_at").alias("last_at"), F.count("*").alias("captures"))
    runs = runs.withColumns({"next_start": F.lead("start.captured_at").over(Window.partitionBy("url", "day").orderBy("run")), "is_first": F.col("run") == 0})
    return runs.where("failed or is_first or next_start is null")


def outage_stream(captures: DataFrame, out: str, checkpoint: str, latest: str = "10 days") -> None:
    """Keep the outages of each ``url`` current under ``out`` while ``captures`` arrive.

    A capture received more than ``latest`` after it was taken is written to
    ``<out>/too_late`` and changes nothing.
    """
    base = out.rstrip("/")
    failed = F.coalesce(F.col("ready_ms") - F.col("started_ms") > LONGEST_LOAD_MS, F.lit(True))
    too_late = F.col("received_at") > F.col("captured_at") + F.expr(f"interval {latest}")

    # No runs, so that there is something to report before the first capture.
    captures.sparkSession.createDataFrame([], _RUN_SCHEMA).write.mode("overwrite").parquet(f"{base}/runs/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where(too_late).dropDuplicates(["capture_id"]).write.mode("overwrite").parquet(f"{base}/too_late/batch_id={batch_id}")
        arrived = batch.where(~too_late).select("url", "capture_id", "captured_at", failed.alias("failed"), F.to_date("captured_at").alias("day"))
        arrived.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{base}/captures/batch_id={batch_id}")
        touched = arrived.select("url", "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]  # as many as captures may be late, and those since the last batch
        if days:
            schema = "url string, capture_id long, captured_at timestamp, failed boolean, batch_id long, day date"
            stored = spark.read.schema(schema).parquet(f"{base}/captures").where((F.col("batch_id") <= batch_id) & F.col("day").isin(days))
            _day_runs(stored.join(touched, ["url", "day"], "left_semi")).write.mode("overwrite").parquet(f"{base}/runs/batch_id={batch_id}")

    run_available(captures.writeStream.foreachBatch(write), checkpoint)


def current_outages(spark: SparkSession, out: str) -> DataFrame:
    """Every outage as it stands: ``first_capture_id``, ``url``, ``outage_start``, ``last_failure_at``, ``failed_captures``, ``recovered_at``."""
    runs = spark.read.parquet(f"{out.rstrip('/')}/runs")
    newest = runs.groupBy("url", "day").agg(F.max("batch_id").alias("batch_id"))
    runs = runs.join(newest, ["url", "day", "batch_id"]).withColumn("is_last", F.col("next_start").isNull())
    columns = [F.col("start.capture_id").alias("first_capture_id"), "url", F.col("start.captured_at").alias("outage_start"), "last_at", "captures", "next_start"]
    inside = runs.where("failed and not is_first and not is_last").select(columns)

    # At most two runs per dashboard and day are left; a run goes on from the day before only if it is its day's first.
    order = Window.partitionBy("url").orderBy("start")
    joins = F.col("is_first") & F.coalesce(F.lag("is_last").over(order) & (F.lag("failed").over(order) == F.col("failed")), F.lit(False))
    edges = runs.where("is_first or is_last").withColumns({"joined": joins, "next_start": F.coalesce("next_start", F.lead("start.captured_at").over(order))})
    edges = edges.withColumn("outage", F.sum((~F.col("joined")).cast("int")).over(order)).where("failed").groupBy("url", "outage").agg(
        F.min("start").alias("start"), F.max("last_at").alias("last_at"), F.sum("captures").alias("captures"), F.max_by("next_start", "start").alias("next_start"))
    found = inside.unionByName(edges.select(columns))
    return found.select("first_capture_id", "url", "outage_start", F.col("last_at").alias("last_failure_at"), F.col("captures").alias("failed_captures"),
                        F.col("next_start").alias("recovered_at"))
