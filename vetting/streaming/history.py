"""The page-load history fed by a stream of captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetting.operators.dashboards import REPORT_COLUMNS, history_records
from vetting.streaming.sources import run_available


def page_load_history_stream(captures: DataFrame, history: str, checkpoint: str) -> None:
    """Append each arriving capture's page-load record to ``history``, partitioned by run_day.

    The file sink commits each micro-batch in its own log, so records are
    written exactly once across restarts; late captures land under their own
    (old) run_day and are never dropped.  The ``rebalance`` hint gives each day
    of a micro-batch a few well-sized files, as in the batch append.
    """
    writer = (history_records(captures).hint("rebalance", "run_day").writeStream.format("parquet").outputMode("append")
              .partitionBy("run_day").option("path", history))
    run_available(writer, checkpoint)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The committed history records."""
    return spark.read.parquet(history).select(*REPORT_COLUMNS, "run_day")
