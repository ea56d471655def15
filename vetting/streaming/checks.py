"""Running checks over a stream of appended rows.

Keyed checks keep one count per key in Spark's state store (partitioned by
key and kept in RocksDB, so state grows on the executors' disks).  Each
micro-batch writes the keys it changed, with their running values, to its own
changelog folder ``<out>/kind=changes/batch_id=<n>``, overwriting it if the
batch is replayed.  Every ``SNAPSHOT_EVERY``-th batch writes the latest values
of all keys as ``kind=snapshot`` instead, and readers start at the last
snapshot.  NULL is a key value like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.verdicts import verdict
from vetting.operators.constraints import report
from vetting.streaming.sources import run_available, state_on_disk

SNAPSHOT_EVERY = 20
_LOG_COLUMNS = ["kind", "batch_id"]


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c not in _LOG_COLUMNS]
    latest = log.groupBy(*[qcol(k) for k in keys]).agg(F.max(F.struct("batch_id", *values)).alias("_m"))
    return latest.select(*[qcol(k) for k in keys], *[F.col(f"_m.{v}").alias(v) for v in values])


def _log(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The changelog from its last snapshot on, up to batch ``before`` if given."""
    log = spark.read.parquet(out)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    start = log.filter("kind = 'snapshot'").agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") >= F.lit(start or 0))


def keyed_counts_stream(rows: DataFrame, keys: list[str], out: str, checkpoint: str,
                        extra: dict[str, Column] | None = None,
                        after_batch: Callable[[SparkSession, int], None] | None = None) -> None:
    """Maintain ``n`` (rows per key) and any ``extra`` per-key sums, as a changelog under ``out``.

    ``after_batch`` is called with the session and the batch's number once its changes are stored.
    """
    aggs = [F.count(F.lit(1)).alias("n")] + [c.alias(name) for name, c in (extra or {}).items()]
    counts = rows.groupBy(*[qcol(k) for k in keys]).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, kind = batch.sparkSession, "changes"
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            changes = batch.withColumn("batch_id", F.lit(batch_id))
            batch, kind = _latest(_log(spark, out, batch_id).drop("kind").unionByName(changes), keys), "snapshot"
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/kind={kind}/batch_id={batch_id}")
        if after_batch:
            after_batch(spark, batch_id)

    with state_on_disk(rows.sparkSession):
        run_available(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def latest_counts(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The latest running values of every key from the changelog."""
    return _latest(_log(spark, out), keys)


def duplicate_check_stream(rows: DataFrame, keys: list[str], out: str, checkpoint: str) -> None:
    """Keep the duplicate check of ``keys`` current: each micro-batch stores its verdict on all rows so far.

    Counts go to ``<out>/keys`` and verdicts to ``<out>/verdicts``.
    """
    base = out.rstrip("/")

    def judge(spark: SparkSession, batch_id: int) -> None:
        repeated = F.sum(F.when(F.col("n") > 1, F.col("n")))
        total = latest_counts(spark, f"{base}/keys", keys).agg(F.coalesce(repeated, F.lit(0)).cast("long").alias("number_of_duplicates"))
        total.select(verdict(F.col("number_of_duplicates")).alias("duplicate_check"), "number_of_duplicates").write.mode(
            "overwrite").parquet(f"{base}/verdicts/batch_id={batch_id}")

    keyed_counts_stream(rows, keys, f"{base}/keys", checkpoint, after_batch=judge)


def duplicate_check_result(spark: SparkSession, out: str) -> DataFrame:
    """The last verdict: rows in key groups of more than one row, and PASS or FAIL."""
    verdicts = spark.read.parquet(f"{out.rstrip('/')}/verdicts")
    last = verdicts.agg(F.max_by(F.struct("duplicate_check", "number_of_duplicates"), "batch_id").alias("last"))
    return last.select("last.*")


def null_profile_stream(rows: DataFrame, out: str, checkpoint: str) -> None:
    """Running NULL counts of every column; each batch overwrites ``out`` with the current counts."""
    cols = rows.columns
    counts = rows.agg(*[F.count_if(qcol(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def null_profile_result(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """One row per column, in table order: column_name, null_check, number_of_nulls."""
    counts = spark.read.parquet(out)
    entries = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                                 F.col(f"_n{i}").cast("long").alias("number_of_nulls"))
                        for i, c in enumerate(columns)])
    rows = counts.select(F.inline(entries))
    return rows.select("column_name", verdict(F.col("number_of_nulls")).alias("null_check"), "number_of_nulls")


def capture_check_stream(captures: DataFrame, out: str, checkpoint: str) -> None:
    """Per capture_id: rows, rows with a url and rows with a navigation entry."""
    keyed_counts_stream(captures, ["capture_id"], out, checkpoint, {
        "n_url": F.count(F.col("url")),
        "n_navigation": F.count(F.col("navigation")),
    })


def capture_check_result(spark: SparkSession, out: str, check: str = "Capture Check",
                         level: str = "Warning") -> DataFrame:
    """The constraint report over every arrived capture: size, url and navigation completeness, unique ids."""
    c = latest_counts(spark, out, ["capture_id"])
    keyed = F.col("capture_id").isNotNull()
    m = c.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("n_url"), F.lit(0)).alias("url"),
        F.coalesce(F.sum("n_navigation"), F.lit(0)).alias("nav"),
        F.coalesce(F.sum(F.when(keyed & (F.col("n") == 1), 1)), F.lit(0)).alias("once"),
        F.coalesce(F.sum(F.when(keyed, F.col("n"))), F.lit(0)).alias("keyed"),
    )

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))

    def entry(i: int, name: str, metric: Column, passed: Column) -> Column:
        return F.struct(F.lit(i).alias("ordinal"), F.lit(name).alias("constraint"), metric.alias("metric_value"),
                        F.coalesce(passed, F.lit(False)).alias("passed"))

    entries = F.array(
        entry(0, "hasSize", F.col("rows").cast("double"), F.col("rows") > 0),
        entry(1, "isComplete(url)", ratio("url", "rows"), ratio("url", "rows") == 1.0),
        entry(2, "isComplete(navigation)", ratio("nav", "rows"), ratio("nav", "rows") == 1.0),
        entry(3, "isUnique(capture_id)", ratio("once", "keyed"), ratio("once", "keyed") == 1.0),
    )
    metrics = m.select(F.inline(entries)).select(
        F.lit(check).alias("check"), F.lit(level).alias("check_level"), "*")
    return report(metrics)
