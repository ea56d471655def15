"""Writers: CSV datasets, report sections, published datasets and append-only histories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.sources.files import CSV_OPTIONS


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV dataset with a header row, replacing whatever was at ``path``.

    Standard quoting (values holding a comma, quote or newline are quoted,
    inner quotes doubled), NULL as an empty field, dates as yyyy-MM-dd and
    timestamps with microseconds.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").csv(path)


def write_report(sections: Mapping[str, DataFrame], folder: str, file_format: str = "parquet") -> DataFrame:
    """Write each named result section as its own dataset under ``folder``, replacing earlier ones.

    The sections are independent jobs, so they are submitted together from
    threads and share the cluster instead of running one after another.
    Returns one row per section with the number of rows written, counted from
    what was written rather than by re-running the checks.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not sections:
        raise ValueError("no sections to write")
    base = folder.rstrip("/")

    def write(item):
        name, df = item
        df.write.mode("overwrite").format(file_format).save(f"{base}/{name}")

    with ThreadPoolExecutor(max_workers=len(sections)) as pool:
        list(pool.map(write, sections.items()))
    spark: SparkSession = next(iter(sections.values())).sparkSession
    counts = [spark.read.format(file_format).load(f"{base}/{name}").agg(
        F.lit(name).alias("section"), F.count(F.lit(1)).alias("rows")) for name in sections]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_dataset(df: DataFrame, uri: str, file_format: str = "parquet") -> None:
    """Write a dataset to any Hadoop file-system URI, replacing what was there."""
    df.write.mode("overwrite").format(file_format).save(uri)


def append_history(records: DataFrame, path: str, partition_by: str = "run_day") -> None:
    """Append records to a partitioned history, creating it when absent; nothing is rewritten or removed.

    The ``rebalance`` hint lets adaptive execution split a day holding most of
    a batch across several tasks and merge small days, so each day gets a few
    well-sized files instead of one file per task or one overloaded task.
    """
    records.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
