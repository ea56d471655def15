"""File access from Python code on executors, for formats that Spark's own writers cannot produce.

A path without a scheme means the session's default file system to Spark but a
task's own disk to Python.  ``qualified`` therefore resolves every path once,
where the job is built, and tasks only ever see full URIs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, resolved against the session's default file system as Spark's writers do."""
    if "://" in path or path.startswith("file:"):
        return path
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    target = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return target.makeQualified(hadoop_path).toString()


def filesystem(uri: str):
    """The pyarrow file system of a full URI and the path inside it."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    raise ValueError(f"{uri!r} has no scheme; resolve it with qualified() first")
