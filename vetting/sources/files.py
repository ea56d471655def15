"""File readers: CSV (all text or inferred), multi-line JSON arrays and Parquet.

The readers that feed a file comparison turn empty strings into NULL, so a
blank CSV field and a missing JSON value compare alike.  CSV uses standard
quoting: a quote inside a quoted value is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vetting.operators.projection import empty_to_null

# CSV options shared by the reader and the writer: RFC 4180 quoting, blanks
# kept (Spark's writer trims them by default), and timestamps with
# microseconds, so a written file reads back to the same values.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

FORMATS = ("CSV", "JSON", "PARQUET")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = True) -> DataFrame:
    """CSV files with a header row; every column is text unless a schema is given.

    Values may hold line breaks unless ``multi_line`` is off; a large file can
    then be split over many tasks, which otherwise take whole files.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row as text columns, empty strings as NULL."""
    return empty_to_null(read_csv(spark, path))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row and column types inferred by Spark: numbers, dates, timestamps, booleans, else text.

    Inference costs an extra pass over the file; pass a schema to
    :func:`read_csv` when the types are known.
    """
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """A file holding one JSON array of objects spread over many lines, empty strings as NULL.

    Fields become columns in alphabetical order.  A multi-line file cannot be
    split, so each file is read by one task; many files read in parallel.
    """
    return empty_to_null(spark.read.option("multiLine", "true").json(path))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with its own schema, empty strings in text columns as NULL."""
    return empty_to_null(spark.read.parquet(path))


def scan_by_format(spark: SparkSession, path: str, file_type: str) -> DataFrame:
    """Read by a format name that must be exactly 'CSV', 'JSON' or 'PARQUET'."""
    if file_type == "CSV":
        return scan_csv(spark, path)
    if file_type == "JSON":
        return scan_json(spark, path)
    if file_type == "PARQUET":
        return scan_parquet(spark, path)
    raise ValueError(f"unsupported file type {file_type!r}; expected one of {', '.join(FORMATS)}")
