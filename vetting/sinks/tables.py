"""Catalog tables: create, load, truncate and list.

Keys are declared, not enforced: a table records its key as a table property
and the duplicate check reports repeated keys after a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_PROPERTY = "vetting.declared_key"


def _quote(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def create_table(spark: SparkSession, name: str, like: DataFrame, key: list[str] | None = None,
                 location: str | None = None) -> None:
    """Create an empty typed Parquet table with the columns and types of ``like``; it must not exist yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    props = f" TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(key)}')" if key else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet{loc}{props}")


def load_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows to an existing table, matching columns by name."""
    columns = spark.table(name).columns
    rows.select(*columns).write.insertInto(name)


def declared_key(spark: SparkSession, name: str) -> list[str]:
    """The key recorded when the table was created, or [] if none."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}
    value = props.get(KEY_PROPERTY, "")
    return [k for k in value.split(",") if k]


def drop_created_table(spark: SparkSession, name: str) -> None:
    """Remove the catalog entry of a table this job created over its own location; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row of a table and keep its definition.

    Spark truncates managed tables only; a table over an external location is
    emptied by overwriting it with no rows, which keeps its schema and properties.
    """
    if spark.catalog.getTable(name).tableType == "EXTERNAL":
        empty = spark.createDataFrame([], spark.table(name).schema)
        empty.write.insertInto(name, overwrite=True)
    else:
        spark.sql(f"TRUNCATE TABLE {_quote(name)}")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables and views of a namespace, one row each with ``namespace`` and ``table_name``."""
    shown = spark.sql(f"SHOW TABLES IN {_quote(namespace)}")
    return shown.filter(~F.col("isTemporary")).select(
        F.lit(namespace).alias("namespace"), F.col("tableName").alias("table_name"))


def list_columns(spark: SparkSession, name: str) -> DataFrame:
    """Column names of a table in stored order, with their 1-based ``ordinal``."""
    fields = spark.table(name).schema.fields
    return spark.createDataFrame([(i + 1, f.name) for i, f in enumerate(fields)], "ordinal int, column_name string")


def table_size(spark: SparkSession, name: str) -> DataFrame:
    """One row with the table's row count as ``rows``."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
