"""Text values that differ from a more frequent one only in case or white space."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol
from vetting.session import checkpointed

SPACE = r"(?U)\s+"


def value_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value of the text columns of ``tables`` that is a variant of a more frequent value of its column.

    Values are variants of each other if they are equal in lower case, without
    outer white space and with one space for every inner run of it; no-break
    spaces and line breaks are white space.  Of them the value on the most rows
    is the main one, the first by code point if several are.  Returns
    ``table_name``, ``column_name``, ``value``, ``row_count``, ``main_value`` and
    ``main_row_count`` for each other value.  NULLs and values of nothing but
    white space are left out.
    """
    def cells(table: str, df: DataFrame) -> DataFrame:
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).alias("value")) for c in text])
        return df.select(F.lit(table).alias("table_name"), F.explode(values.cast("array<struct<column_name:string,value:string>>")).alias("cell")).select("table_name", "cell.*")

    every = reduce(DataFrame.unionByName, [cells(name, df) for name, df in tables.items()])
    counts = every.where("value is not null").groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    form = F.lower(F.trim(F.regexp_replace("value", SPACE, " ")))
    counts = checkpointed(counts.withColumn("form", form).where("form <> ''"))
    group = ["table_name", "column_name", "form"]
    main = counts.groupBy(*group).agg(F.count(F.lit(1)).alias("values"), F.min(F.struct((-F.col("row_count")).alias("order"), "value")).alias("main"))
    main = main.where("values > 1").select(*group, F.col("main.value").alias("main_value"), (-F.col("main.order")).alias("main_row_count"))
    return counts.join(main, group).where("value <> main_value").select("table_name", "column_name", "value", "row_count", "main_value", "main_row_count")
