"""Rules that a set of tables nearly keeps already, as a start for a rule list.

One grouping counts every value of every column.  From these counts follow the
share of rows with a value, the share of rows whose value is theirs alone, and,
from a second grouping by value over all columns at once, how much of each
column occurs in each unique one.  No pair of columns is joined on its own, and
the tables are read once however many columns there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol
from vetting.operators.tally import value_text
from vetting.session import checkpointed

COLUMNS = ["rule_kind", "schema_name", "table_name", "column_name", "t_schema_name", "t_table_name", "t_column_name", "share"]

_KINDS = {T.ByteType: "whole number", T.ShortType: "whole number", T.IntegerType: "whole number", T.LongType: "whole number",
          T.StringType: "text", T.DateType: "date", T.TimestampType: "timestamp"}


def _value_counts(tables: list[tuple[DataFrame, list[int]]]) -> DataFrame:
    """``column`` (its number), ``value`` (as text, NULL included) and ``n``, the rows with it."""
    cells = None
    for df, numbers in tables:
        values = [f"named_struct('column', {n}, 'value', {value_text(f.name, f.dataType)})" for n, f in zip(numbers, df.schema.fields)]
        part = df.select(F.explode(F.expr(f"array({', '.join(values)})")).alias("cell")).select("cell.*")
        cells = part if cells is None else cells.unionByName(part)
    return cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def suggest_rules(tables: Mapping[tuple[str, str], DataFrame], least_share: float = 0.95) -> DataFrame:
    """Propose null, duplicate and reconcile rules for ``tables``, by (schema, table) name, with the share of rows that keep them.

    ``null``: a column has a value.  ``duplicate``: a column's value is on no
    other row, NULL counting as a value.  ``reconcile``: a column's value occurs
    in another column with a proposed duplicate rule and the same kind of value
    (whole number, text, date or timestamp), NULLs left out.  Only rules with a
    share of at least ``least_share`` are returned.  Values compare exactly.
    Arrays, maps and structs get no rules.
    """
    spark = next(iter(tables.values())).sparkSession
    names, kinds, parts = [], [], []
    for (schema, table), df in tables.items():
        fields = [f for f in df.schema.fields if value_text(f.name, f.dataType) is not None]
        if fields:
            parts.append((df.select(*[qcol(f.name) for f in fields]), list(range(len(names), len(names) + len(fields)))))
            names += [(schema, table, f.name) for f in fields]
            kinds += [_KINDS.get(type(f.dataType)) for f in fields]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in COLUMNS[:-1]) + ", share double")

    counts = checkpointed(_value_counts(parts))
    filled = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    alone = F.sum(F.when(F.col("n") == 1, 1).otherwise(0))
    # One row per column.
    columns = {r["column"]: r for r in counts.groupBy("column").agg(F.sum("n").alias("rows"), filled.alias("filled"), alone.alias("alone")).collect()}
    found = [("null", c, None, r["filled"] / r["rows"]) for c, r in columns.items()]
    found += [("duplicate", c, None, r["alone"] / r["rows"]) for c, r in columns.items()]

    unique = [c for c, r in columns.items() if kinds[c] and r["alone"] / r["rows"] >= least_share]
    kind = F.get(F.lit(kinds), F.col("column"))
    holders = (counts.where(F.col("value").isNotNull()).withColumn("kind", kind).where(F.col("kind").isNotNull())
               .groupBy("kind", "value").agg(F.collect_list(F.struct("column", "n")).alias("holders")).where(F.size("holders") > 1))
    # A value has at most one holder per column, so these arrays are no longer than the list of columns.
    targets = F.array_intersect(F.col("holders")["column"], F.lit(unique).cast("array<int>"))
    pairs = (holders.select("holders", F.explode(targets).alias("target")).select("target", F.explode("holders").alias("h"))
             .where("h.column <> target").groupBy("h.column", "target").agg(F.sum("h.n").alias("n")))
    found += [("reconcile", r["column"], r["target"], r["n"] / columns[r["column"]]["filled"]) for r in pairs.collect()]

    rules = [(kind, *names[c], *(("", "", "") if t is None else names[t]), share) for kind, c, t, share in found if share >= least_share]
    return spark.createDataFrame(rules, ", ".join(f"{c} string" for c in COLUMNS[:-1]) + ", share double")
