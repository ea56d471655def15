"""Rule-driven validation: null, duplicate and reconcile rules over a warehouse.

A rule table (one rule per row) names the tables and columns to check:

* ``null`` rules (``schema_name``, ``table_name``): NULL count and verdict per column;
* ``duplicate`` rules (``schema_name``, ``table_name``, ``key_column``, a
  comma-separated key): rows of repeated key groups and a verdict;
* ``reconcile`` rules (``s_schema_name``, ``s_tb_name``, ``s_col_name``,
  ``t_schema_name``, ``t_tb_name``, ``t_col_name``): set reconciliation of the
  listed columns, paired by position.

The rule table is small configuration and is read on the driver to build one
lazy plan per rule; the tables it names are never collected.  A table named
by several null rules is profiled once, and each section is one unioned plan
run by a single action.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.functions.columns import resolve_names, split_names
from vetting.functions.timestamps import to_utc, ts_literal
from vetting.functions.verdicts import FAIL, PASS, verdict
from vetting.operators import reconcile as rc
from vetting.operators.duplicates import duplicate_total
from vetting.operators.nulls import null_counts
from vetting.operators.tally import align
from vetting.sinks.files import write_report
from vetting.sources.warehouse import Warehouse, label

RULE_COLUMNS = [
    "rule_id", "rule_kind", "schema_name", "table_name", "key_column",
    "s_schema_name", "s_tb_name", "s_col_name", "t_schema_name", "t_tb_name", "t_col_name",
]


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_kind: str
    schema_name: str | None = None
    table_name: str | None = None
    key_column: str | None = None
    s_schema_name: str | None = None
    s_tb_name: str | None = None
    s_col_name: str | None = None
    t_schema_name: str | None = None
    t_tb_name: str | None = None
    t_col_name: str | None = None


def _clean(v: str | None) -> str | None:
    return v.strip() if isinstance(v, str) else v


def read_rules(rules: DataFrame, kind: str | None = None) -> list[Rule]:
    """The rules of a rule table (optionally of one kind), names trimmed, in rule_id order.

    A table that lists one ``kind`` of rules needs no rule_kind column, and
    rules without a rule_id are numbered from 1.
    """
    present = [c for c in RULE_COLUMNS if c in rules.columns]
    out = []
    for number, row in enumerate(rules.select(*present).collect(), 1):
        d = {"rule_id": number, "rule_kind": kind} | {k: _clean(row[k]) for k in present}
        d["rule_kind"] = (d["rule_kind"] or "").lower()
        if kind is None or d["rule_kind"] == kind:
            out.append(Rule(**d))
    return sorted(out, key=lambda r: r.rule_id)


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


NULL_SCHEMA = ("rule_id int, schema_name string, table_name string, column_name string, "
               "null_check string, number_of_nulls bigint, run_date timestamp")
DUP_SCHEMA = ("rule_id int, schema_name string, table_name string, key_column string, "
              "duplicate_check string, number_of_duplicates bigint, run_date timestamp")
REC_SCHEMA = ("rule_id int, source string, target string, a_minus_b bigint, a_minus_b_result string, "
              "b_minus_a bigint, b_minus_a_result string, diff_columns string, run_date timestamp")


def null_rules(spark: SparkSession, rules: list[Rule], warehouse: Warehouse,
               run_ts: datetime | str | None = None) -> DataFrame:
    """One row per null rule and per column of its table, columns in table order."""
    run = ts_literal(to_utc(run_ts))
    profiles: dict[tuple[str, str], DataFrame] = {}
    parts = []
    for r in rules:
        key = ((r.schema_name or "").lower(), (r.table_name or "").lower())
        if key not in profiles:
            profiles[key] = null_counts(warehouse.table(r.schema_name, r.table_name))
        parts.append(profiles[key].select(
            F.lit(r.rule_id).cast("int").alias("rule_id"),
            F.lit(r.schema_name).cast("string").alias("schema_name"),
            F.lit(r.table_name).cast("string").alias("table_name"),
            F.col("column_name"),
            verdict(F.col("number_of_nulls")).alias("null_check"),
            F.col("number_of_nulls"),
            run.alias("run_date"),
        ))
    return _union(parts, spark.createDataFrame([], NULL_SCHEMA))


def duplicate_rules(spark: SparkSession, rules: list[Rule], warehouse: Warehouse,
                    run_ts: datetime | str | None = None) -> DataFrame:
    """One row per duplicate rule.

    A rule without a key cannot be evaluated; it is reported as 'FAIL' with a
    NULL count rather than silently passing or stopping the whole run.
    """
    run = ts_literal(to_utc(run_ts))
    parts = []
    for r in rules:
        head = [F.lit(r.rule_id).cast("int").alias("rule_id"),
                F.lit(r.schema_name).cast("string").alias("schema_name"),
                F.lit(r.table_name).cast("string").alias("table_name")]
        if not r.key_column:
            parts.append(spark.range(1).select(
                *head, F.lit(None).cast("string").alias("key_column"), F.lit(FAIL).alias("duplicate_check"),
                F.lit(None).cast("long").alias("number_of_duplicates"), run.alias("run_date")))
            continue
        df = warehouse.table(r.schema_name, r.table_name)
        keys = resolve_names(df, split_names(r.key_column))
        parts.append(duplicate_total(df, keys).select(
            *head,
            F.lit(", ".join(split_names(r.key_column))).alias("key_column"),
            verdict(F.col("number_of_duplicates")).alias("duplicate_check"),
            F.col("number_of_duplicates"),
            run.alias("run_date"),
        ))
    return _union(parts, spark.createDataFrame([], DUP_SCHEMA))


def _rule_pair(r: Rule, warehouse: Warehouse):
    source = warehouse.table(r.s_schema_name, r.s_tb_name)
    target = warehouse.table(r.t_schema_name, r.t_tb_name)
    s_cols = resolve_names(source, split_names(r.s_col_name))
    t_cols = resolve_names(target, split_names(r.t_col_name))
    return align(source, s_cols, target, t_cols), label(r.s_schema_name, r.s_tb_name), label(r.t_schema_name, r.t_tb_name)


def reconcile_rules(spark: SparkSession, rules: list[Rule], warehouse: Warehouse,
                    run_ts: datetime | str | None = None) -> DataFrame:
    """One set-reconciliation row per reconcile rule."""
    ts = to_utc(run_ts)
    parts = []
    for r in rules:
        pair, s_label, t_label = _rule_pair(r, warehouse)
        parts.append(rc.reconcile(pair, s_label, t_label, ts).select(
            F.lit(r.rule_id).cast("int").alias("rule_id"), *rc.RESULT_COLUMNS))
    return _union(parts, spark.createDataFrame([], REC_SCHEMA))


def reconcile_rules_positional(spark: SparkSession, rules: list[Rule], warehouse: Warehouse,
                               run_ts: datetime | str | None = None) -> DataFrame:
    """One positional-reconciliation row per reconcile rule, ordered by the listed columns."""
    ts = to_utc(run_ts)
    parts = []
    for r in rules:
        pair, s_label, t_label = _rule_pair(r, warehouse)
        parts.append(rc.reconcile_by_position(pair, pair.columns[:1], s_label, t_label, False, ts).select(
            F.lit(r.rule_id).cast("int").alias("rule_id"), *rc.RESULT_COLUMNS))
    return _union(parts, spark.createDataFrame([], REC_SCHEMA))


def _findings(section: str, subject: Column, detail: Column, failures: str) -> list[Column]:
    count = F.col(failures)
    return [F.lit(section).alias("section"), subject.alias("subject"), detail.alias("detail"), count.alias("failures"),
            F.when(count == 0, PASS).otherwise(FAIL).alias("verdict"), F.col("run_date")]


def validation_suite_by_position(spark: SparkSession, null_list: DataFrame, duplicate_list: DataFrame,
                                 reconcile_list: DataFrame, warehouse: Warehouse, folder: str,
                                 run_ts: datetime | str | None = None) -> DataFrame:
    """Run three lists of rules, comparing tables row by row, and write one section per list under ``folder``.

    The lists have the columns of their kind of rule and need no rule_id or
    rule_kind.  Returns every finding as ``section``, ``subject`` (the table),
    ``detail`` (the column, the key or the other table), ``failures``,
    ``verdict`` and ``run_date``; a reconcile rule gives one for each side.
    """
    ts = to_utc(run_ts)
    sections = {
        "null_check": null_rules(spark, read_rules(null_list, "null"), warehouse, ts),
        "duplicate_check": duplicate_rules(spark, read_rules(duplicate_list, "duplicate"), warehouse, ts),
        "reconciliation": reconcile_rules_positional(spark, read_rules(reconcile_list, "reconcile"), warehouse, ts),
    }
    write_report(sections, folder)
    nulls, duplicates, compared = (spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in sections)
    table = F.concat_ws(".", F.nullif(F.col("schema_name"), F.lit("")), F.col("table_name"))
    source, target = F.col("source"), F.col("target")
    return (nulls.select(*_findings("null_check", table, F.col("column_name"), "number_of_nulls"))
            .unionByName(duplicates.select(*_findings("duplicate_check", table, F.col("key_column"), "number_of_duplicates")))
            .unionByName(compared.select(*_findings("reconciliation", source, target, "a_minus_b")))
            .unionByName(compared.select(*_findings("reconciliation", target, source, "b_minus_a"))))


def validation_suite(spark: SparkSession, rules_table: DataFrame, warehouse: Warehouse, folder: str,
                     run_ts: datetime | str | None = None) -> DataFrame:
    """Run every rule, write the three result sections under ``folder``, and summarise each rule.

    All rows share one run timestamp.  Returns one row per evaluated rule:
    ``rule_id``, ``rule_kind``, ``rows_out`` (rows the rule adds to its
    section), ``failed`` (those rows with a FAIL verdict), ``verdict`` and
    ``run_date``.  Rules of other kinds are ignored.
    """
    ts = to_utc(run_ts)
    rules = read_rules(rules_table)
    by_kind = {k: [r for r in rules if r.rule_kind == k] for k in ("null", "duplicate", "reconcile")}
    sections = {
        "null_check": null_rules(spark, by_kind["null"], warehouse, ts),
        "duplicate_check": duplicate_rules(spark, by_kind["duplicate"], warehouse, ts),
        "reconciliation": reconcile_rules(spark, by_kind["reconcile"], warehouse, ts),
    }
    write_report(sections, folder)
    base = folder.rstrip("/")
    nulls = spark.read.parquet(f"{base}/null_check").groupBy("rule_id").agg(
        F.lit("null").alias("rule_kind"), F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("null_check") == FAIL).alias("failed"))
    dups = spark.read.parquet(f"{base}/duplicate_check").select(
        "rule_id", F.lit("duplicate").alias("rule_kind"), F.lit(1).cast("long").alias("rows_out"),
        F.when(F.col("duplicate_check") == FAIL, 1).otherwise(0).cast("long").alias("failed"))
    recs = spark.read.parquet(f"{base}/reconciliation").select(
        "rule_id", F.lit("reconcile").alias("rule_kind"), F.lit(1).cast("long").alias("rows_out"),
        F.when((F.col("a_minus_b_result") == FAIL) | (F.col("b_minus_a_result") == FAIL), 1)
        .otherwise(0).cast("long").alias("failed"))
    summary = nulls.unionByName(dups).unionByName(recs)
    return summary.select(
        F.col("rule_id").cast("int"), "rule_kind", F.col("rows_out").cast("long"), F.col("failed").cast("long"),
        verdict(F.col("failed")).alias("verdict"), ts_literal(ts).alias("run_date"))
