"""Jobs that run the stored rule table (``check_rules``) against the HR warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.operators import suggest
from vetting.plans import REPORT_TS
from vetting.plans import suite
from vetting.session import work_dir
from vetting.sources.warehouse import Warehouse, read_table


def _setup(spark: SparkSession, data_dir: str, kind: str):
    return suite.read_rules(read_table(spark, data_dir, "check_rules"), kind), Warehouse.from_folder(spark, data_dir)


def null_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every null rule: NULL count and verdict per column of the named table."""
    rules, wh = _setup(spark, data_dir, "null")
    return suite.null_rules(spark, rules, wh, REPORT_TS)


def duplicate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every duplicate rule: rows of repeated key groups and a verdict."""
    rules, wh = _setup(spark, data_dir, "duplicate")
    return suite.duplicate_rules(spark, rules, wh, REPORT_TS)


def reconcile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reconcile rule as a set reconciliation of the listed columns."""
    rules, wh = _setup(spark, data_dir, "reconcile")
    return suite.reconcile_rules(spark, rules, wh, REPORT_TS)


def reconcile_rules_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reconcile rule as a row-by-row reconciliation in the order of the listed columns."""
    rules, wh = _setup(spark, data_dir, "reconcile")
    return suite.reconcile_rules_positional(spark, rules, wh, REPORT_TS)


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that the HR tables and the migrated copy keep on at least 95 % of their rows."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return suggest.suggest_rules({name: warehouse.table(*name) for name in warehouse.names()})


def validation_suite_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rules as three separate lists, tables compared row by row; every finding of the written report."""
    rules = read_table(spark, data_dir, "check_rules")
    lists = [rules.filter(F.lower("rule_kind") == kind).drop("rule_id", "rule_kind") for kind in ("null", "duplicate", "reconcile")]
    return suite.validation_suite_by_position(spark, *lists, Warehouse.from_folder(spark, data_dir),
                                              work_dir(spark, "validation"), REPORT_TS)


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rule table: three result sections written to a fresh folder, one summary row per rule."""
    wh = Warehouse.from_folder(spark, data_dir)
    return suite.validation_suite(spark, read_table(spark, data_dir, "check_rules"), wh,
                                  work_dir(spark, "validation"), REPORT_TS)
