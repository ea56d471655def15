"""Jobs that reconcile the HR warehouse table with its migrated copy.

The migration copied ``hr.employee`` to ``hr_copy.employee_copy``.  These jobs
answer: did every row arrive intact, and if not, which columns changed?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetting.operators import differences
from vetting.operators import drift
from vetting.operators import reconcile as rc
from vetting.operators.renumbered import match_new_keys
from vetting.operators.tally import align_by_name
from vetting.plans import REPORT_TS
from vetting.sources.warehouse import Warehouse, read_table


def _employee_pair(spark: SparkSession, data_dir: str):
    wh = Warehouse.from_folder(spark, data_dir)
    return align_by_name(wh.table("hr", "employee"), wh.table("hr_copy", "employee_copy"))


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set reconciliation of hr.employee against hr_copy.employee_copy, all columns by name."""
    return rc.reconcile(_employee_pair(spark, data_dir), "hr.employee", "hr_copy.employee_copy", REPORT_TS)


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee columns whose sets of distinct values differ after the migration."""
    return rc.diff_columns(_employee_pair(spark, data_dir))


def source_minus_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employee rows that the migrated copy lacks."""
    return rc.source_minus_target(_employee_pair(spark, data_dir))


def record_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether both tables hold the same number of distinct rows."""
    return rc.record_count_check(_employee_pair(spark, data_dir))


def reconcile_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set reconciliation after each side keeps only its latest version per empno.

    Re-loaded rows and superseded versions then no longer count as drift, so
    what remains is what the migration itself changed or lost.
    """
    from vetting.operators.duplicates import latest_versions

    wh = Warehouse.from_folder(spark, data_dir)
    source = latest_versions(wh.table("hr", "employee"), ["empno"], "loaded_at").drop("versions")
    target = latest_versions(wh.table("hr_copy", "employee_copy"), ["empno"], "loaded_at").drop("versions")
    return rc.reconcile(align_by_name(source, target), "hr.employee", "hr_copy.employee_copy", REPORT_TS)


def reconcile_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-by-row reconciliation in empno order, NULLs never matching."""
    return rc.reconcile_by_position(
        _employee_pair(spark, data_dir), ["empno"], "hr.employee", "hr_copy.employee_copy",
        null_safe=False, run_ts=REPORT_TS,
    )


def field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields to repair after the migration: per employee and column, the values that only one table holds."""
    wh = Warehouse.from_folder(spark, data_dir)
    return differences.field_differences(wh.table("hr", "employee"), wh.table("hr_copy", "employee_copy"), "empno")


#: Fields that an employee keeps when the number changes, those with the most different values first.
STABLE_FIELDS = ["sal", "doj", "bonus", "manager_id", "deptno", "job"]


def renumbered_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee behind each number that only the migrated copy has."""
    return match_new_keys(read_table(spark, data_dir, "employee"), read_table(spark, data_dir, "employee_copy"), "empno", "ename", STABLE_FIELDS)


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each employee column's distribution has moved in the migrated copy."""
    return drift.column_drift(read_table(spark, data_dir, "employee"), read_table(spark, data_dir, "employee_copy"))
