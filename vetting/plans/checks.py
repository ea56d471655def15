"""Jobs for single-table checks and two-sided comparisons over the HR warehouse and its exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.operators import compare as cmp
from vetting.operators import dependencies
from vetting.operators import duplicates as dup
from vetting.operators import freshness as fresh
from vetting.operators import hierarchy
from vetting.operators import nulls
from vetting.operators import projection as proj
from vetting.operators import reconcile as rc
from vetting.operators import variants
from vetting.operators.tally import align_by_name
from vetting.plans import REPORT_TS
from vetting.session import work_dir
from vetting.sinks import tables
from vetting.sinks.files import write_report
from vetting.sources.warehouse import Warehouse, read_table

# The HR export names its key emp_no in the CSV and employee_id in the JSON.
STAFF_RENAME = {"emp_no": "employee_id"}
STAFF_KEY = ["emp_no"]


def null_check_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in hr.employee.bonus, with a verdict."""
    emp = read_table(spark, data_dir, "employee")
    return nulls.null_check_column(emp, "hr", "employee", "bonus", REPORT_TS)


def null_check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in every column of the migrated copy, with verdicts."""
    copy = read_table(spark, data_dir, "employee_copy")
    return nulls.null_check_table(copy, "hr_copy", "employee_copy", REPORT_TS)


def null_profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of every table (and view) in the hr namespace."""
    Warehouse.from_folder(spark, data_dir).register(spark)
    names = [r.table_name for r in tables.list_tables(spark, "hr").collect()]
    profile = nulls.null_profile({n: spark.table(f"hr.{n}") for n in names})
    return profile.select("table_name", "column_name", "number_of_nulls")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, empty strings, approximate distinct values, min and max of every employee column."""
    return nulls.column_profile(read_table(spark, data_dir, "employee"), "hr.employee")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee numbers held by more than one employee row."""
    return dup.duplicate_keys(read_table(spark, data_dir, "employee"), ["empno"])


def latest_employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One employee row per empno, the latest loaded_at version, with the number of versions loaded."""
    return dup.latest_versions(read_table(spark, data_dir, "employee"), ["empno"], "loaded_at")


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether empno is unique in hr.bonus."""
    return dup.duplicate_check(read_table(spark, data_dir, "bonus"), "hr", "bonus", ["empno"], REPORT_TS)


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with a NULL in any column."""
    return nulls.rows_with_nulls(read_table(spark, data_dir, "employee"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with no missing value."""
    return nulls.drop_incomplete_rows(read_table(spark, data_dir, "employee"))


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV-read HR export with empty strings as NULL."""
    return proj.empty_to_null(read_table(spark, data_dir, "staff_csv"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee projected on a rule-style column list, ' sal, empno ,ename'."""
    return proj.project_columns(read_table(spark, data_dir, "employee"), " sal, empno ,ename")


def bounded_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 10,000 employee rows for a downstream extract."""
    return proj.bounded_extract(read_table(spark, data_dir, "employee"), 10_000)


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the account table, identifiers included."""
    return proj.numeric_columns(read_table(spark, data_dir, "account_profile"))


# Tables with a load timestamp, and the time that their freshness is judged at.
LOAD_TIMES = {"employee": "loaded_at", "employee_copy": "loaded_at", "page_loads": "received_at"}
FRESH_AT = "2026-07-01T00:00:00Z"


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every table with a load timestamp got a row within the last day."""
    out = None
    for table, column in LOAD_TIMES.items():
        row = fresh.freshness_check(read_table(spark, data_dir, table), table, column, FRESH_AT)
        out = row if out is None else out.unionByName(row)
    return out


def value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values of the HR and account tables that differ from a more frequent one only in case or white space."""
    return variants.value_variants({t: read_table(spark, data_dir, t) for t in ("employee", "department", "staff_csv", "account_profile")})


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of employee columns that nearly always determine another one."""
    return dependencies.column_dependencies(read_table(spark, data_dir, "employee"))


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's chain of managers: where it ends, and whether it loops or leads to an unknown number."""
    return hierarchy.reporting_lines(read_table(spark, data_dir, "employee"), "empno", "manager_id", "loaded_at")


def pair_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether either HR export holds a NULL, as stored."""
    return cmp.pair_null_check(read_table(spark, data_dir, "staff_csv"), read_table(spark, data_dir, "staff_json"))


def pair_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether empno is unique within the employee table and within its copy."""
    return cmp.pair_duplicate_check(read_table(spark, data_dir, "employee"),
                                    read_table(spark, data_dir, "employee_copy"), ["empno"])


def compare_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four verdicts of the HR export read from CSV against the same export read from JSON."""
    return cmp.compare_files(read_table(spark, data_dir, "staff_csv"), read_table(spark, data_dir, "staff_json"),
                             STAFF_KEY, STAFF_RENAME)


def reconcile_staff_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set reconciliation of the CSV export against the JSON export, columns paired by name."""
    csv = proj.empty_to_null(read_table(spark, data_dir, "staff_csv"))
    js = proj.empty_to_null(read_table(spark, data_dir, "staff_json"))
    return rc.reconcile(align_by_name(csv, js, STAFF_RENAME), "staff_csv", "staff_json", REPORT_TS)


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL checks of three tables and a duplicate check, stacked by column name."""
    wh = Warehouse.from_folder(spark, data_dir)
    parts = [
        nulls.null_check_table(wh.table("hr", "employee"), "hr", "employee", REPORT_TS),
        nulls.null_check_table(wh.table("hr_copy", "employee_copy"), "hr_copy", "employee_copy", REPORT_TS),
        nulls.null_check_table(wh.table("hr", "department"), "hr", "department", REPORT_TS),
        dup.duplicate_check(wh.table("hr", "employee"), "hr", "employee", ["empno"], REPORT_TS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# Relations of the HR warehouse: (child table, child key, parent table, parent key).
HR_RELATIONS = [
    ("employee", "deptno", "department", "deptno"),
    ("employee", "manager_id", "employee", "empno"),
    ("department", "manager_id", "employee", "empno"),
    ("bonus", "empno", "employee", "empno"),
]


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys of the HR warehouse without a parent row, one row per relation."""
    from vetting.operators.integrity import integrity_check

    wh = Warehouse.from_folder(spark, data_dir)
    parts = [integrity_check(wh.table(None, c), f"hr.{c}", ck, wh.table(None, p), f"hr.{p}", pk)
             for c, ck, p, pk in HR_RELATIONS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def salary_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per salary grade, by a range lookup of sal in salgrade's inclusive bands.

    ``grade`` is NULL for salaries in no band (zero salaries, for example);
    employees without a salary are left out.
    """
    from vetting.operators.bands import assign_bands, band_report

    emp = read_table(spark, data_dir, "employee")
    banded = assign_bands(emp, "sal", read_table(spark, data_dir, "salgrade"), "min_sal", "max_sal", "grade")
    report = band_report(emp, "sal", banded)
    return report.select(F.col("band").alias("grade"), F.col("rows").alias("employees"),
                         F.col("min_value").alias("min_sal"), F.col("max_value").alias("max_sal"))


def report_sections(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three sections of an employee validation report."""
    wh = Warehouse.from_folder(spark, data_dir)
    emp, copy = wh.table("hr", "employee"), wh.table("hr_copy", "employee_copy")
    return {
        "null_check": nulls.null_check_table(emp, "hr", "employee", REPORT_TS),
        "duplicate_check": dup.duplicate_check(emp, "hr", "employee", ["empno"], REPORT_TS),
        "reconciliation": rc.reconcile(align_by_name(emp, copy), "hr.employee", "hr_copy.employee_copy", REPORT_TS),
    }


def write_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee report sections to a fresh report folder and list what was written."""
    out = write_report(report_sections(spark, data_dir), work_dir(spark, "report"))
    return out.select("section", F.col("rows").cast("long"))
