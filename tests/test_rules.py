"""Rule-driven validation: rule parsing, resolution, and the written suite sections."""

import pytest

from vetting.plans import rules as rule_jobs
from vetting.plans import suite
from vetting.sources.warehouse import Warehouse


def rules_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'rule_id' else 'string'}" for c in suite.RULE_COLUMNS))


def rule(rule_id, kind, **kw):
    return tuple([rule_id, kind] + [kw.get(c) for c in suite.RULE_COLUMNS[2:]])


@pytest.fixture()
def warehouse(spark):
    emp = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "empno int, ename string")
    copy = spark.createDataFrame([(1, "a"), (3, "c")], "empno int, ename string")
    return Warehouse({("hr", "employee"): emp, ("hr_copy", "employee_copy"): copy})


def test_rules_trim_names_ignore_case_and_repeat(spark, warehouse):
    rules = suite.read_rules(rules_df(spark, [
        rule(1, "null", schema_name=" HR ", table_name="Employee "),
        rule(2, "NULL", schema_name="hr", table_name="employee"),
    ]))
    out = suite.null_rules(spark, rules, warehouse).collect()
    assert sorted((r.rule_id, r.column_name, r.number_of_nulls, r.null_check) for r in out) == [
        (1, "empno", 0, "PASS"), (1, "ename", 1, "FAIL"), (2, "empno", 0, "PASS"), (2, "ename", 1, "FAIL")]
    assert {r.table_name for r in out} == {"Employee", "employee"}


def test_duplicate_rule_with_composite_key_and_missing_key(spark, warehouse):
    rules = suite.read_rules(rules_df(spark, [
        rule(1, "duplicate", schema_name="hr", table_name="employee", key_column=" empno , ENAME"),
        rule(2, "duplicate", schema_name="hr", table_name="employee"),
    ]))
    out = {r.rule_id: r for r in suite.duplicate_rules(spark, rules, warehouse).collect()}
    assert (out[1].key_column, out[1].number_of_duplicates, out[1].duplicate_check) == ("empno, ENAME", 2, "FAIL")
    assert (out[2].number_of_duplicates, out[2].duplicate_check) == (None, "FAIL")


def test_reconcile_rule_pairs_lists_by_position_and_resolves_missing_schema(spark, warehouse):
    rules = suite.read_rules(rules_df(spark, [
        rule(5, "reconcile", s_schema_name="hr", s_tb_name="employee", s_col_name="empno, ename",
             t_schema_name=None, t_tb_name="employee_copy", t_col_name=" EMPNO ,ename "),
    ]))
    r = suite.reconcile_rules(spark, rules, warehouse).first()
    assert (r.source, r.target, r.a_minus_b, r.b_minus_a, r.diff_columns) == (
        "hr.employee", "employee_copy", 1, 1, "empno, ename")


def test_unequal_reconcile_lists_are_an_error(spark, warehouse):
    rules = suite.read_rules(rules_df(spark, [
        rule(5, "reconcile", s_schema_name="hr", s_tb_name="employee", s_col_name="empno, ename",
             t_schema_name="hr_copy", t_tb_name="employee_copy", t_col_name="empno"),
    ]))
    with pytest.raises(ValueError):
        suite.reconcile_rules(spark, rules, warehouse)


def test_suite_sections_equal_the_section_jobs(spark, sf001, scratch):
    from vetting.sources.warehouse import read_table

    summary = suite.validation_suite(spark, read_table(spark, sf001, "check_rules"),
                                     Warehouse.from_folder(spark, sf001), scratch, "2026-07-01T12:00:00Z")
    for section, job in [("null_check", rule_jobs.null_rules), ("duplicate_check", rule_jobs.duplicate_rules),
                         ("reconciliation", rule_jobs.reconcile_rules)]:
        written = spark.read.parquet(f"{scratch}/{section}")
        expected = job(spark, sf001)
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    rows = {r.rule_id: r for r in summary.collect()}
    assert len(rows) == 19
    assert rows[1].rows_out == 9 and rows[7].rule_kind == "duplicate"
    assert all(r.verdict == ("FAIL" if r.failed else "PASS") for r in rows.values())


def test_an_unknown_schema_is_an_error(warehouse):
    with pytest.raises(KeyError):
        warehouse.table("sales", "employee")
    assert warehouse.table(None, "employee").count() == 3


def test_three_rule_lists_compared_by_position(spark, sf0001):
    rows = rule_jobs.validation_suite_by_position(spark, sf0001).collect()
    nulls = rule_jobs.null_rules(spark, sf0001).collect()
    found = sorted((r.subject, r.detail, r.failures) for r in rows if r.section == "null_check")
    assert found == sorted((f"{r.schema_name}.{r.table_name}", r.column_name, r.number_of_nulls) for r in nulls)
    compared = rule_jobs.reconcile_rules_positional(spark, sf0001).collect()
    found = sorted((r.subject, r.detail, r.failures) for r in rows if r.section == "reconciliation")
    assert found == sorted([(r.source, r.target, r.a_minus_b) for r in compared] + [(r.target, r.source, r.b_minus_a) for r in compared])
    assert all(r.verdict == ("PASS" if r.failures == 0 else "FAIL") for r in rows)


def test_positional_rules_match_a_brute_force(spark, sf0001):
    """Row i against row i, computed with pandas on the small tables."""
    out = {r.rule_id: r for r in rule_jobs.reconcile_rules_positional(spark, sf0001).collect()}
    emp = spark.read.parquet(f"{sf0001}/employee.parquet").toPandas()
    copy = spark.read.parquet(f"{sf0001}/employee_copy.parquet").toPandas()
    cols = ["empno", "sal"]

    def ordered(df):
        keyed = df[cols].copy()
        return keyed.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)

    a, b = ordered(emp), ordered(copy)
    n = min(len(a), len(b))
    match = [all(not _isnull(a.at[i, c]) and not _isnull(b.at[i, c]) and a.at[i, c] == b.at[i, c] for c in cols)
             for i in range(n)]
    assert out[16].a_minus_b == len(a) - sum(match)
    assert out[16].b_minus_a == len(b) - sum(match)


def _isnull(v):
    import pandas as pd

    return v is None or pd.isna(v)
