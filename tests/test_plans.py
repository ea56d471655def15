"""Physical plan shapes that matter at scale."""

from vetting.plans import accounts, checks, dashboards, reconciliation


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checks_run_without_python(spark, sf0001):
    for job in (reconciliation.reconcile_tables, checks.null_check_table, checks.duplicate_check,
                checks.compare_files, accounts.assemble_features, dashboards.page_load_report,
                dashboards.extract_crosstabs, accounts.verify_constraints):
        p = plan(job(spark, sf0001))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__


def test_projections_are_pruned_at_the_scan(spark, sf0001):
    p = plan(checks.project_columns(spark, sf0001))
    assert "ReadSchema: struct<empno:bigint,ename:string,sal:int>" in p


def test_reconciliation_reads_each_table_once(spark, sf0001):
    p = plan(reconciliation.reconcile_tables(spark, sf0001))
    assert p.count("FileScan") == 2


def test_rows_with_nulls_pushes_its_filter(spark, sf0001):
    p = plan(checks.rows_with_nulls(spark, sf0001))
    assert "PushedFilters: [Or(" in p


def static_plan(spark, build):
    """The physical plan before adaptive re-planning, so exchanges and joins are as written."""
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return plan(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_reconciliation_shuffles_twice_with_partial_aggregation(spark, sf0001):
    p = static_plan(spark, lambda: reconciliation.reconcile_tables(spark, sf0001))
    assert p.count("Exchange hashpartitioning") == 2
    assert p.count("partial_sum") >= 1 and "partial_max" in p


def test_latest_pages_are_chosen_without_their_html(spark, sf0001):
    from vetting.operators.dashboards import latest_pages

    pages = spark.read.parquet(f"{sf0001}/crosstab_pages.parquet")
    p = static_plan(spark, lambda: latest_pages(pages))
    scans = [line for line in p.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and sum("html" in scan for scan in scans) == 1


def test_band_lookup_avoids_nested_loops(spark, sf0001):
    p = static_plan(spark, lambda: checks.salary_band_check(spark, sf0001))
    assert "NestedLoop" not in p and "BroadcastHashJoin" in p


def test_forest_scoring_is_one_vectorised_python_step(spark, sf0001):
    from vetting.plans import anomaly

    model = anomaly.account_forest().fit(accounts.accounts(spark, sf0001))
    p = plan(model.transform(accounts.accounts(spark, sf0001)))
    assert p.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in p


def test_positional_numbering_sorts_both_sides_once(spark, sf0001, monkeypatch):
    from vetting.operators import reconcile as rc
    from vetting.operators.tally import align_by_name

    frozen = []

    def counting(df):
        frozen.append(plan(df))
        return df.checkpoint(eager=True)

    monkeypatch.setattr(rc, "checkpointed", counting)
    emp = spark.read.parquet(f"{sf0001}/employee.parquet")
    copy = spark.read.parquet(f"{sf0001}/employee_copy.parquet")
    rc.reconcile_by_position(align_by_name(emp, copy), ["empno"], "s", "t").collect()
    assert len(frozen) == 1 and "rangepartitioning(_side" in frozen[0]


def test_column_profile_is_one_scan_without_python(spark, sf0001):
    p = static_plan(spark, lambda: checks.column_profile(spark, sf0001))
    assert p.count("FileScan") == 1 and "EvalPython" not in p


def test_only_differing_employees_are_split_into_fields(spark, sf0001):
    """Without differences no value of a single column reaches a shuffle."""
    from vetting.operators.differences import field_differences

    source = spark.read.parquet(f"{sf0001}/employee.parquet")
    found = field_differences(source, source, "empno")
    assert found.count() == 0
    p = static_plan(spark, lambda: field_differences(source, source, "empno"))
    assert p.index("Generate explode") < p.index("LeftSemi")
