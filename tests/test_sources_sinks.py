"""Readers and writers: round trips through each format, the database, the catalog and the history."""

import uuid

import pytest

from vetting.operators import dashboards as db
from vetting.sinks import files as sinks
from vetting.sinks import tables
from vetting.sources import files
from vetting.sources.warehouse import Warehouse

TRICKY = [("1", "a,b", 'say "hi"'), ("2", "line\nbreak", "  padded  "), ("3", "", None), ("4", " - ", "tab\there")]


def test_csv_round_trip_keeps_quotes_blanks_and_newlines(spark, scratch):
    df = spark.createDataFrame(TRICKY, "id string, a string, b string")
    sinks.write_csv(df, scratch)
    back = files.scan_csv(spark, scratch)
    expected = [(i, a or None, b or None) for i, a, b in TRICKY]
    assert sorted(back.collect()) == sorted(expected)


def test_csv_overwrite_replaces_earlier_data(spark, scratch):
    spark.range(3).write.parquet(scratch)
    sinks.write_csv(spark.createDataFrame([("x",)], "c string"), scratch)
    assert files.read_csv(spark, scratch).collect() == [("x",)]


def test_inferred_csv_types(spark, scratch):
    df = spark.createDataFrame([(1, 0.5, "a"), (2, 1e-7, "b")], "i int, d double, s string")
    sinks.write_csv(df, scratch)
    back = files.scan_csv_inferred(spark, scratch)
    assert back.dtypes == [("i", "int"), ("d", "double"), ("s", "string")]
    assert sorted(back.collect()) == sorted(df.collect())


def test_multiline_json_array(spark, scratch, tmp_path):
    path = tmp_path / "rows.json"
    path.write_text('[\n {"b": "", "a": 1},\n {"b": "x", "a": null}\n]\n')
    df = files.scan_json(spark, str(path))
    assert df.columns == ["a", "b"] and dict(df.dtypes)["a"] == "bigint"
    assert sorted(df.collect(), key=str) == sorted([(1, None), (None, "x")], key=str)


def test_format_names_are_exact(spark, tmp_path):
    path = tmp_path / "p"
    spark.createDataFrame([("a", "")], "x string, y string").write.parquet(str(path))
    assert files.scan_by_format(spark, str(path), "PARQUET").collect() == [("a", None)]
    for bad in ("csv", "XML", None):
        with pytest.raises(ValueError):
            files.scan_by_format(spark, str(path), bad)


def test_catalog_create_load_truncate_and_list(spark, sf0001, scratch):
    ns = f"t{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns}")
    rows = spark.read.parquet(f"{sf0001}/department.parquet")
    name = f"{ns}.dept"
    tables.create_table(spark, name, rows, key=["deptno"], location=scratch)
    tables.load_table(spark, name, rows)
    tables.load_table(spark, name, rows)
    assert spark.table(name).count() == 2 * rows.count()
    assert tables.declared_key(spark, name) == ["deptno"]
    tables.truncate_table(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).schema == rows.schema
    tables.truncate_table(spark, name)
    assert [r.table_name for r in tables.list_tables(spark, ns).collect()] == ["dept"]
    assert [r.column_name for r in tables.list_columns(spark, name).orderBy("ordinal").collect()] == rows.columns


def test_warehouse_views_are_listed_per_namespace(spark, sf0001):
    Warehouse.from_folder(spark, sf0001).register(spark)
    assert sorted(r.table_name for r in tables.list_tables(spark, "hr").collect()
                  if not r.table_name.endswith("_loaded")) == ["bonus", "department", "employee", "salgrade"]
    assert [r.table_name for r in tables.list_tables(spark, "hr_copy").collect()] == ["employee_copy"]


def test_history_appends_double_rows_and_partition_by_day(spark, sf0001, scratch):
    loads = spark.read.parquet(f"{sf0001}/page_loads.parquet")
    records = db.history_records(loads)
    sinks.append_history(records, scratch)
    sinks.append_history(records, scratch)
    back = spark.read.parquet(scratch)
    assert back.count() == 2 * loads.count()
    import os

    assert any(d.startswith("run_day=") for d in os.listdir(scratch))


def test_report_sections_read_back_exactly(spark, scratch):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,), (3,)], "n int")
    out = {r.section: r.rows for r in sinks.write_report({"a": a, "b": b}, scratch).collect()}
    assert out == {"a": 1, "b": 2}
    assert spark.read.parquet(f"{scratch}/b").orderBy("n").collect() == b.collect()
