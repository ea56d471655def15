"""Repair lists and crosstab changes against plain Python over the same rows."""

from collections import defaultdict
from datetime import UTC, date, datetime

from vetting.operators.dashboards import extract_crosstabs
from vetting.operators.differences import field_differences
from vetting.plans import dashboards, reconciliation


def _text(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")
    return value.isoformat() if isinstance(value, date) else None if value is None else str(value)


def _order(values):
    return sorted(values, key=lambda v: (v is not None, v or ""))


def _expected(source, target):
    sides = [defaultdict(set), defaultdict(set)]
    for held, rows in zip(sides, (source, target)):
        for r in rows:
            for c, v in r.asDict().items():
                held[r.empno, c].add(_text(v))
    found = {k: (_order(sides[0][k] - sides[1][k]), _order(sides[1][k] - sides[0][k])) for k in set(sides[0]) | set(sides[1])}
    found = {k: v for k, v in found.items() if v != ([], [])}
    return {k: v for k, v in found.items() if k[1] == "empno" or (k[0], "empno") not in found}


def _found(df):
    return {(r.empno, r.column_name): (r.source_only, r.target_only) for r in df.collect()}


def test_field_differences_of_the_migrated_table(spark, sf0001):
    source, target = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("employee", "employee_copy"))
    found = _found(reconciliation.field_differences(spark, sf0001))
    assert found and found == _expected(source.collect(), target.collect())
    assert _found(field_differences(target, source, "empno")) == {k: (b, a) for k, (a, b) in found.items()}
    assert field_differences(source, source, "empno").count() == 0


def test_field_differences_of_odd_rows(spark):
    schema = "empno long, ename string"
    source = spark.createDataFrame([(1, None), (1, "b"), (1, "a"), (1, "a"), (2, "x"), (None, "n")], schema)
    target = spark.createDataFrame([(1, "b"), (1, ""), (3, "x")], schema)
    assert _found(field_differences(source, target, "empno")) == {
        (1, "ename"): ([None, "a"], [""]), (2, "empno"): (["2"], []), (3, "empno"): ([], ["3"]), (None, "empno"): ([None], [])}


def test_crosstab_changes_match_the_extracted_rows(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/crosstab_pages.parquet")
    cells, sheets = defaultdict(set), defaultdict(set)
    for r in extract_crosstabs(pages).collect():
        cells[r.page_id].add(tuple(r.cells))
    for r in pages.select("url", "sheet_index", "captured_at", "page_id").collect():
        if r.page_id in cells:
            sheets[r.url, r.sheet_index].add((r.captured_at, r.page_id))
    expected = set()
    for sheet, saved in sheets.items():
        if len(saved) > 1:
            (_, before), (_, last) = sorted(saved)[-2:]
            added, removed = len(cells[last] - cells[before]), len(cells[before] - cells[last])
            expected.add((*sheet, last, before, added, removed, "FAIL" if added or removed else "PASS"))
    assert {tuple(r) for r in dashboards.crosstab_changes(spark, sf001).collect()} == expected != set()
