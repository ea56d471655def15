"""Variants of text values and chains of managers, against plain Python."""

from collections import Counter, defaultdict

import pytest

from vetting.operators.hierarchy import reporting_lines
from vetting.operators.variants import value_variants
from vetting.plans import checks


def variants(tables):
    groups = defaultdict(Counter)
    for name, df in tables.items():
        text = [c for c, t in df.dtypes if t == "string"]
        for row in df.collect():
            for c in text:
                form = " ".join((row[c] or "").split()).lower()
                if form:
                    groups[name, c, form][row[c]] += 1
    out = set()
    for (name, column, _), counts in groups.items():
        main = min(counts, key=lambda v: (-counts[v], v.encode()))
        out |= {(name, column, v, n, main, counts[main]) for v, n in counts.items() if v != main}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variants_match_plain_python(spark, data_root, folder):
    tables = {t: spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("employee", "department", "staff_csv", "account_profile")}
    found = checks.value_variants(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in found} == variants(tables) and len(found) == len(set(found))


def test_kinds_of_white_space(spark):
    """Made up: no-break spaces, tabs and line ends; accents and punctuation matter; a table without text."""
    values = ["New York", "New York", "new york ", "NEW \t YORK", "\nNew York", "New-York", "Néw York", " ", " ", None, ""]
    tables = {"t": spark.createDataFrame([(v, 1) for v in values], "city string, n int"), "numbers": spark.createDataFrame([(1,)], "n int")}
    assert {(r.value, r.main_value, r.main_row_count) for r in value_variants(tables).collect()} == {
        (v, "New York", 2) for v in ("new york ", "NEW \t YORK", "\nNew York")}


def followed(rows):
    """Each chain walked step by step."""
    latest = {}
    for r in rows:
        order = (r.loaded_at, r.manager_id is not None, r.manager_id or 0)
        if r.empno not in latest or order > latest[r.empno][0]:
            latest[r.empno] = order, r.manager_id
    manager = {k: m for k, (_, m) in latest.items()}
    out = {}
    for start in manager:
        path, at = [start], start
        while True:
            up = manager[at]
            if up is None:
                end = "top", at, len(path) - 1
            elif up not in manager:
                end = "missing", up, len(path)
            elif up in path:
                end = "loop", min(path[path.index(up):]), None
            else:
                path.append(up)
                at = up
                continue
            break
        out[start] = (manager[start], *end, "PASS" if end[0] == "top" else "FAIL")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chains_end_where_a_walk_ends(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/employee.parquet").collect()
    assert {r.empno: tuple(r)[1:] for r in checks.reporting_lines(spark, f"{data_root}/{folder}").collect()} == followed(rows)


def test_long_chains_and_loops(spark):
    """Made up: a chain of 70, loops of one to five with chains into them, a second version, equal versions."""
    rows = [(i, i + 1, 1) for i in range(100, 170)] + [(170, None, 1), (170, 100, 0)]
    rows += [(1, 1, 1), (2, 3, 1), (3, 2, 1), (14, 11, 1), (11, 12, 1), (12, 13, 1), (13, 14, 1), (21, 22, 1), (22, 23, 1), (23, 24, 1), (24, 25, 1), (25, 21, 1)]
    rows += [(i, i + 1, 1) for i in range(30, 40)] + [(40, 12, 1), (50, 999, 1), (51, 50, 1), (52, None, 1), (52, 51, 1), (53, 30, 2), (53, 50, 1)]
    df = spark.createDataFrame(rows, "empno long, manager_id long, loaded_at int")
    found = reporting_lines(df, "empno", "manager_id", "loaded_at")
    assert {r.empno: tuple(r)[1:] for r in found.collect()} == followed(df.collect())
    assert reporting_lines(df.where("false"), "empno", "manager_id", "loaded_at").count() == 0
