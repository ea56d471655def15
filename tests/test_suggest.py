"""Proposed rules against a search that takes every pair of columns by itself."""

from collections import Counter
from datetime import date, datetime

import pytest

from vetting.operators.suggest import suggest_rules
from vetting.plans import rules
from vetting.sources.warehouse import Warehouse

KINDS = {"tinyint": int, "smallint": int, "int": int, "bigint": int, "string": str, "date": date, "timestamp": datetime}


def searched(tables, least=0.95):
    columns = {(*name, c): ([r[i] for r in df.collect()], KINDS.get(t)) for name, df in tables.items() for i, (c, t) in enumerate(df.dtypes)}
    found = {}
    for name, (values, _) in columns.items():
        if values:
            counts = Counter(values)
            found["null", *name, "", "", ""] = sum(v is not None for v in values) / len(values)
            found["duplicate", *name, "", "", ""] = sum(counts[v] == 1 for v in values) / len(values)
    unique = {k[1:4] for k, share in found.items() if k[0] == "duplicate" and share >= least}
    for name, (values, kind) in columns.items():
        filled = [v for v in values if v is not None]
        for other in unique - {name}:
            if filled and kind and columns[other][1] is kind:
                held = set(columns[other][0])
                found["reconcile", *name, *other] = sum(v in held for v in filled) / len(filled)
    return {k: share for k, share in found.items() if share >= least}


def as_dict(df):
    rows = df.collect()
    out = {tuple(r)[:-1]: r.share for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_a_search_of_all_pairs(spark, data_root, folder):
    warehouse = Warehouse.from_folder(spark, f"{data_root}/{folder}")
    tables = {name: warehouse.table(*name) for name in warehouse.names()}
    found = as_dict(rules.suggest_rules(spark, f"{data_root}/{folder}"))
    assert found == pytest.approx(searched(tables))
    assert {k[0] for k in found} == {"null", "duplicate", "reconcile"}


def test_rules_of_small_tables(spark):
    """Made up: NULLs, case and blanks, types that never meet, an empty table and one of lists only."""
    tables = {
        ("a", "t"): spark.createDataFrame([(1, "x", 1.0, None), (2, "X", 2.0, None), (3, "x ", None, None)], "id int, name string, size double, gone long"),
        ("a", "u"): spark.createDataFrame([(1, "1", "x"), (2, "2", "X"), (2, "2", "x")], "id long, text string, name string"),
        ("b", "none"): spark.createDataFrame([], "id int"),
        ("b", "lists"): spark.createDataFrame([([1],)], "ids array<int>"),
    }
    found = as_dict(suggest_rules(tables))
    assert found == pytest.approx(searched({k: v for k, v in tables.items() if k[1] != "lists"}))
    assert found["reconcile", "a", "u", "id", "a", "t", "id"] == 1 and found["reconcile", "a", "u", "name", "a", "t", "name"] == 1
    assert suggest_rules({("b", "lists"): tables["b", "lists"]}).count() == 0
