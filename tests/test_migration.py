"""Renumbered employees and drifted columns of a migrated copy, against all pairs and exact shares."""

import random
from itertools import combinations

import pytest

from vetting.operators.drift import column_drift
from vetting.operators.renumbered import match_new_keys, shared_sets
from vetting.plans import reconciliation
from vetting.plans.reconciliation import STABLE_FIELDS


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        below = [i]
        for j, y in enumerate(b, 1):
            below.append(min(row[j] + 1, below[-1] + 1, row[j - 1] + (x != y)))
        row = below
    return row[-1]


def matched(source, target):
    """Every new row compared with every old one."""
    old, there = {r.empno for r in source}, {r.empno for r in target}
    found = {r.empno: None for r in target if r.empno not in old}
    for t in {tuple(r): r for r in target if r.empno in found and r.ename is not None}.values():
        for s in source:
            same = sum(getattr(s, f) is not None and getattr(s, f) == getattr(t, f) for f in STABLE_FIELDS)
            if s.ename is None or same < 4:
                continue
            apart = edits(s.ename.strip().lower(), t.ename.strip().lower())
            if apart <= 2:
                best = (-same, apart, s.empno)
                found[t.empno] = min(found[t.empno] or best, best)
    return {(k, None, None, None, "unknown") if b is None else (k, b[2], -b[0], b[1], "copied" if b[2] in there else "renumbered") for k, b in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_numbers_match_comparing_all_rows(spark, data_root, folder):
    source, target = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect() for t in ("employee", "employee_copy"))
    found = reconciliation.renumbered_employees(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in found} == matched(source, target) and len(found) == len({r.empno for r in found})


def test_renamed_and_changed_rows(spark):
    """Made up: a new number with and without the old one, a name two and three edits away, NULLs, three equal fields."""
    schema = "empno long, ename string, sal int, doj int, bonus int, manager_id int, deptno int, job string"
    old = spark.createDataFrame([(1, " Ünal Ay", 1, 2, 3, 4, 5, "a"), (2, "Other Name", 9, 9, 9, 9, 9, "z"), (3, None, 1, 2, 3, 4, 5, "a")], schema)
    new = spark.createDataFrame([(10, "ÜNAL AI ", 1, 2, 3, 4, None, "b"), (11, "Ünal", 1, 2, 3, 4, 5, "a"), (12, "Other Nam", 9, 9, 9, 0, 0, "z"),
                                 (13, "Other Nam", 9, 9, 9, 0, 0, "y"), (14, None, 1, 2, 3, 4, 5, "a"), (2, "Other Name", 9, 9, 9, 9, 9, "z")], schema)
    found = {r.empno: tuple(r)[1:] for r in match_new_keys(old, new, "empno", "ename", STABLE_FIELDS).collect()}
    nothing = (None, None, None, "unknown")
    assert found == {10: (1, 4, 1, "renumbered"), 11: nothing, 12: (2, 4, 1, "copied"), 13: nothing, 14: nothing}


def test_rows_with_enough_equal_fields_always_meet():
    for n, least in ((6, 4), (5, 2), (4, 4), (3, 1)):
        sets = shared_sets([str(i) for i in range(n)], least)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(map(str, range(n)), least))


def gaps(source, target, columns):
    """The exact greatest difference of both sides' cumulative shares."""
    out = {}
    for c in columns:
        a, b = ([r[c] for r in side] for side in (source, target))
        order = sorted({*a, *b} - {None}, key=lambda v: v.encode() if isinstance(v, str) else v)
        rank = {v: i for i, v in enumerate([None, *order])}
        counts = [[0] * len(rank) for _ in range(2)]
        for side, values in enumerate((a, b)):
            for v in values:
                counts[side][rank[v]] += 1
        worst, below = 0.0, [0, 0]
        for x, y in zip(*counts):
            below = [below[0] + x, below[1] + y]
            worst = max(worst, abs(below[0] / max(1, len(a)) - below[1] / max(1, len(b))))
        out[c] = (a.count(None), b.count(None), pytest.approx(worst, abs=1e-12), "FAIL" if worst > 0.01 else "PASS")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_is_the_exact_gap(spark, data_root, folder):
    source, target = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("employee", "employee_copy"))
    found = {r.column_name: tuple(r)[1:] for r in reconciliation.column_drift(spark, f"{data_root}/{folder}").collect()}
    assert found == gaps(source.collect(), target.collect(), source.columns)
    assert {r.max_gap for r in column_drift(source, source).collect()} == {0.0}


def test_drift_of_small_tables(spark):
    """Made up: one value on most rows, NULLs, doubles, and an empty side."""
    rng = random.Random(2)
    rows = [[(rng.choice([None, 1, 1, 1, rng.randint(-5, 50)]), rng.choice([None, rng.gauss(m, 1)]), rng.choice(["a", "B", "", "é", None])) for _ in range(500)] for m in (0, 1)]
    a, b = (spark.createDataFrame(r, "n long, x double, t string").repartition(7) for r in rows)
    assert {r.column_name: tuple(r)[1:] for r in column_drift(a, b).collect()} == gaps(a.collect(), b.collect(), a.columns)
    assert [r.max_gap for r in column_drift(a, b.where("false")).collect()] == pytest.approx([1.0] * 3)
    assert {r.max_gap for r in column_drift(a.where("false"), b.where("false")).collect()} == {0.0}
