"""Column dependencies against a search of all sets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from vetting.operators import dependencies
from vetting.operators.dependencies import column_dependencies
from vetting.plans import checks


def searched(rows, names, least=0.95):
    rows, found = set(map(tuple, rows)), {}
    for size in range(1, len(names)):
        for chosen in combinations(range(len(names)), size):
            groups = defaultdict(list)
            for r in rows:
                if all(r[i] is not None for i in chosen):
                    groups[tuple(r[i] for i in chosen)].append(r)
            repeated = [g for g in groups.values() if len(g) > 1]
            total = sum(map(len, repeated))
            for a in set(range(len(names))) - set(chosen):
                if total and not any(set(s) < set(chosen) and b == a for s, b in found):
                    right = sum(max(Counter(r[a] for r in g).values()) for g in repeated)
                    if right / total >= least:
                        found[chosen, a] = total, right / total
    return [(", ".join(names[i] for i in s), names[a], n, pytest.approx(share)) for (s, a), (n, share) in found.items()]


def same(found, expected):
    found = sorted(tuple(r) for r in found.collect())
    expected = sorted(expected, key=lambda r: r[:2])
    return len(found) == len(expected) and all(a == b for a, b in zip(found, expected))


def test_dependencies_of_employees(spark, sf0001):
    employee = spark.read.parquet(f"{sf0001}/employee.parquet")
    assert same(checks.column_dependencies(spark, sf0001), searched(employee.collect(), employee.columns))


def test_planted_dependencies(spark):
    """Made up: b follows a, d follows b and c together but for a few rows; NULLs and repeated rows."""
    rng, rows = random.Random(6), []
    for i in range(400):
        a, c = rng.choice([None, *range(30)]), rng.randrange(5)
        b = None if a is None else a % 7
        rows.append((a, b, c, "x" if b is None else f"d{b * c % 4}" if i % 50 else "odd", rng.randrange(3)))
    df = spark.createDataFrame(rows + rows[:50], "a int, b int, c int, d string, e int")
    expected = searched(rows, df.columns)
    assert ("a", "b") in {r[:2] for r in expected}
    assert same(column_dependencies(df), expected)
    assert column_dependencies(df.where("false")).count() == 0


def test_frequent_values_and_many_blocks(spark, sf0001, monkeypatch):
    """With blocks this small, some columns have values too frequent for a block."""
    monkeypatch.setattr(dependencies, "BLOCK_ROWS", 20)
    employee = spark.read.parquet(f"{sf0001}/employee.parquet")
    assert same(column_dependencies(employee), searched(employee.collect(), employee.columns))


def test_larger_sets_move_no_rows(spark, sf0001, monkeypatch):
    """Rows are stored once as they are and once by column, however many sets are searched."""
    tables = []
    monkeypatch.setattr(dependencies, "stored", lambda df, name, store=dependencies.stored: tables.append(name) or store(df, name))
    assert checks.column_dependencies(spark, sf0001).count() > 0
    assert len(tables) == 2
