"""Typed loading of a text export: every line lands in exactly one of the two outputs."""

import re
from collections import Counter
from datetime import date

import pytest

from vetting.operators.convert import MONTHS, convert_lines, split_lines
from vetting.plans import exports

WHOLE, DECIMAL = re.compile(r"[+-]?[0-9]+"), re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def whole(text):
    return int(text) if WHOLE.fullmatch(text) and -(2**63) <= int(text) < 2**63 else None


def decimal(text):
    return float(text) if DECIMAL.fullmatch(text) else None


def day(text):
    m = re.fullmatch("([0-9]{2})-([A-Za-z]{3})-([0-9]{2})", text)
    try:
        return date(int(m[3]) + (1900 if int(m[3]) >= 69 else 2000), MONTHS.index(m[2].lower()) + 1, int(m[1])) if m else None
    except ValueError:
        return None


READ = {"emp_no": whole, "hire_date": day, "salary": whole, "commission_pct": decimal, "manager_id": whole, "department_id": whole}


def converted(rows, columns):
    """The expected lines, one value at a time."""
    lines = {tuple(v or None for v in row) for row in rows}
    out = []
    for line in lines:
        values, bad = [], []
        for name, value in zip(columns, line):
            if name in READ:
                text = (value or "").strip(" ")
                value = READ[name](text) if text not in ("", "-") else None
                if value is None and text not in ("", "-"):
                    bad.append(name)
            values.append(value)
        out.append((values, bad))
    keys = Counter(values[0] for values, _ in out)
    for values, bad in out:
        if (values[0] is None or keys[values[0]] > 1) and "emp_no" not in bad:
            bad.insert(0, "emp_no")
    return Counter((*values, ", ".join(bad)) for values, bad in out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_is_loaded_or_set_aside(spark, data_root, scratch, folder):
    staff = spark.read.parquet(f"{data_root}/{folder}/staff_csv.parquet")
    found = exports.load_staff_export(spark, f"{data_root}/{folder}", f"{scratch}/table", f"{scratch}/rejected")
    expected = converted(staff.collect(), staff.columns)
    assert Counter(map(tuple, found.collect())) == expected
    table, rejected = spark.read.parquet(f"{scratch}/table"), spark.read.parquet(f"{scratch}/rejected")
    assert table.columns == staff.columns and dict(table.dtypes)["hire_date"] == "date"
    assert Counter(map(tuple, table.collect())) == Counter({k[:-1]: n for k, n in expected.items() if not k[-1]})
    assert all(t == "string" for _, t in rejected.dtypes) and rejected.count() == sum(n for k, n in expected.items() if k[-1])


def test_awkward_values(spark):
    """Made up: signs, limits, line ends, other digits, impossible dates, shared and missing keys."""
    columns = ["emp_no", "hire_date", "salary", "commission_pct", "job_id"]
    rows = [("1", "29-Feb-20", "+5", "0.5", " x "), (" 2 ", "29-FEB-21", "9223372036854775807", ".5", ""), ("3", "01-jan-69", "9223372036854775808", "1.", None),
            ("4", "31-Dec-68", "1\n", "-1.25", "-"), ("5", "1-Jan-20", "٣", "1e5", "a"), ("6", "01-Foo-20", "- 1", " - ", "a"), ("07", "01-Jan-2020", "", "", "b"),
            ("7", None, None, None, "b"), ("", "01-Jan-20", "1", "1", "c"), ("-", None, None, None, None), ("x", None, "1 2", "NaN", None), ("1", "29-Feb-20", "+5", "0.5", " x "),
            ("\t8", "01-Jan-20", "1", "1", "c")]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = convert_lines(lines, {c: exports.STAFF_TYPES[c] for c in columns[:-1]}, "emp_no")
    assert Counter(tuple(r)[:-1] for r in found.collect()) == converted(rows, columns)
    sound, rejected = split_lines(found)
    assert {r.emp_no for r in sound.collect()} == {1} and rejected.count() == found.count() - 1
