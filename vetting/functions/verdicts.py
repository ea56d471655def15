"""PASS / FAIL verdicts derived from counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two verdict strings every check reports.
PASS = "PASS"
FAIL = "FAIL"


def verdict(count: Column) -> Column:
    """'FAIL' when the count is above zero, else 'PASS' (a NULL count, from no rows, passes)."""
    return F.when(F.coalesce(count, F.lit(0)) > 0, F.lit(FAIL)).otherwise(F.lit(PASS))


def all_pass(*verdicts: Column) -> Column:
    """'PASS' only when every given verdict column is 'PASS'."""
    cond = None
    for v in verdicts:
        c = v == F.lit(PASS)
        cond = c if cond is None else (cond & c)
    return F.when(cond, F.lit(PASS)).otherwise(F.lit(FAIL))
