"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from vetting.functions.columns import qcol, split_names, resolve_names
from vetting.functions.verdicts import verdict, PASS, FAIL

__all__ = ["qcol", "split_names", "resolve_names", "verdict", "PASS", "FAIL"]
