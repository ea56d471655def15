"""Column naming helpers: quoting, comma-separated name lists and name resolution."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def split_names(names: str | Sequence[str] | None) -> list[str]:
    """Split a comma-separated list of column names and trim each one.

    A list or tuple is taken as already split and only trimmed.  Empty items are
    an error, since they would silently shorten a column pairing.
    """
    if names is None:
        raise ValueError("a column list is required")
    items = names.split(",") if isinstance(names, str) else list(names)
    out = [str(n).strip() for n in items]
    if not out or any(not n for n in out):
        raise ValueError(f"empty column name in list {names!r}")
    return out


def resolve_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Map requested names to the table's own names, ignoring case; unknown names raise."""
    by_lower: dict[str, str] = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), field.name)
    out = []
    for n in names:
        key = n.strip().lower()
        if key not in by_lower:
            raise ValueError(f"column {n.strip()!r} not found; available: {', '.join(df.columns)}")
        out.append(by_lower[key])
    return out
