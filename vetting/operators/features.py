"""Feature preparation for anomaly detection.

Each step is a built-in expression evaluated inside the scan's generated
code.  The only data the driver sees is the one-hot vocabulary: the distinct
values of the categorical columns, gathered by one grouped pass.  It is no
longer than one output row, which has a flag for every one of them, and enters
the plan as a single constant.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol
from vetting.functions.parsing import days_until, strict_date, strict_double


def coerce_numeric(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """The given text columns as doubles; anything but a plain decimal becomes NULL."""
    kept = [qcol(c) for c in (keep or [])]
    return df.select(*kept, *[strict_double(qcol(c)).alias(c) for c in columns])


def _zero_if_missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(dtype)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(dtype))


def fill_missing(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """The given numeric columns with NULL (and NaN) replaced by 0, types unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    kept = [qcol(c) for c in (keep or [])]
    return df.select(*kept, *[_zero_if_missing(qcol(c), types[c]).alias(c) for c in columns])


def age_in_days(df: DataFrame, columns: list[str], as_of: datetime | str,
                keep: list[str] | None = None) -> DataFrame:
    """Whole days from each yyyy-MM-dd date to ``as_of``, floored; unparsable dates are NULL."""
    kept = [qcol(c) for c in (keep or [])]
    return df.select(*kept, *[days_until(strict_date(qcol(c)), as_of).alias(c) for c in columns])


@dataclass(frozen=True)
class Flag:
    column: str
    value: str
    name: str


def vocabulary(df: DataFrame, columns: list[str]) -> list[Flag]:
    """Every distinct non-NULL value of the categorical columns, as flags sorted by name.

    One unpivot and one grouping with partial aggregation; only the distinct
    (column, value) pairs reach the driver.  Values compare exactly, so
    'ACTIVE' and 'active' are two flags.
    """
    if not columns:
        return []
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), qcol(c).cast("string").alias("v"))
                      for i, c in enumerate(columns)])
    distinct = (df.select(F.explode(pairs).alias("p")).select("p.i", "p.v")
                .filter(F.col("v").isNotNull()).groupBy("i", "v").agg(F.lit(1).alias("_")))
    flags = [Flag(columns[r.i], r.v, f"{columns[r.i]}_{r.v}") for r in distinct.collect()]
    names = [f.name for f in flags]
    if len(set(names)) != len(names):
        raise ValueError("two one-hot flags would share a name")
    return sorted(flags, key=lambda f: f.name)


def _constant(values: list, dtype: str) -> Column:
    """A list of any length as one constant, where an expression per element would swell the plan."""
    return F.from_json(F.lit(json.dumps(values)), dtype)


def flag_values(flags: list[Flag]) -> Column:
    """``array<boolean>`` in the order of ``flags``: true where the row's value equals the flag's; NULL gives false."""
    columns = list(dict.fromkeys(f.column for f in flags))
    place = {c: i for i, c in enumerate(columns)}
    table = _constant([{"i": place[f.column], "v": f.value} for f in flags], "array<struct<i:int,v:string>>")
    own = F.array(*[qcol(c).cast("string") for c in columns])
    return F.transform(table, lambda f: F.coalesce(F.get(own, f["i"]) == f["v"], F.lit(False)))


def one_hot(df: DataFrame, columns: list[str], keep: list[str] | None = None,
            flags: list[Flag] | None = None) -> DataFrame:
    """Replace the categorical columns by ``flags``, a map from 'column_value' to true/false.

    Every row's map holds every flag of every column; a NULL value sets all of
    its column's flags false.  No flag is dropped.
    """
    flags = vocabulary(df, columns) if flags is None else flags
    kept = [qcol(c) for c in (keep or [])]
    if not flags:
        return df.select(*kept, F.create_map().cast("map<string,boolean>").alias("flags"))
    keys = _constant([f.name for f in flags], "array<string>")
    return df.select(*kept, F.map_from_arrays(keys, flag_values(flags)).alias("flags"))


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the feature vector, and how."""

    numeric: list[str]
    numeric_text: list[str]
    dates: list[str]
    categorical: list[str]


def assemble_features(df: DataFrame, spec: FeatureSpec, as_of: datetime | str,
                      keep: list[str] | None = None, flags: list[Flag] | None = None,
                      output: str = "features") -> tuple[DataFrame, list[str]]:
    """One dense ``array<double>`` per row and the name of each position.

    Order: numeric columns and numbers held as text (NULL, NaN and unparsable
    as 0); then dates as whole days to ``as_of`` (unparsable as 0); then one
    0/1 flag per categorical value, in ascending name order.
    """
    flags = vocabulary(df, spec.categorical) if flags is None else flags
    parts: list[Column] = []
    for c in spec.numeric:
        v = qcol(c).cast("double")
        parts.append(F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v))
    for c in spec.numeric_text:
        v = strict_double(qcol(c))
        parts.append(F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v))
    for c in spec.dates:
        parts.append(F.coalesce(days_until(strict_date(qcol(c)), as_of).cast("double"), F.lit(0.0)))
    vector = F.array(*parts).cast("array<double>")
    if flags:
        vector = F.concat(vector, flag_values(flags).cast("array<double>"))
    names = list(spec.numeric) + list(spec.numeric_text) + list(spec.dates) + [f.name for f in flags]
    kept = [qcol(c) for c in (keep or [])]
    return df.select(*kept, vector.alias(output)), names
