"""Type alignment for comparing two tables column by column.

Pairs of numeric columns compare as the wider number, or, where no type holds
both exactly (a bigint against a double), as their digits.  When one side is
text and the other is not, both compare as text, a number written in plain
decimal form.  Map columns, which Spark cannot group or subtract directly, become
their entries sorted by key so that equal maps compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _is_integral(t: T.DataType) -> bool:
    return type(t) in _INTEGRAL_RANK


def _is_fractional(t: T.DataType) -> bool:
    return isinstance(t, (T.FloatType, T.DoubleType))


def wider_numeric(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type both numeric types widen to without loss, or None where a float or double meets another kind."""
    if a == b:
        return a
    if _is_fractional(a) and _is_fractional(b):
        return T.DoubleType()
    if _is_fractional(a) or _is_fractional(b):
        return None
    if isinstance(a, T.DecimalType) or isinstance(b, T.DecimalType):
        def parts(t):
            if isinstance(t, T.DecimalType):
                return t.precision - t.scale, t.scale
            return {1: 3, 2: 5, 3: 10, 4: 20}[_INTEGRAL_RANK[type(t)]], 0
        ia, sa = parts(a)
        ib, sb = parts(b)
        scale = max(sa, sb)
        return T.DecimalType(min(38, max(ia, ib) + scale), scale)
    return a if _INTEGRAL_RANK[type(a)] >= _INTEGRAL_RANK[type(b)] else b


def _plain_double(c: Column) -> Column:
    """Every digit of a double in plain decimal form: Spark prints 1.0E10 and 1.0E-5, this gives 10000000000 and 0.00001."""
    text = (c + F.lit(0).cast("float")).cast("string")  # adding 0 turns -0.0 into 0.0
    form = r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$"
    sign, first, rest = (F.regexp_extract(text, form, i) for i in (1, 2, 3))
    rest = F.when(rest == "0", F.lit("")).otherwise(rest)
    power = F.regexp_extract(text, form, 4).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    digits = F.concat(first, F.rpad(rest, F.greatest(power, F.length(rest)), "0"))
    large = F.concat(sign, F.substring(digits, F.lit(1), power + 1),
                     F.when(F.length(digits) > power + 1, F.concat(F.lit("."), F.substring(digits, power + 2, F.length(digits))))
                     .otherwise(F.lit("")))
    return F.when(power < 0, small).when(power >= 0, large).otherwise(F.regexp_replace(text, r"\.0$", ""))


def as_plain_text(c: Column, t: T.DataType) -> Column:
    """Text form of a value for comparison with a text column; numbers in plain decimal form."""
    if isinstance(t, T.StringType):
        return c
    return _plain_double(c) if _is_fractional(t) else c.cast("string")


def _number_text(c: Column, t: T.DataType) -> Column:
    """Text that is equal for equal numbers of any two numeric types."""
    text = as_plain_text(c, t)
    return F.regexp_replace(text, r"(?:\.|(\.\d*?[1-9]))0*$", "$1") if isinstance(t, T.DecimalType) else text


def comparable(c: Column, t: T.DataType) -> Column:
    """Rewrite a column so that grouping on it compares values the way a set difference does."""
    if isinstance(t, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def align_pair(a: Column, ta: T.DataType, b: Column, tb: T.DataType) -> tuple[Column, Column]:
    """Cast a source and a target column to one comparable type."""
    if ta == tb:
        return comparable(a, ta), comparable(b, tb)
    numeric = (T.NumericType,)
    if isinstance(ta, numeric) and isinstance(tb, numeric):
        w = wider_numeric(ta, tb)
        return (a.cast(w), b.cast(w)) if w else (_number_text(a, ta), _number_text(b, tb))
    if isinstance(ta, T.StringType) or isinstance(tb, T.StringType):
        return as_plain_text(a, ta), as_plain_text(b, tb)
    if {type(ta), type(tb)} <= {T.DateType, T.TimestampType, T.TimestampNTZType}:
        target = T.TimestampType() if T.TimestampType in (type(ta), type(tb)) else T.TimestampNTZType()
        return a.cast(target), b.cast(target)
    return as_plain_text(a.cast("string"), T.StringType()), as_plain_text(b.cast("string"), T.StringType())
