"""Strict parsing of numbers and dates held as text.

Spark's own casts are lenient in ways a data check must not be: ``'1d'``
casts to 1.0 and ``'NaN'`` to NaN.  These expressions accept only a plain
decimal number, or only an ISO calendar date, and give NULL for anything else.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetting.functions.timestamps import to_utc

# A plain decimal: optional sign, digits with an optional fraction (or a
# leading point), optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An ISO calendar date, yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_DAY_MICROS = 86_400_000_000


def strict_double(c: Column) -> Column:
    """The number a text value holds, or NULL unless it is a plain decimal (surrounding blanks allowed)."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def strict_date(c: Column) -> Column:
    """The date a text value holds, or NULL unless it is a valid yyyy-MM-dd calendar date."""
    t = F.trim(c)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    return F.when(t.rlike(ISO_DATE), F.to_date(parsed))


def days_until(d: Column, as_of: datetime | str) -> Column:
    """Whole days from midnight UTC of a date to ``as_of``, floored, so dates after it are negative."""
    a = to_utc(as_of)
    epoch = datetime(1970, 1, 1, tzinfo=a.tzinfo)
    delta = a - epoch
    as_of_micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    elapsed = F.lit(as_of_micros) - F.unix_date(d).cast("long") * F.lit(_DAY_MICROS)
    return F.floor(elapsed / F.lit(float(_DAY_MICROS))).cast("long")
