"""Typed rows from a text export, with every value that does not convert named.

Conversion is strict: a value is taken only if all of it has the expected form,
so nothing is guessed, cut off or rounded on its way into a typed table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.operators.projection import empty_to_null
from vetting.session import checkpointed

REJECTED = "rejected_columns"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def whole_number(text: Column) -> Column:
    """Digits with an optional sign, within 64 bits."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def decimal_number(text: Column) -> Column:
    """Digits with an optional sign and, after a point, more digits."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def short_date(text: Column) -> Column:
    """An existing date as dd-Mon-yy with an English month; years 69 to 99 are those of the 20th century."""
    form = r"\A([0-9]{2})-([A-Za-z]{3})-([0-9]{2})\z"
    day, month, year = (F.regexp_extract(text, form, i) for i in (1, 2, 3))
    number = F.array_position(F.lit(MONTHS), F.lower(month))
    century = F.when(year >= "69", F.lit("19")).otherwise(F.lit("20"))
    iso = F.concat(century, year, F.lit("-"), F.lpad(number.cast("string"), 2, "0"), F.lit("-"), day)
    return F.when(text.rlike(form) & (number > 0), iso.try_cast("date"))


def convert_lines(lines: DataFrame, conversions: Mapping[str, Callable[[Column], Column]], key: str) -> DataFrame:
    """The distinct ``lines`` of a text export with typed columns, ``rejected_columns`` and the ``line`` as it was.

    Empty strings become NULL first, and lines then equal count once.  Columns
    in ``conversions`` are converted; outer spaces are ignored there, and a
    blank value or '-' is NULL.  Other columns stay as they are.  A value that
    does not convert gives NULL, and ``rejected_columns`` names its column.  It
    names ``key`` also where the key has no value or several lines have it; such
    a key keeps its value.  Names stand in table order, joined by ', '; a line
    without any is sound.  ``key`` must be among ``conversions``.
    """
    columns = lines.columns
    distinct = empty_to_null(lines).distinct()

    def content(name: str) -> Column:
        text = F.trim(qcol(name))
        return F.when(~text.isin("", "-"), text)

    typed = [(conversions[c](content(c)) if c in conversions else qcol(c)).alias(c) for c in columns]
    failed = [F.when(content(c).isNotNull() & conversions[c](content(c)).isNull(), F.lit(c)) if c in conversions else F.lit(None).cast("string")
              for c in columns]
    read = checkpointed(distinct.select(F.struct(*typed).alias("typed"), F.array(*failed).alias("failed"), F.struct(*[qcol(c) for c in columns]).alias("line")))

    # Only keys that several lines have are joined back, so a missing key meets nothing.
    number = F.col("typed")[key]
    repeated = read.where(number.isNotNull()).groupBy(number.alias("key")).agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    judged = read.join(repeated, number == F.col("key"), "left")
    at = columns.index(key)
    bad_key = F.when(number.isNull() | F.col("lines").isNotNull(), F.lit(key))
    named = F.transform("failed", lambda name, i: F.when(i == at, bad_key).otherwise(name))
    return judged.select("typed.*", F.array_join(named, ", ").alias(REJECTED), "line")


def split_lines(converted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sound lines of ``convert_lines`` as typed rows, and the others unconverted with what was wrong."""
    sound = converted.where(F.col(REJECTED) == "").drop(REJECTED, "line")
    return sound, converted.where(F.col(REJECTED) != "").select("line.*", REJECTED)
