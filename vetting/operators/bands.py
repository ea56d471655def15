"""Range lookup: which band (an inclusive [low, high] interval) holds each value.

Spark has no range join, and a join on ``value BETWEEN low AND high`` runs
as a nested loop.  Instead each band lies in buckets as wide as itself: its
level is the power of two next above its own width, so it touches at most two
buckets of that level, and a very wide band does not widen the buckets of the
narrow ones.  Each distinct value is looked up once per level in an equi-join,
and the rows then find their value's band.  Spark chooses both joins from
measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol

#: Buckets are no narrower than 2 ** -50 and than the 2 ** -50th part of a band's bounds, which doubles still tell apart.
FINEST_LEVEL = -50


def _level(low: Column, high: Column) -> Column:
    """Exponent of the bucket width for a band; greatest() passes over the NULL logarithm of a zero."""
    reach = F.greatest(F.abs(low), F.abs(high)).cast("double")
    return F.greatest(F.ceil(F.log2((high - low).cast("double"))), F.ceil(F.log2(reach)) + FINEST_LEVEL,
                      F.lit(FINEST_LEVEL).cast("long"))


def _bucket(value: Column, level: Column) -> Column:
    return F.floor(value.cast("double") / F.pow(F.lit(2.0), level))


def assign_bands(values: DataFrame, value_col: str, bands: DataFrame, low_col: str, high_col: str,
                 label_col: str) -> DataFrame:
    """Every row of ``values`` with ``band``, the label of the band holding ``value_col``.

    A value in no band gets NULL; a value in overlapping bands gets the band
    whose low bound is greatest (ties: the greatest label), so every input row
    yields exactly one output row.  Bands without a bound hold nothing.
    """
    low, high, level = F.col("_low"), F.col("_high"), F.col("_level")
    spans = (bands.select(qcol(low_col).alias("_low"), qcol(high_col).alias("_high"), qcol(label_col).alias("_label"))
             .filter(low <= high).withColumn("_level", _level(low, high)))
    placed = spans.withColumn("_bucket", F.explode(F.array_distinct(F.array(_bucket(low, level), _bucket(high, level)))))
    # At most one level per binary exponent of a double.
    levels = [r[0] for r in spans.select("_level").distinct().collect()]
    wanted = values.select(qcol(value_col).alias("_value")).filter("_value is not null").distinct().withColumn(
        "_level", F.explode(F.array(*[F.lit(x) for x in levels]).cast("array<bigint>")))
    hits = (wanted.withColumn("_bucket", _bucket(F.col("_value"), level)).join(placed, ["_level", "_bucket"])
            .filter(F.col("_value").between(low, high)))
    best = hits.groupBy("_value").agg(F.max(F.struct("_low", "_label")).alias("_best"))
    return (values.join(best, qcol(value_col) == F.col("_value"), "left")
            .select(*[qcol(c) for c in values.columns], F.col("_best._label").alias("band")))


def band_report(values: DataFrame, value_col: str, banded: DataFrame) -> DataFrame:
    """Per band (NULL for values in no band): rows, lowest and highest value; rows with a NULL value are left out."""
    present = banded.filter(qcol(value_col).isNotNull())
    return present.groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.min(qcol(value_col)).alias("min_value"),
                                       F.max(qcol(value_col)).alias("max_value"))
