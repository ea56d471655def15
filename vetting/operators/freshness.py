"""Whether a table's newest row is recent enough at the time of a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.functions.columns import qcol
from vetting.functions.timestamps import to_utc, ts_literal
from vetting.functions.verdicts import FAIL, PASS

MICROS = 1_000_000


def freshness_check(df: DataFrame, table_name: str, column: str, run_ts: datetime | str,
                    allowed_lag_seconds: int = 86_400) -> DataFrame:
    """One row: the latest timestamp in ``column``, its lag behind ``run_ts`` in whole seconds, and a verdict.

    A lag of exactly ``allowed_lag_seconds`` passes, as does a timestamp after
    the run (its lag is negative).  A table without any timestamp fails.
    """
    run = ts_literal(to_utc(run_ts))
    lag = F.unix_micros(run) - F.unix_micros("latest")
    return df.agg(F.max(qcol(column)).alias("latest")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "latest",
        ((lag - F.pmod(lag, F.lit(MICROS))) / MICROS).cast("long").alias("lag_seconds"),
        F.lit(allowed_lag_seconds).cast("long").alias("allowed_lag_seconds"),
        F.when(lag <= allowed_lag_seconds * MICROS, PASS).otherwise(FAIL).alias("freshness_check"),
        run.alias("run_date"))
