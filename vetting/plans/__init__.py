"""Packaged jobs: each reads a warehouse folder and returns the DataFrame of one report.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<table>.parquet``.  Report timestamps are fixed (:data:`REPORT_TS`) so that
re-running a job gives an identical report; the operators underneath take a
``run_ts`` for live runs.
"""

REPORT_TS = "2026-07-01T12:00:00+00:00"
