"""Per-sheet CSV files: one folder per dashboard, one file per sheet.

Spark's partitioned writers cannot write an empty file for a sheet without
rows, nor replace an earlier file of a sheet that has become empty, so each
sheet is written by the one task that holds its lines after a grouping on
(dashboard, sheet_index).  A crosstab has a bounded number of rows, so a
group is small even when one dashboard holds many captures.  The task writes
a temporary file next to the target and moves it over the target, so a
re-run task leaves the same file and readers never see half a file.
The folder is resolved against the session's default file system first, so every
executor writes to the same place; any URI that ``pyarrow.fs`` resolves will do.
"""

from __future__ import annotations

import urllib.parse
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.sinks.storage import filesystem, qualified

# Characters kept as they are in a dashboard folder name; others are %-encoded.
FOLDER_SAFE = "-_.~=&,;()!'+@ "


def dashboard_folder(dashboard: str) -> str:
    return urllib.parse.quote(dashboard, safe=FOLDER_SAFE) or "%00"


def sheet_path(folder: str, dashboard: str, sheet_index: int) -> str:
    return f"{folder.rstrip('/')}/{dashboard_folder(dashboard)}/sheet_{int(sheet_index)}.csv"


def _writer(folder: str):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        dashboard = pdf["dashboard"].iloc[0]
        sheet = int(pdf["sheet_index"].iloc[0])
        body = pdf[pdf["line_no"].notna()].sort_values("line_no")["line"].tolist()
        content = "".join(line + "\n" for line in body).encode("utf-8")
        target = sheet_path(folder, dashboard, sheet)
        files, path = filesystem(target)
        parent = path.rsplit("/", 1)[0]
        files.create_dir(parent, recursive=True)
        tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
        with files.open_output_stream(tmp) as out:
            out.write(content)
        files.move(tmp, path)
        return pd.DataFrame({"dashboard": [dashboard], "sheet_index": [sheet], "lines": [len(body)]})

    return write


def write_sheet_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write each sheet's lines as one file; returns one row per sheet with the number of lines written.

    ``lines`` has ``dashboard``, ``sheet_index``, ``line_no`` and ``line``; a
    sheet with no lines appears once with a NULL ``line_no`` and gets an empty file.
    The returned DataFrame is lazy: the files are written when it is evaluated.
    """
    cols = lines.select("dashboard", F.col("sheet_index").cast("int"), F.col("line_no").cast("int"), "line")
    return cols.groupBy("dashboard", "sheet_index").applyInPandas(
        _writer(qualified(lines.sparkSession, folder)), "dashboard string, sheet_index int, lines long")
