"""Dashboard page loads and crosstabs.

Page-load captures hold a browser navigation entry and the list of fetched
resources.  From them come the phase durations of each load, a unitless
"speed index" (total resource time over the latest response end) and one
page-load record per capture.  Saved crosstab pages yield the cell texts of
each body row, and each dashboard sheet's latest crosstab is exported as CSV
lines.  All of it is column arithmetic, higher-order array functions and
regular expressions inside Spark's generated code.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetting.functions import html as H

# Durations as (output name, end field, start field) of the navigation entry, in ms.
PHASES = [
    ("dns_lookup_time", "domain_lookup_end", "domain_lookup_start"),
    ("tcp_connect_time", "connect_end", "connect_start"),
    ("request_response_time", "response_end", "request_start"),
    ("dom_content_loaded_time", "dom_content_loaded_event_end", "dom_content_loaded_event_start"),
    ("load_event_time", "load_event_end", "load_event_start"),
    ("total_load_time", "load_event_end", "start_time"),
]
REPORT_COLUMNS = ["capture_id", "url", "captured_at", "navigation_time_taken", "dns_lookup_time",
                  "tcp_connect_time", "request_response_time", "dom_content_loaded_time", "load_event_time",
                  "total_load_time", "speed_index"]


def timing_columns() -> list[Column]:
    nav = F.col("navigation")
    cols = [(F.col("ready_ms") - F.col("started_ms")).cast("long").alias("navigation_time_taken")]
    for name, end, start in PHASES:
        cols.append((nav[end] - nav[start]).cast("double").alias(name))
    return cols


def speed_index_column() -> Column:
    """Sum of (response_end - start_time) over resources with both fields, over max(0, every response_end).

    NULL when there are no usable resources or the denominator is 0.
    """
    usable = F.filter(F.col("resources"), lambda r: r["start_time"].isNotNull() & r["response_end"].isNotNull())
    total = F.aggregate(usable, F.lit(0.0), lambda acc, r: acc + (r["response_end"] - r["start_time"]))
    latest = F.aggregate(usable, F.lit(0.0), lambda acc, r: F.greatest(acc, r["response_end"]))
    return F.when((F.size(usable) > 0) & (latest != 0), total / latest).cast("double")


def page_timings(captures: DataFrame) -> DataFrame:
    """Wall-clock time and six phase durations per capture; repeated captures stay repeated."""
    return captures.select("capture_id", *timing_columns())


def speed_index(captures: DataFrame) -> DataFrame:
    return captures.select("capture_id", speed_index_column().alias("speed_index"))


def page_load_report(captures: DataFrame) -> DataFrame:
    """One page-load record per capture."""
    return captures.select("capture_id", "url", "captured_at", *timing_columns(),
                           speed_index_column().alias("speed_index"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def history_records(captures: DataFrame) -> DataFrame:
    """Page-load records with ``run_day``, the UTC date of the capture, for an append-only history."""
    return page_load_report(captures).withColumn("run_day", utc_day(F.col("captured_at")))


def load_time_percentiles(captures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per url: finished captures counted once, with approximate p50 and p95 of total load time.

    Finished means a navigation entry with ``load_event_end > 0``.  Re-delivered
    captures are equal rows and are counted once.  ``percentile_approx`` merges
    bounded sketches per task, so a url holding a large share of captures is
    summarised without gathering its values; its rank error is at most
    ``1/accuracy`` of the url's captures.
    """
    nav = F.col("navigation")
    finished = captures.filter(nav.isNotNull() & (nav["load_event_end"] > 0)).select(
        "url", "capture_id", (nav["load_event_end"] - nav["start_time"]).alias("total_load_time"))
    once = finished.distinct()
    q = F.percentile_approx("total_load_time", [0.5, 0.95], accuracy)
    return once.groupBy("url").agg(F.count(F.lit(1)).alias("captures"), q.alias("_q")).select(
        "url", "captures", F.col("_q")[0].alias("p50_total_load_ms"), F.col("_q")[1].alias("p95_total_load_ms"))


def load_time_regressions(captures: DataFrame, factor: float = 2.0, days_before: int = 7, share: float = 0.95) -> DataFrame:
    """Urls and days whose 95th-percentile load time is more than ``factor`` times that of the days before.

    A percentile is the smallest load time that at least ``share`` of the
    captures do not exceed.  It is exact without sorting a busy url in one
    task: load times are counted in buckets about one percent wide, and the
    counts tell which bucket holds the percentile.  Only where the two buckets
    of a day can be ``factor`` apart are their captures looked up and ranked.
    Finished captures count once, on the UTC day they were made.
    """
    nav = F.col("navigation")
    load = nav["load_event_end"] - nav["start_time"]
    finished = captures.filter((nav["load_event_end"] > 0) & (load > 0) & (load < float("inf")) & F.col("url").isNotNull() & F.col("captured_at").isNotNull())
    loads = finished.select("capture_id", "url", utc_day(F.col("captured_at")).alias("made"), load.alias("load")).distinct()
    bucket = F.floor(F.log2("load") * 64).alias("bucket")
    counts = loads.groupBy("url", "made", bucket).agg(F.count(F.lit(1)).alias("n"))
    # Each count serves its own day (after = 0) and, as baseline, the days that follow.
    group = ["url", "day", "baseline"]
    served = (counts.withColumn("after", F.explode(F.sequence(F.lit(0), F.lit(days_before))))
              .select("url", F.date_add("made", F.col("after")).alias("day"), (F.col("after") > 0).alias("baseline"), "bucket", "n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("bucket"))
    total = F.sum("n").over(Window.partitionBy(*group))
    summed = served.select(*group, "bucket", upto.alias("upto"), total.alias("captures")).withColumn("place", F.ceil(F.col("captures") * share))
    reached = F.col("upto") >= F.col("place")
    wanted = (summed.groupBy(*group, "captures", "place")
              .agg(F.min(F.when(reached, F.col("bucket"))).alias("bucket"), F.max(F.when(~reached, F.col("upto"))).alias("below"))
              .select(*group, "bucket", "captures", (F.col("place") - F.coalesce("below", F.lit(0))).alias("rank")))

    own, before = ~F.col("baseline"), F.col("baseline")
    both = Window.partitionBy("url", "day")
    # Bounds of the two percentiles, one bucket wider than need be so that rounding loses nothing.
    highest = F.pow(F.lit(2.0), (F.max(F.when(own, F.col("bucket"))).over(both) + 2) / 64)
    lowest = F.pow(F.lit(2.0), (F.max(F.when(before, F.col("bucket"))).over(both) - 1) / 64)
    likely = wanted.withColumn("highest", highest).withColumn("lowest", lowest).filter(F.col("highest") >= factor * F.col("lowest"))
    after = F.explode(F.when(before, F.sequence(F.lit(min(1, days_before)), F.lit(days_before))).otherwise(F.array(F.lit(0))))
    asked = likely.withColumn("after", after).select(*group, F.date_sub("day", F.col("after")).alias("made"), "bucket", "captures", "rank")

    place = F.row_number().over(Window.partitionBy(*group).orderBy("load"))
    found = (loads.select("url", "made", "load", bucket).join(asked, ["url", "made", "bucket"])
             .withColumn("place", place).filter(F.col("place") == F.col("rank")))
    return found.groupBy("url", "day").agg(
        F.max(F.when(own, F.col("captures"))).alias("captures"), F.max(F.when(own, F.col("load"))).alias("p95_load_ms"),
        F.max(F.when(before, F.col("captures"))).alias("baseline_captures"), F.max(F.when(before, F.col("load"))).alias("baseline_p95_ms"),
    ).filter(F.col("p95_load_ms") > factor * F.col("baseline_p95_ms"))


def extract_crosstabs(pages: DataFrame) -> DataFrame:
    """One row per crosstab body row: page_id, url, sheet_index, row_index (0-based) and cells."""
    rows = pages.select("page_id", "url", "sheet_index",
                        F.posexplode(H.crosstab_rows(F.col("html"))).alias("row_index", "_row"))
    return rows.select("page_id", "url", "sheet_index", F.col("row_index").cast("int"),
                       H.row_cells(F.col("_row")).alias("cells"))


def crosstab_changes(pages: DataFrame) -> DataFrame:
    """Rows that appeared in or vanished from each sheet's latest crosstab since the one saved before it.

    Pages without crosstab rows are passed over, and sheets with fewer than two
    other pages give no row.  The two pages are chosen on narrow columns.
    Crosstabs are compared as sets of rows.
    """
    sheet, page = ["url", "sheet_index"], ["url", "sheet_index", "captured_at", "page_id"]
    latest_first = Window.partitionBy(*sheet).orderBy(F.desc("captured_at"), F.desc("page_id"))
    filled = pages.filter(F.size(H.crosstab_rows(F.col("html"))) > 0).select(*page).distinct()
    chosen = (filled.withColumn("age", F.row_number().over(latest_first)).filter("age <= 2")
              .select(*[F.col(c).alias(f"chosen_{c}") for c in page], "age"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"chosen_{c}")) for c in page])
    rows = pages.join(chosen, same).select(*sheet, "page_id", "age", F.explode(H.crosstab_rows(F.col("html"))).alias("_row"))
    held = rows.withColumn("cells", H.row_cells(F.col("_row"))).groupBy(*sheet, "cells").agg(
        F.max(F.when(F.col("age") == 1, F.col("page_id"))).alias("page_id"),
        F.max(F.when(F.col("age") == 2, F.col("page_id"))).alias("previous_page_id"))
    counts = held.groupBy(*sheet).agg(
        F.max("page_id").alias("page_id"), F.max("previous_page_id").alias("previous_page_id"),
        F.count_if(F.col("previous_page_id").isNull()).alias("added_rows"), F.count_if(F.col("page_id").isNull()).alias("removed_rows"))
    unchanged = (F.col("added_rows") == 0) & (F.col("removed_rows") == 0)
    return counts.filter("previous_page_id is not null").withColumn("change_check", F.when(unchanged, "PASS").otherwise("FAIL"))


def dashboard_name(url: Column) -> Column:
    """The url's text after its last '/', query string included."""
    return F.substring_index(url, "/", -1)


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest capture of each (dashboard, sheet_index): greatest captured_at, then greatest page_id.

    The choice is made on the narrow columns; only then is the HTML of the
    chosen pages read.  Repeated rows of a page count as one.
    """
    keyed = pages.select(dashboard_name(F.col("url")).alias("dashboard"), F.col("sheet_index").cast("int"), "captured_at", "page_id")
    best = keyed.groupBy("dashboard", "sheet_index").agg(F.max(F.struct("captured_at", "page_id")).alias("_v"))
    chosen = best.select("dashboard", F.col("sheet_index").alias("_sheet"), F.col("_v.captured_at").alias("_at"), F.col("_v.page_id").alias("_id"))
    here = ((dashboard_name(pages["url"]) == F.col("dashboard")) & pages["sheet_index"].eqNullSafe(F.col("_sheet"))
            & pages["captured_at"].eqNullSafe(F.col("_at")) & pages["page_id"].eqNullSafe(F.col("_id")))
    found = pages.join(chosen, here).select("page_id", "captured_at", "dashboard", F.col("_sheet").alias("sheet_index"), "url", "html")
    return found.dropDuplicates(["dashboard", "sheet_index"])


def crosstab_lines(pages: DataFrame, keep_empty: bool = False, keep: list[str] | None = None) -> DataFrame:
    """For the given pages (one per sheet), one CSV line per body row: dashboard, sheet_index, line_no, line.

    With ``keep_empty`` a page without a crosstab yields one row with NULL
    ``line_no`` and ``line``, so its sheet is still known downstream.  Columns
    of the pages named in ``keep`` follow.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = pages.select(dashboard_name(F.col("url")).alias("dashboard"), "sheet_index", *(keep or []),
                        explode(H.crosstab_rows(F.col("html"))).alias("line_no", "_row"))
    line = F.when(F.col("_row").isNotNull(), H.csv_line(H.row_cells(F.col("_row"))))
    return rows.select("dashboard", F.col("sheet_index").cast("int"), F.col("line_no").cast("int"),
                       line.alias("line"), *(keep or []))


def export_crosstabs(pages: DataFrame, folder: str) -> DataFrame:
    """Write each (dashboard, sheet_index)'s latest crosstab as one CSV file and return its lines.

    Lines are cells joined by ',' with CSV quoting; no header.  A sheet whose
    latest capture has no crosstab gets an empty file.  The lines are
    checkpointed once, so writing the files and returning them do not
    extract the pages twice.
    """
    from vetting.session import checkpointed
    from vetting.sinks.sheets import write_sheet_files

    lines = checkpointed(crosstab_lines(latest_pages(pages), keep_empty=True))
    write_sheet_files(lines, folder).agg(F.sum("lines")).collect()
    return lines.filter(F.col("line_no").isNotNull())


def daily_load_summary(records: DataFrame) -> DataFrame:
    """Per (run_day, url) of page-load records: captures, finished captures, mean and max total load time.

    A finished capture has a positive total load time; unfinished loads
    (load event never reached) are counted but left out of the averages.
    Re-delivered captures count each time they were recorded.
    """
    finished = F.col("total_load_time") > 0
    return records.groupBy("run_day", "url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(finished).alias("finished_captures"),
        F.avg(F.when(finished, F.col("total_load_time"))).alias("mean_total_load_ms"),
        F.max(F.when(finished, F.col("total_load_time"))).alias("max_total_load_ms"),
    )
