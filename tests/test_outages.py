"""Outages kept over a stream: the same as from all captures at once, whatever the order and the restarts."""

import random
from datetime import datetime, timedelta

from vetting.plans import streams
from vetting.session import work_dir
from vetting.streaming.outages import current_outages, outage_stream
from vetting.streaming.sources import table_stream


def outages(rows):
    seen = {r.capture_id: r for r in rows if r.received_at - r.captured_at <= timedelta(days=10)}
    out, last = set(), {}
    for r in sorted(seen.values(), key=lambda r: (r.url, r.captured_at, r.capture_id)):
        failed = r.ready_ms is None or r.ready_ms - r.started_ms > 300_000
        run = last.get(r.url)
        if failed and run:
            run[3:5] = r.captured_at, run[4] + 1
        elif failed:
            last[r.url] = [r.capture_id, r.url, r.captured_at, r.captured_at, 1, None]
        elif run:
            out.add((*run[:5], r.captured_at))
            del last[r.url]
    return out | {tuple(run) for run in last.values()}


def test_outages_match_all_captures_at_once(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/page_loads.parquet").collect()
    found = streams.page_load_outages_stream(spark, sf001).collect()
    assert {tuple(r) for r in found} == outages(rows) and len(found) == len({r.first_capture_id for r in found})


def test_late_captures_and_restarts_correct_outages(spark):
    """Made up: mostly failing captures of three dashboards over twelve days, out of order, some copied, some too late."""
    rng, start = random.Random(4), datetime(2026, 3, 1)
    rows = []
    for i in range(240):
        at = start + timedelta(minutes=rng.randrange(12 * 24 * 60))
        late = timedelta(days=rng.choice([0, 0, 0, 2, 9, 11]), seconds=1)
        rows.append((i, f"u{rng.randrange(3)}", at, at + late, 0, rng.choice([None, 300_001, 300_001, None, 300_000])))
    rows.sort(key=lambda r: r[3])
    schema = "capture_id long, url string, captured_at timestamp, received_at timestamp, started_ms long, ready_ms long"
    folder, run = work_dir(spark, "captures"), work_dir(spark, "outages")
    for part in range(4):
        arrived = rows[part * 60 : part * 60 + 60] + rows[part * 60 : part * 60 + 3]
        spark.createDataFrame(arrived, schema).coalesce(1).write.mode("append").parquet(folder)
        outage_stream(table_stream(spark, folder), f"{run}/out", f"{run}/checkpoint")
        so_far = spark.read.parquet(folder).collect()
        assert {tuple(r) for r in current_outages(spark, f"{run}/out").collect()} == outages(so_far)
    too_late = {r[0] for r in rows if r[3] - r[2] > timedelta(days=10)}
    assert {r.capture_id for r in spark.read.parquet(f"{run}/out/too_late").collect()} == too_late and too_late


def test_no_captures_have_no_outages(spark):
    folder, run = work_dir(spark, "captures"), work_dir(spark, "outages")
    schema = "capture_id long, url string, captured_at timestamp, received_at timestamp, started_ms long, ready_ms long"
    spark.createDataFrame([], schema).write.parquet(folder)
    outage_stream(table_stream(spark, folder), f"{run}/out", f"{run}/checkpoint")
    assert current_outages(spark, f"{run}/out").count() == 0
