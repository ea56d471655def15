"""Streaming jobs resume after a stop without losing or repeating input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from vetting.operators import dashboards as db
from vetting.streaming import checks as sc
from vetting.streaming import crosstabs as sx
from vetting.streaming.history import page_load_history_stream, read_history
from vetting.streaming.sources import table_stream


def land(source: str, folder: Path, parts: int, first: int, last: int) -> None:
    """Copy row slices of a Parquet file into a landing folder, as files arriving over time."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    folder.mkdir(parents=True, exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:03d}.parquet")


@pytest.fixture()
def run(scratch):
    return Path(scratch)


def test_history_stream_resumes_exactly_once(spark, sf001, run):
    source = f"{sf001}/page_loads.parquet"
    landing = run / "landing"
    land(source, landing, 4, 0, 2)
    page_load_history_stream(table_stream(spark, str(landing), 1), str(run / "h"), str(run / "cp"))
    page_load_history_stream(table_stream(spark, str(landing), 1), str(run / "h"), str(run / "cp"))
    land(source, landing, 4, 2, 4)
    page_load_history_stream(table_stream(spark, str(landing), 1), str(run / "h"), str(run / "cp"))
    got = read_history(spark, str(run / "h"))
    want = db.history_records(spark.read.parquet(source))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_checks_survive_restarts(spark, sf001, run):
    landing = run / "bonus"
    src = f"{sf001}/bonus.parquet"
    land(src, landing, 3, 0, 1)
    sc.duplicate_check_stream(table_stream(spark, str(landing), 1), ["empno"], str(run / "keys"), str(run / "cp1"))
    land(src, landing, 3, 1, 3)
    sc.duplicate_check_stream(table_stream(spark, str(landing), 1), ["empno"], str(run / "keys"), str(run / "cp1"))
    from vetting.operators.duplicates import duplicate_total

    got = sc.duplicate_check_result(spark, str(run / "keys")).first()
    assert got.number_of_duplicates == duplicate_total(spark.read.parquet(src), ["empno"]).first()[0]
    assert spark.read.parquet(str(run / "keys" / "verdicts")).count() == 3

    emp = run / "employee"
    esrc = f"{sf001}/employee.parquet"
    land(esrc, emp, 2, 0, 1)
    sc.null_profile_stream(table_stream(spark, str(emp)), str(run / "nulls"), str(run / "cp2"))
    land(esrc, emp, 2, 1, 2)
    rows = table_stream(spark, str(emp))
    sc.null_profile_stream(rows, str(run / "nulls"), str(run / "cp2"))
    result = {r.column_name: r.number_of_nulls for r in sc.null_profile_result(spark, str(run / "nulls"), rows.columns).collect()}
    batch = spark.read.parquet(esrc)
    assert result == {c: batch.filter(batch[c].isNull()).count() for c in batch.columns}


def test_snapshots_replace_the_changelog_across_a_restart(spark, sf001, run, monkeypatch):
    monkeypatch.setattr(sc, "SNAPSHOT_EVERY", 2)
    landing, src = run / "bonus", f"{sf001}/bonus.parquet"
    for first, last in ((0, 3), (3, 6)):
        land(src, landing, 6, first, last)
        sc.keyed_counts_stream(table_stream(spark, str(landing), 1), ["empno"], str(run / "keys"), str(run / "cp"))
    got = sc.latest_counts(spark, str(run / "keys"), ["empno"])
    want = spark.read.parquet(src).groupBy("empno").count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {p.name for p in (run / "keys" / "kind=snapshot").iterdir()} == {"batch_id=2", "batch_id=4"}


def test_crosstab_stream_ignores_late_older_pages(spark, sf001, run):
    src = f"{sf001}/crosstab_pages.parquet"
    table = pq.read_table(src).sort_by([("captured_at", "descending")])
    landing = run / "pages"
    landing.mkdir(parents=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "newest.parquet")
    sx.crosstab_export_stream(table_stream(spark, str(landing)), str(run / "files"), str(run / "state"), str(run / "cp"))
    pq.write_table(table.slice(half), landing / "older.parquet")
    sx.crosstab_export_stream(table_stream(spark, str(landing)), str(run / "files"), str(run / "state"), str(run / "cp"))
    got = sx.current_lines(spark, str(run / "state"))
    want = db.export_crosstabs(spark.read.parquet(src), str(run / "batch_files"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    for f in (run / "batch_files").rglob("*.csv"):
        assert (run / "files" / f.relative_to(run / "batch_files")).read_text() == f.read_text()


def test_crosstab_stream_goes_on_from_its_last_snapshot(spark, sf001, run, monkeypatch):
    monkeypatch.setattr(sx, "SNAPSHOT_EVERY", 2)
    src, landing = f"{sf001}/crosstab_pages.parquet", run / "pages"
    for first, last in ((0, 4), (4, 6)):
        land(src, landing, 6, first, last)
        sx.crosstab_export_stream(table_stream(spark, str(landing), 1), str(run / "files"), str(run / "state"), str(run / "cp"))
    assert {p.name for p in (run / "state" / "lines" / "kind=snapshot").iterdir()} == {"batch_id=-1", "batch_id=2", "batch_id=4"}
    # Batches before the last snapshot are not read any more.
    for old in (run / "state" / "lines" / "kind=changes" / "batch_id=1").glob("*.parquet"):
        old.write_bytes(b"")
    got, want = sx.current_lines(spark, str(run / "state")), db.export_crosstabs(spark.read.parquet(src), str(run / "batch_files"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_capture_check_stream_counts_every_arrived_row_once(spark, sf001, run):
    src = f"{sf001}/page_loads.parquet"
    landing = run / "loads"
    land(src, landing, 3, 0, 2)
    sc.capture_check_stream(table_stream(spark, str(landing), 1), str(run / "keys"), str(run / "cp"))
    land(src, landing, 3, 2, 3)
    sc.capture_check_stream(table_stream(spark, str(landing), 1), str(run / "keys"), str(run / "cp"))
    got = {r.constraint: r for r in sc.capture_check_result(spark, str(run / "keys")).collect()}
    from vetting.operators import constraints as cs

    batch = spark.read.parquet(src)
    check = (cs.Check("Capture Check", "Warning").has_size(lambda n: n > 0).is_complete("url")
             .is_complete("navigation").is_unique("capture_id"))
    want = {r.constraint: r for r in cs.verify(batch, check).collect()}
    assert {k: (v.constraint_status, v.check_status) for k, v in got.items()} == \
           {k: (v.constraint_status, v.check_status) for k, v in want.items()}
