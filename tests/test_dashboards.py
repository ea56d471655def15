"""Page-load timings, speed index, crosstab extraction and export."""

import html as htmllib
import math
from html.parser import HTMLParser
from pathlib import Path

import numpy as np
import pytest

from vetting.operators import dashboards as db
from vetting.sinks.sheets import sheet_path

NAV = ("start_time double, domain_lookup_start double, domain_lookup_end double, connect_start double, "
       "connect_end double, request_start double, response_end double, dom_content_loaded_event_start double, "
       "dom_content_loaded_event_end double, load_event_start double, load_event_end double")
CAPTURE = (f"capture_id bigint, url string, captured_at timestamp, started_ms bigint, ready_ms bigint, "
           f"navigation struct<{NAV}>, resources array<struct<start_time double, response_end double>>")


def captures(spark, rows):
    return spark.createDataFrame(rows, CAPTURE)


def nav(*v):
    return tuple(float(x) for x in v)


def test_speed_index_ratio_and_empty_cases(spark):
    from datetime import datetime

    t = datetime(2026, 1, 1)
    n = nav(0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9)
    df = captures(spark, [
        (1, "u", t, 0, 10, n, [(0.0, 100.0), (50.0, 200.0)]),
        (2, "u", t, 0, None, n, []),
        (3, "u", t, 0, 10, None, None),
        (4, "u", t, 0, 10, n, [(None, 5.0), (1.0, None)]),
        (5, "u", t, 0, 10, n, [(0.0, 0.0)]),
    ])
    got = {r.capture_id: r.speed_index for r in db.speed_index(df).collect()}
    assert got == {1: 1.25, 2: None, 3: None, 4: None, 5: None}
    timings = {r.capture_id: r for r in db.page_timings(df).collect()}
    assert timings[1].navigation_time_taken == 10 and timings[1].dns_lookup_time == 1.0
    assert timings[1].total_load_time == 9.0 and timings[2].navigation_time_taken is None
    assert timings[3].dns_lookup_time is None


class _Crosstab(HTMLParser):
    """A reference extractor: td texts of tbody rows of table.tabTable inside a .tabCrosstab element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.rows, self.in_cross, self.in_table, self.in_body = [], [], 0, False, False
        self.row, self.cell = None, None

    def handle_starttag(self, tag, attrs):
        classes = (dict(attrs).get("class") or "").split()
        self.stack.append((tag, "tabCrosstab" in classes))
        if "tabCrosstab" in classes:
            self.in_cross += 1
        if tag == "table" and "tabTable" in classes and self.in_cross:
            self.in_table = True
        elif tag == "tbody" and self.in_table:
            self.in_body = True
        elif tag == "tr" and self.in_body:
            self.row = []
        elif tag == "td" and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        while self.stack:
            t, cross = self.stack.pop()
            if cross:
                self.in_cross -= 1
            if t == tag:
                break
        if tag == "td" and self.cell is not None:
            self.row.append("".join(self.cell).strip())
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None
        elif tag == "tbody":
            self.in_body = False
        elif tag == "table":
            self.in_table = False

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def reference_rows(page: str):
    p = _Crosstab()
    p.feed(page)
    return p.rows


def test_extraction_matches_a_reference_parser_on_every_saved_page(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/crosstab_pages.parquet")
    got = {}
    for r in db.extract_crosstabs(pages).collect():
        got.setdefault(r.page_id, []).append((r.row_index, list(r.cells)))
    for page in pages.collect():
        want = reference_rows(page.html)
        have = [c for _, c in sorted(got.get(page.page_id, []))]
        assert have == want, page.page_id


def test_cells_strip_tags_decode_entities_and_keep_inner_newlines(spark):
    # Made-up page for the test.
    page = ('<div class="x tabCrosstab"><table class="legend"><tr><td>no</td></tr></table>'
            '<table class="tabTable"><thead><tr><th>h</th></tr></thead><tbody>'
            '<tr><th scope="row">skip</th><td> <span>A &amp; B</span> </td><td></td><td>&#233;&#x4E2D;&amp;lt;</td></tr>'
            '<tr class="odd"><td>Line\nBreak</td><td>"q", x</td></tr></tbody></table></div>')
    df = spark.createDataFrame([(1, "https://h/views/a/Sheet?x=1", 0, page)], "page_id bigint, url string, sheet_index int, html string")
    rows = [list(r.cells) for r in db.extract_crosstabs(df).orderBy("row_index").collect()]
    assert rows == [["A & B", "", "é中&lt;"], ["Line\nBreak", '"q", x']]
    assert rows[0] == [htmllib.unescape(x) if x != "é中&lt;" else x for x in rows[0]]


def test_markup_of_any_kind(spark):
    """Made-up pages: quotes, comments, several crosstab elements, tables within cells."""
    table = '<table class="tabTable"><thead><tr><td>head</td></tr></thead>\n<tbody><tr><td>{}</td></tr></tbody></table>'
    pages = {
        "no quotes": ("<div class=tabCrosstab>" + table.format(1) + "</div>", [["1"]]),
        "single quotes": ("<DIV id='a'\nclass='x tabCrosstab y' >" + table.format(1).replace('"', "'") + "</DIV>", [["1"]]),
        "second element": ('<div class="tabCrosstab"></div><p>x</p><div class="tabCrosstab">' + table.format(2) + "</div>", [["2"]]),
        "other attribute": ('<div data-class="tabCrosstab">' + table.format(3) + "</div>", []),
        "part of a name": ('<div class="tabCrosstabs">' + table.format(3) + "</div>", []),
        "in another value": ('<div title=" class=tabCrosstab ">' + table.format(3) + "</div>", []),
        "comment": ('<div class="tabCrosstab"><!-- ' + table.format(4) + " --->" + table.format(5) + "</div>", [["5"]]),
        "end sign in a value": ('<div title="a > b" class="tabCrosstab">' + table.format("6</td><td title='x > y'>7") + "</div>", [["6", "7"]]),
        "table in a cell": ('<div class="tabCrosstab">' + table.format("a <table><tbody><tr><td>b</td></tr></tbody></table> c</td><td>d") + "</div>", [["a b c", "d"]]),
        "element closed": ('<div class="tabCrosstab"><div></div></div>' + table.format(8), []),
        "nothing": (None, []),
    }
    df = spark.createDataFrame([(i, "u", 0, html) for i, (html, _) in enumerate(pages.values())], "page_id bigint, url string, sheet_index int, html string")
    found = {name: [] for name in pages}
    for r in db.extract_crosstabs(df).orderBy("page_id", "row_index").collect():
        found[list(pages)[r.page_id]].append(r.cells)
    assert found == {name: rows for name, (_, rows) in pages.items()}


def test_only_the_table_inside_the_crosstab_element_counts(spark):
    # Made-up pages for the test.
    table = '<table class="tabTable">{}</table>'
    body = table.format("<tbody><tr><td>{}</td></tr></tbody>")
    pages = [
        '<div class="tabCrosstab"><div>menu</div></div>' + body.format("outside"),
        '<div class="tabCrosstab">' + table.format("<thead><tr><td>h</td></tr></thead>") + body.format("second") + "</div>",
        '<div class="tabCrosstab"><div><div>x</div></div>' + body.format("caf&eacute; &euro;5 &nosuch; &lt;b&gt;") + "</div>",
    ]
    df = spark.createDataFrame([(i, "u", 0, p) for i, p in enumerate(pages)], "page_id bigint, url string, sheet_index int, html string")
    assert [(r.page_id, r.cells) for r in db.extract_crosstabs(df).collect()] == [(2, ["café €5 &nosuch; <b>"])]


def test_regressions_match_a_plain_percentile(spark, sf001):
    from datetime import timedelta

    loads = spark.read.parquet(f"{sf001}/page_loads.parquet")
    days = {}
    for r in loads.dropDuplicates(["capture_id"]).select("url", "captured_at", "navigation").collect():
        if r.navigation and (r.navigation.load_event_end or 0) > 0:
            days.setdefault((r.url, r.captured_at.date()), []).append(r.navigation.load_event_end - r.navigation.start_time)

    def p95(values):
        return sorted(values)[-(-len(values) * 95 // 100) - 1]

    want = {}
    for (url, day), own in days.items():
        before = [v for i in range(1, 8) for v in days.get((url, day - timedelta(days=i)), [])]
        if before and p95(own) > 1.2 * p95(before):
            want[url, day] = (len(own), p95(own), len(before), p95(before))
    got = {(r.url, r.day): tuple(r)[2:] for r in db.load_time_regressions(loads, factor=1.2).collect()}
    assert got == want and got


def test_regressions_of_odd_captures_and_without_a_copy_of_each_capture_per_day(spark):
    """Made-up captures: repeated ones, and some without a url, a time or a usable load time."""
    rows = [("a", "u", "2026-01-01", 100.0), ("a", "u", "2026-01-01", 100.0), ("b", "u", "2026-01-08", 201.0), ("c", "u", "2026-01-16", 900.0),
            ("d", None, "2026-01-01", 1.0), ("e", None, "2026-01-02", 9.0), ("f", "v", None, 1.0), ("g", "v", "2026-01-02", float("inf")),
            ("h", "v", "2026-01-01", 100.0), ("i", "v", "2026-01-02", 200.0), ("j", "v", "2026-01-03", float("nan")), (None, "v", "2026-01-03", 401.0)]
    loads = spark.createDataFrame(rows, "capture_id string, url string, day string, load double").selectExpr(
        "capture_id", "url", "cast(day as timestamp) as captured_at", "named_struct('start_time', 0D, 'load_event_end', load) as navigation")
    found = db.load_time_regressions(loads)
    assert {(r.url, str(r.day)): tuple(r)[2:] for r in found.collect()} == {("u", "2026-01-08"): (1, 201.0, 1, 100.0), ("v", "2026-01-03"): (1, 401.0, 2, 200.0)}
    multiplied = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate explode" in line]
    assert multiplied and not any("load#" in line for line in multiplied)


def test_export_writes_latest_capture_per_sheet_with_csv_quoting(spark, scratch):
    from datetime import datetime

    # Made-up pages for the test.
    table = '<div class="tabCrosstab"><table class="tabTable"><tbody><tr><td>{}</td><td>2</td></tr></tbody></table></div>'
    login = '<div class="login"><form></form></div>'
    rows = [
        (1, "https://h/views/d/Sales", 0, datetime(2026, 1, 1), table.format("old")),
        (2, "https://h/views/d/Sales", 0, datetime(2026, 1, 2), table.format('a,"b"')),
        (3, "https://h/views/d/Sales", 1, datetime(2026, 1, 2), login),
        (4, "https://h/views/d/Sales?q=1", 0, datetime(2026, 1, 1), table.format("x\ny")),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, sheet_index int, captured_at timestamp, html string")
    lines = {(r.dashboard, r.sheet_index, r.line_no): r.line for r in db.export_crosstabs(pages, scratch).collect()}
    assert lines == {("Sales", 0, 0): '"a,""b""",2', ("Sales?q=1", 0, 0): '"x\ny",2'}
    assert Path(sheet_path(scratch, "Sales", 0)).read_text() == '"a,""b""",2\n'
    assert Path(sheet_path(scratch, "Sales", 1)).read_text() == ""
    assert Path(sheet_path(scratch, "Sales?q=1", 0)).read_text() == '"x\ny",2\n'


def test_percentiles_are_within_the_stated_rank_error(spark, sf001):
    loads = spark.read.parquet(f"{sf001}/page_loads.parquet")
    got = {r.url: r for r in db.load_time_percentiles(loads).collect()}
    pdf = loads.toPandas()
    done = pdf[pdf.navigation.notna()]
    done = done[[n["load_event_end"] > 0 for n in done.navigation]]
    done = done.assign(total=[n["load_event_end"] - n["start_time"] for n in done.navigation])
    done = done.drop_duplicates(subset=["capture_id"])
    for url, grp in done.groupby("url"):
        vals = np.sort(grp.total.to_numpy())
        n = len(vals)
        r = got[url]
        assert r.captures == n
        for q, v in ((0.5, r.p50_total_load_ms), (0.95, r.p95_total_load_ms)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (url, q)
    assert not math.isnan(sum(r.p50_total_load_ms for r in got.values()))


def test_output_paths_are_qualified_before_tasks_see_them(spark, tmp_path):
    from vetting.sinks.storage import filesystem, qualified

    assert qualified(spark, f"{tmp_path}/a") == f"file:{tmp_path}/a"
    assert qualified(spark, "hdfs://name/a") == "hdfs://name/a"
    for uri in (f"file:{tmp_path}/b.csv", f"file://{tmp_path}/b.csv"):
        assert filesystem(uri)[1] == f"{tmp_path}/b.csv"
    with pytest.raises(ValueError):
        filesystem("/user/checkpoints/b.csv")
