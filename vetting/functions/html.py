"""Crosstab extraction from saved dashboard pages, with regular expressions evaluated in the JVM.

The wanted table is the first ``table`` with class ``tabTable`` inside an
element with class ``tabCrosstab``; the wanted rows are the ``tr`` of its
``tbody``, and a row's cells are its ``td`` elements (``th`` row headers are
skipped).  A cell's text has nested tags removed, character references (numeric
and all named ones of HTML 5) decoded in one pass and surrounding white space
trimmed.  Of a table inside a cell the text belongs to that cell.  Comments are
left out; CSS visibility is not interpreted.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inside of a tag up to its '>', which may also stand in a quoted value.
_INSIDE = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_ATTRIBUTE = r"""[\s/]+[^\s/=>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?"""


def _tag_with_class(element: str, name: str) -> str:
    """Pattern of the start of an ``element`` tag, up to its class attribute, which has ``name`` among its classes."""
    quoted = "|".join(rf"{q}(?:[^{q}]*\s)?{name}(?:\s[^{q}]*)?{q}" for q in ('"', "'"))
    return rf"<{element}(?:{_ATTRIBUTE})*?[\s/]+class\s*=\s*(?:{quoted}|{name}(?=[\s>]))"


COMMENT = r"(?s)<!--.*?(?:-->|\z)"
CROSSTAB = "(?i)(?=" + _tag_with_class("[a-z][a-z0-9]*+", "tabCrosstab") + ")"
TABLE = "(?i)(?=" + _tag_with_class("table", "tabTable") + ")"
# The inside of the first table body, row and data cell (group 1).
TABLE_BODY = rf"(?is)<tbody\b{_INSIDE}>(.*?)(?:</tbody\s*>|\z)"
TABLE_ROW = rf"(?is)<tr\b{_INSIDE}>(.*?)</tr\s*>"
DATA_CELL = rf"(?is)<td\b{_INSIDE}>(.*?)</td\s*>"
TAG = rf"(?s)<{_INSIDE}>|<[^>]*>"
ENTITY = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});"
EDGE_SPACE = r"(?U)^\s+|\s+$"

NAMED_ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
# Looked up first, since nearly every reference is one of these.
COMMON_ENTITIES = ["amp", "lt", "gt", "quot", "apos", "nbsp"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _code_point(n: Column) -> Column:
    """The one-character string of a Unicode code point; invalid points become U+FFFD."""
    valid = (n > 0) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    cp = F.when(valid, n).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _entity_char(token: Column) -> Column:
    """What a reference stands for; an unknown name stays as written."""
    hex_value = F.conv(F.substring(token, 3, 8), 16, 10).cast("long")
    dec_value = F.substring(token, 2, 8).cast("long")
    char = F.when(token.rlike("^#[xX]"), _code_point(hex_value)).when(token.startswith("#"), _code_point(dec_value))
    for name in COMMON_ENTITIES:
        char = char.when(token == name, F.lit(NAMED_ENTITIES[name]))
    # One constant map: a branch for each of some 2,000 names would take seconds to plan.
    named = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string,string>")
    return char.otherwise(F.coalesce(F.try_element_at(named, token), F.concat(F.lit("&"), token, F.lit(";"))))


def decode_entities(text: Column) -> Column:
    """Decode character references in one pass, so '&amp;lt;' becomes '&lt;' and not '<'."""
    pieces = F.split(text, ENTITY, -1)
    chars = F.transform(F.regexp_extract_all(text, F.lit(ENTITY), 1), _entity_char)
    joined = F.array_join(F.zip_with(pieces, chars, lambda p, c: F.concat(p, F.coalesce(c, F.lit("")))), "")
    return F.when(F.instr(text, "&") > 0, joined).otherwise(text)


def cell_text(raw: Column) -> Column:
    """Visible text of a cell: tags removed, entities decoded, edge white space trimmed."""
    return F.regexp_replace(decode_entities(F.regexp_replace(raw, TAG, "")), EDGE_SPACE, "")


def _inside(crosstab: Column) -> Column:
    """The first crosstab table and all that follows it, if the element that ``crosstab`` starts with is still open there."""
    parts = F.split(crosstab, TABLE, 2)

    def table(parts: Column) -> Column:
        before = F.get(parts, F.lit(0))
        name = F.regexp_extract(before, "^<([A-Za-z0-9]+)", 1)
        opened, closed = (F.regexp_count(before, F.concat(F.lit(f"(?i)<{slash}"), name, F.lit(r"\b"))) for slash in ("", "/"))
        return F.when((F.size(parts) > 1) & (opened > closed), F.get(parts, F.lit(1)))

    return _with(parts, table)


def _outer_table(html: Column) -> Column:
    """The inside of the table that ``html`` starts with; of a table within it only the text is left."""
    def add(state: Column, piece: Column) -> Column:
        depth = state["depth"] + F.when(piece.startswith("</"), -1).otherwise(1)
        text = F.when(depth > 1, F.regexp_replace(piece, TAG, "")).when(depth == 1, F.regexp_replace(piece, r"(?i)^</?table\b[^>]*>", "")).otherwise("")
        return F.when(state["depth"] == 0, state).otherwise(F.struct(depth.alias("depth"), F.concat(state["text"], text).alias("text")))

    def read(pieces: Column) -> Column:
        start = F.struct(F.lit(1).alias("depth"), F.get(pieces, F.lit(0)).alias("text"))
        return F.aggregate(F.slice(pieces, F.lit(2), F.size(pieces)), start, add)["text"]

    return _with(F.split(html, r"(?i)(?=</?table\b)", -1), read)


def crosstab_rows(html: Column) -> Column:
    """``array<string>`` of the inner HTML of each body row of the crosstab; empty if there is none."""
    html = F.when(F.instr(html, "<!--") > 0, F.regexp_replace(html, COMMENT, "")).otherwise(html)

    def first_table(pieces: Column) -> Column:
        # The first piece lies before any crosstab element.  Nearly always there is one, and its text is searched for a table.
        starts = F.sequence(F.lit(2), F.greatest(F.size(pieces), F.lit(2)))
        found = F.transform(starts, lambda i: _inside(F.array_join(F.slice(pieces, i, F.size(pieces)), "")))
        return F.get(F.array_compact(found), F.lit(0))

    body = F.regexp_extract(_outer_table(_with(F.split(F.concat(F.lit(" "), html), CROSSTAB, -1), first_table)), TABLE_BODY, 1)
    return F.coalesce(F.regexp_extract_all(body, F.lit(TABLE_ROW), 1), F.array().cast("array<string>"))


def row_cells(row_html: Column) -> Column:
    """``array<string>`` of the text of each ``td`` of a row."""
    return F.transform(F.regexp_extract_all(row_html, F.lit(DATA_CELL), 1), cell_text)


def csv_field(cell: Column) -> Column:
    """A cell as a CSV field: wrapped in quotes, inner quotes doubled, when it holds a comma, quote or line break."""
    needs = cell.rlike(r'[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(cell, '"', '""'), F.lit('"'))).otherwise(cell)


def csv_line(cells: Column) -> Column:
    return F.array_join(F.transform(cells, csv_field), ",")
