"""The tally: one grouping that answers every set question about two tables.

Both sides are tagged, stacked and grouped on all compared columns, counting
each side's rows as ``n_a`` and ``n_b``.  From that one shuffle (with map-side
partial aggregation, so a value repeated a billion times costs one record per
task) follow:

* the rows of A missing from B (``n_a > 0 and n_b = 0``) and the reverse,
* the distinct row counts of each side,
* per-key row counts of each side, by grouping the tally again.

Grouping is on the values themselves, never on a row hash, because hashes of
different rows can collide (``xxhash64(NULL, 'a') = xxhash64('a', NULL)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetting.functions.columns import qcol
from vetting.functions.types import align_pair

def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


N_A = "_n_a"
N_B = "_n_b"
SLOT_INDEX = "_col"


@dataclass(frozen=True)
class AlignedPair:
    """Source and target projected to the same column names and comparable types."""

    source: DataFrame
    target: DataFrame
    columns: list[str]


def align(source: DataFrame, source_cols: list[str], target: DataFrame, target_cols: list[str]) -> AlignedPair:
    """Project both sides onto paired columns; target columns take the source names.

    Pairs are taken by position.  Each pair is cast to one comparable type
    (see :mod:`vetting.functions.types`).
    """
    if len(source_cols) != len(target_cols):
        raise ValueError(
            f"source lists {len(source_cols)} columns and target {len(target_cols)}; they pair by position"
        )
    s_types = {f.name: f.dataType for f in source.schema.fields}
    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_exprs, t_exprs = [], []
    for s, t in zip(source_cols, target_cols):
        a, b = align_pair(qcol(s), s_types[s], qcol(t), t_types[t])
        s_exprs.append(a.alias(s))
        t_exprs.append(b.alias(s))
    return AlignedPair(source.select(*s_exprs), target.select(*t_exprs), list(source_cols))


def align_by_name(source: DataFrame, target: DataFrame, rename: dict[str, str] | None = None) -> AlignedPair:
    """Pair every source column with the target column of the same name (or its renamed partner).

    Unpaired columns on either side are an error: silently dropping one would
    let a real difference pass.
    """
    rename = dict(rename or {})
    t_lower = {c.lower(): c for c in target.columns}
    s_cols, t_cols = [], []
    for s in source.columns:
        partner = rename.get(s, s)
        if partner.lower() not in t_lower:
            raise ValueError(f"source column {s!r} has no target column {partner!r}")
        s_cols.append(s)
        t_cols.append(t_lower[partner.lower()])
    extra = set(target.columns) - set(t_cols)
    if extra:
        raise ValueError(f"target columns without a source partner: {sorted(extra)}")
    return align(source, s_cols, target, t_cols)


def tally(pair: AlignedPair) -> DataFrame:
    """Distinct rows of both sides with each side's row count (``_n_a``, ``_n_b``)."""
    cols = [qcol(c) for c in pair.columns]
    a = pair.source.select(*cols, F.lit(1).cast("long").alias(N_A), F.lit(0).cast("long").alias(N_B))
    b = pair.target.select(*cols, F.lit(0).cast("long").alias(N_A), F.lit(1).cast("long").alias(N_B))
    return a.unionByName(b).groupBy(*cols).agg(F.sum(N_A).alias(N_A), F.sum(N_B).alias(N_B))


def only_in_source(pair: AlignedPair) -> DataFrame:
    """Distinct source rows equal to no target row (``EXCEPT DISTINCT``, NULL equal to NULL)."""
    t = tally(pair)
    return t.filter((F.col(N_A) > 0) & (F.col(N_B) == 0)).select(*[qcol(c) for c in pair.columns])


_COMPLEX = (T.ArrayType, T.MapType, T.StructType)


def value_text(column: str, dtype: T.DataType) -> str | None:
    """SQL for a text key of a scalar value that is one-to-one within a column of this type.

    Equal values (in the sense of grouping: NaN equals NaN, -0.0 equals 0.0)
    get equal keys and different values different ones; NULL stays NULL.
    Timestamps use epoch microseconds, so a daylight-saving overlap cannot map
    two instants to one local time.  Complex types have no text key (None).
    """
    c = _quoted(column)
    if isinstance(dtype, _COMPLEX):
        return None
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return f"CASE WHEN {c} = 0 THEN '0' ELSE CAST({c} AS STRING) END"
    if isinstance(dtype, T.TimestampType):
        return f"CAST(unix_micros({c}) AS STRING)"
    if isinstance(dtype, T.BinaryType):
        return f"hex({c})"
    return f"CAST({c} AS STRING)"


def _value_slots(pair: AlignedPair) -> tuple[list[T.DataType], dict[str, int]]:
    """Slot 0 holds the text key of every scalar column; each complex type gets a typed slot of its own."""
    types: list[T.DataType] = [T.StringType()]
    slot_of: dict[str, int] = {}
    for f in pair.source.schema.fields:
        if value_text(f.name, f.dataType) is not None:
            slot_of[f.name] = 0
            continue
        if f.dataType not in types[1:]:
            types.append(f.dataType)
        slot_of[f.name] = 1 + types[1:].index(f.dataType)
    return types, slot_of


def set_summary(pair: AlignedPair) -> DataFrame:
    """One row: ``a_minus_b``, ``b_minus_a``, ``distinct_a``, ``distinct_b`` and ``diff_columns``.

    ``diff_columns`` names, in source order joined by ', ', the columns whose
    set of distinct values (NULL counted as a value) differs between sides.

    Plan: the tally, then one explode of each distinct row into a row-level
    record (index -1) and one record per column holding a compact text key of
    that column's value (see :func:`value_text`), grouped by (index, value)
    with partial aggregation, then a final one-row aggregate.  Two shuffles,
    one action, and the number of scans does not grow with the number of
    columns; the exploded records stay narrow whatever the mix of types.
    """
    t = tally(pair)
    types, slot_of = _value_slots(pair)
    slot_names = [f"_v{i}" for i in range(len(types))]
    col_types = {f.name: f.dataType for f in pair.source.schema.fields}

    def entry(index: int, column: str | None) -> str:
        fields = [f"'{SLOT_INDEX}', {index}"]
        for i, (name, dtype) in enumerate(zip(slot_names, types)):
            if column is not None and slot_of[column] == i:
                value = value_text(column, col_types[column]) if i == 0 else _quoted(column)
                fields.append(f"'{name}', {value}")
            else:
                fields.append(f"'{name}', CAST(NULL AS {dtype.simpleString()})")
        return "named_struct(" + ", ".join(fields) + ")"

    # One SQL expression, parsed once, instead of hundreds of Column calls for wide tables.
    entries = F.expr("array(" + ", ".join([entry(-1, None)] + [entry(i, c) for i, c in enumerate(pair.columns)]) + ")")
    exploded = t.select(F.explode(entries).alias("_e"), (F.col(N_A) > 0).alias("_in_a"),
                        (F.col(N_B) > 0).alias("_in_b")).select("_e.*", "_in_a", "_in_b")
    per_value = exploded.groupBy(SLOT_INDEX, *slot_names).agg(
        F.expr("max(_in_a)").alias("_any_a"),
        F.expr("max(_in_b)").alias("_any_b"),
        F.expr("count_if(_in_a AND NOT _in_b)").alias("_only_a"),
        F.expr("count_if(_in_b AND NOT _in_a)").alias("_only_b"),
        F.expr("count_if(_in_a)").alias("_dist_a"),
        F.expr("count_if(_in_b)").alias("_dist_b"),
    )
    names = "array(" + ", ".join(_sql_string(c) for c in pair.columns) + ")" if pair.columns else "array()"
    row_level = f"{SLOT_INDEX} = -1"
    return per_value.selectExpr(
        *[f"CAST(coalesce(sum(CASE WHEN {row_level} THEN {c} END), 0) AS BIGINT) AS {out}"
          for c, out in (("_only_a", "a_minus_b"), ("_only_b", "b_minus_a"),
                         ("_dist_a", "distinct_a"), ("_dist_b", "distinct_b"))],
        f"array_join(transform(array_sort(collect_set(CASE WHEN {SLOT_INDEX} >= 0 AND _any_a <> _any_b "
        f"THEN {SLOT_INDEX} END)), i -> element_at({names}, i + 1)), ', ') AS diff_columns",
    )


def key_and_row_summary(pair: AlignedPair, keys: list[str]) -> DataFrame:
    """One row with what a file comparison needs, from the tally regrouped by key.

    Columns: ``distinct_a``, ``distinct_b``, ``a_minus_b``, ``null_rows_a``,
    ``null_rows_b`` (rows with a NULL in any column), ``dup_rows_a``,
    ``dup_rows_b`` (rows in key groups of more than one row; NULL keys form
    one group).
    """
    t = tally(pair)
    cols = [qcol(c) for c in pair.columns]
    has_null = F.lit(False)
    for c in cols:
        has_null = has_null | c.isNull()
    na, nb = F.col(N_A), F.col(N_B)
    per_key = t.groupBy(*[qcol(k) for k in keys]).agg(
        F.sum(na).alias("_ka"),
        F.sum(nb).alias("_kb"),
        F.count_if(na > 0).alias("_da"),
        F.count_if(nb > 0).alias("_db"),
        F.count_if((na > 0) & (nb == 0)).alias("_ao"),
        F.sum(F.when(has_null, na).otherwise(0)).alias("_nla"),
        F.sum(F.when(has_null, nb).otherwise(0)).alias("_nlb"),
    )

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_key.agg(
        total(F.col("_da")).alias("distinct_a"),
        total(F.col("_db")).alias("distinct_b"),
        total(F.col("_ao")).alias("a_minus_b"),
        total(F.col("_nla")).alias("null_rows_a"),
        total(F.col("_nlb")).alias("null_rows_b"),
        total(F.when(F.col("_ka") > 1, F.col("_ka"))).alias("dup_rows_a"),
        total(F.when(F.col("_kb") > 1, F.col("_kb"))).alias("dup_rows_b"),
    )
