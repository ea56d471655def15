"""A warehouse: named tables in namespaces, resolved to DataFrames.

Checks address tables as ``schema.table`` strings, the way validation rules
name them.  A :class:`Warehouse` maps those names to DataFrames, either from
a folder of Parquet datasets laid out as ``<folder>/<table>.parquet`` or from
the session catalog.  Names are trimmed and compared without case.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The HR warehouse the validation jobs read: namespace -> table names.
HR_LAYOUT: dict[str, list[str]] = {
    "hr": ["employee", "department", "salgrade", "bonus"],
    "hr_copy": ["employee_copy"],
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


class Warehouse:
    """Named tables, looked up by (schema, table) without regard to case or surrounding blanks."""

    def __init__(self, tables: Mapping[tuple[str, str], DataFrame],
                 paths: Mapping[tuple[str, str], str] | None = None, spark: SparkSession | None = None):
        self._tables = {(s.strip().lower(), t.strip().lower()): df for (s, t), df in tables.items()}
        self._paths = {(s.strip().lower(), t.strip().lower()): p for (s, t), p in (paths or {}).items()}
        self._spark = spark

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, layout: Mapping[str, list[str]] = HR_LAYOUT) -> Warehouse:
        """Tables of ``<folder>/<table>.parquet``, each read only when a check first asks for it."""
        paths = {(ns, t): f"{folder.rstrip('/')}/{t}.parquet" for ns, names in layout.items() for t in names}
        return cls({}, paths, spark)

    def _get(self, key: tuple[str, str]) -> DataFrame:
        if key not in self._tables:
            self._tables[key] = self._spark.read.parquet(self._paths[key])
        return self._tables[key]

    def _keys(self) -> list[tuple[str, str]]:
        return list(dict.fromkeys(list(self._tables) + list(self._paths)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespaces: list[str]) -> Warehouse:
        tables = {}
        for ns in namespaces:
            for t in spark.catalog.listTables(ns):
                tables[(ns, t.name)] = spark.table(f"{ns}.{t.name}")
        return cls(tables)

    def names(self) -> list[tuple[str, str]]:
        return self._keys()

    def table(self, schema: str | None, table: str) -> DataFrame:
        """The table named ``schema.table``; only without a schema is a table found by its name alone, if that is unique."""
        if table is None or not str(table).strip():
            raise ValueError("a table name is required")
        s, t = (schema or "").strip().lower(), table.strip().lower()
        matches = [k for k in self._keys() if k[1] == t and s in ("", k[0])]
        if not matches:
            raise KeyError(f"no table {label(schema, table)!r} in the warehouse")
        if len(matches) > 1:
            raise KeyError(f"table name {table!r} is ambiguous; give its schema")
        return self._get(matches[0])

    def register(self, spark: SparkSession) -> None:
        """Expose every table read from files as a view ``schema.table`` in the session catalog.

        The views read the Parquet files directly, so they need no data copy
        and see the files' own schemas.  With a shared metastore the views
        are persistent and visible to other sessions, as any catalog view is.
        """
        for (ns, t), path in self._paths.items():
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}`")
            quoted = path.replace("`", "``")
            spark.sql(f"CREATE OR REPLACE VIEW `{ns}`.`{t}` AS SELECT * FROM parquet.`{quoted}`")


def label(schema: str | None, table: str) -> str:
    """The 'schema.table' label of trimmed names; just the table when no schema is given."""
    s = (schema or "").strip()
    return f"{s}.{table.strip()}" if s else table.strip()
