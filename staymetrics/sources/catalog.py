"""Source exports as catalog tables, spread over one database per product area.

SQL statements then name every source as ``database.table``, and one statement may span databases.
Reports can read their sources from the catalog as well: ``CatalogTables`` stands in for
``SourceTables`` where the exports are kept as tables instead of files under one folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from staymetrics.sources.schemas import SOURCE_SCHEMAS
from staymetrics.sources.tables import SourceTables, table_path

#: Tables of each database.
SOURCE_DATABASES: dict[str, tuple[str, ...]] = {
    "hotels": ("companies", "countries"),
    "bookings": ("reservations",),
    "messaging": ("daily_indicators", "attendance_conversations"),
    "sales": ("contracts", "flow_contracts", "flow_plans"),
    "workflows": ("flow_orgs", "flow_runs", "flow_events"),
    "credits": ("wallets",),
}


def quoted(*parts: str) -> str:
    """An identifier for SQL text."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_exports(spark: SparkSession, root: str, databases: Mapping[str, Sequence[str]] = SOURCE_DATABASES) -> None:
    """Name the exports under ``root`` in the catalog, replacing what had those names before.

    Each name is a view with the table's declared columns, so nothing is copied.
    """
    for database, names in databases.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name in names:
            columns = ", ".join(quoted(c) for c in SOURCE_SCHEMAS[name].names)
            spark.sql(f"CREATE OR REPLACE VIEW {quoted(database, name)} AS SELECT {columns} FROM parquet.{quoted(table_path(root, name))}")


class CatalogTables(SourceTables):
    """Source tables read from catalog databases, with the columns and types that reports expect."""

    def __init__(self, spark: SparkSession, databases: Mapping[str, Sequence[str]] = SOURCE_DATABASES):
        self._database = {name: database for database, names in databases.items() for name in names}
        super().__init__(spark, "", self._database)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(quoted(self._database[name], name)).to(SOURCE_SCHEMAS[name])
