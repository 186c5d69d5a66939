"""Reading the source exports.

Each table is one Parquet dataset under a root folder (``<root>/<name>.parquet``). Reads use the
declared schema, so a renamed or retyped column fails loudly instead of silently drifting, and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from staymetrics.sources.schemas import OTHER_SCHEMAS, SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table read with its declared schema."""
    return spark.read.schema((SOURCE_SCHEMAS | OTHER_SCHEMAS)[name]).parquet(table_path(root, name))


class SourceTables:
    """Lazily read source tables of one root folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        self._names = set(names) if names is not None else set(SOURCE_SCHEMAS)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self.read(name)
        return self._frames[name]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def register_views(self) -> None:
        """Expose every source table as a temporary view under its own name, for SQL jobs."""
        for name in sorted(self._names):
            self[name].createOrReplaceTempView(name)
