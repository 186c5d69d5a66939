"""Keyed tables that are merged into part by part.

Rows are split over parts by a hash of their key, each part in a folder of its own. A merge rewrites the
parts that arriving rows fall into and writes a new list of current parts; files of all other parts stay
as they are. The list becomes current with one entry in the publication log, so readers see the table
before or after a merge, never between.

Rows keep their place in the order of arrival. A row is replaced only by one that arrived later, so the
result does not depend on how rows are split into merges, and merging the same rows again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymetrics.operators.dedup import last_per_key
from staymetrics.publish.tables import latest_publication, publish_table, read_published

PARTS_SETTING = "spark.staymetrics.merge.parts"
DEFAULT_PARTS = 16


def _current_parts(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    if latest_publication(spark, root, name) is None:
        return {}
    return dict(read_published(spark, root, name).select("part", "path").collect())


def merge_rows(
    batch: DataFrame, name: str, root: str, keys: Sequence[str], order: Sequence[str], afresh: bool = False, run_id: str | None = None
) -> None:
    """Merge ``batch`` into table ``name``: per key the last row by ``order`` stays. NULL is a key value.

    ``afresh`` starts from an empty table. The number of parts is a session setting, read when a table
    begins; choose it so that one part fits well into a task.
    """
    spark = batch.sparkSession
    current = {} if afresh else _current_parts(spark, root, name)
    parts = len(current) or int(spark.conf.get(PARTS_SETTING, str(DEFAULT_PARTS)))
    part_of_key = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    touched = [r[0] for r in batch.select(part_of_key).distinct().collect()]
    before = [current[part] for part in touched if current.get(part)]
    rows = batch.unionByName(spark.read.schema(batch.schema).parquet(*before)) if before else batch
    merged = last_per_key(rows.select("*", part_of_key.alias("_part"), F.struct(*order).alias("_order")), [*keys, "_part"], ["_order"])
    folder = f"{root}/{name}/parts-{uuid.uuid4().hex}"
    merged.repartition("_part").write.partitionBy("_part").parquet(folder)
    current = {**current, **{part: f"{folder}/_part={part}" for part in touched}}
    listed = [(part, current.get(part)) for part in range(parts)]
    publish_table(spark.createDataFrame(listed, "part int, path string").coalesce(1), name, root, run_id=run_id)


def read_merged(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """All rows of a merged table, with the columns of ``schema``."""
    paths = [path for path in _current_parts(spark, root, name).values() if path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
