"""The source check lists every table and refuses a refresh when a column is missing or retyped."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from staymetrics import jobs
from staymetrics.publish import refresh as RF
from staymetrics.sources.schemas import SOURCE_TABLES
from staymetrics.sources.tables import table_path


def test_all_tables_match(spark, sf001):
    rows = {r.table_name: r for r in jobs.source_schema_check(spark, sf001).collect()}
    assert set(rows) == set(SOURCE_TABLES)
    assert all(r.ok for r in rows.values())
    assert rows["reservations"].n_rows == spark.read.parquet(table_path(sf001, "reservations")).count()


def test_malformed_tenant_list_blocks_refresh(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="tenants-")
    for name in SOURCE_TABLES:
        if name != "flow_orgs":
            shutil.copy(table_path(src, name), table_path(root, name))
    orgs = spark.read.parquet(table_path(src, "flow_orgs"))
    # A made-up broken list for the test: a nested object inside the id array.
    broken = orgs.withColumn(
        "ids_external_partner",
        F.when(F.col("id_organization") == orgs.agg(F.min("id_organization")).first()[0], F.lit('[{"id": 1}]')).otherwise(
            F.col("ids_external_partner")
        ),
    )
    broken.write.parquet(table_path(root, "flow_orgs"))
    problems = [tuple(r)[2] for r in jobs.tenant_id_array_validation(spark, root).collect()]
    assert problems == ["nested"]
    target = tempfile.mkdtemp(prefix="tenants-target-")
    with pytest.raises(RF.InvalidTenantLists):
        RF.refresh_reports(spark, root, target)
