"""A copy of a table folder where one company holds about a third of the rows of some tables."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from staymetrics.sources.schemas import SOURCE_TABLES
from staymetrics.sources.tables import table_path

# Rows are picked by a key where jobs de-duplicate on it, so every copy of a repeated key moves
# together and "any copy of the key" stays a deterministic choice; counter rows by position.
SKEWED_TABLES = {"reservations": "id", "attendance_conversations": "attendance_id", "daily_indicators": None}


def move_every_third_row_to_busiest_company(table: pa.Table, key: str | None) -> pa.Table:
    companies = table.column("company_id")
    counts = pc.value_counts(companies.drop_null())
    hot = counts.field("values")[pc.index(counts.field("counts"), pc.max(counts.field("counts"))).as_py()]
    if key is None:
        moved = pa.array(np.arange(table.num_rows) % 3 == 0)
    else:
        keys = table.column(key).to_numpy(zero_copy_only=False)
        moved = pa.array(np.nan_to_num(keys.astype("float64"), nan=1.0) % 3 == 0)
    skewed = table.set_column(table.schema.get_field_index("company_id"), "company_id", pc.if_else(moved, hot, companies))
    share = pc.mean(pc.equal(skewed.column("company_id"), hot).cast("int8")).as_py()
    assert share > 0.3
    return skewed


def skewed_copy(src: str, dest: str) -> str:
    """Copy ``src`` into the new folder ``dest``, skewing ``SKEWED_TABLES``; returns ``dest``."""
    os.makedirs(dest, exist_ok=True)
    for name in SOURCE_TABLES:
        if name not in SKEWED_TABLES:
            shutil.copy(table_path(src, name), table_path(dest, name))
    # Made-up skew for the tests: real rows, reassigned so that one company holds over a third.
    for name, key in SKEWED_TABLES.items():
        table = pq.read_table(table_path(src, name))
        pq.write_table(move_every_third_row_to_busiest_company(table, key), table_path(dest, name))
    return dest
