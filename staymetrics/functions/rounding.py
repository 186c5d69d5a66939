"""Rounding of report doubles before they are published.

Values are scaled in double arithmetic, rounded to the nearest integer with ties to even, and
scaled back, so 0.125 gives 0.12, 2.675 gives 2.68 and 1.015 gives 1.01 (their binary values
decide). NULL stays NULL and columns of other types are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    scale = float(10**digits)
    return F.rint(v * F.lit(scale)) / F.lit(scale)


def round_double_columns(df: DataFrame, digits: int = 2, overrides: dict[str, int] | None = None) -> DataFrame:
    """Round every top-level double column, keeping column order and names.

    ``overrides`` gives other digit counts for named columns (ratios kept to 4 places, say).
    """
    overrides = overrides or {}
    changes = {
        f.name: round_half_even(F.col(f.name), overrides.get(f.name, digits))
        for f in df.schema.fields
        if isinstance(f.dataType, DoubleType)
    }
    return df.withColumns(changes) if changes else df
