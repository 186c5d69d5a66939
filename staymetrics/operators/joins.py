"""Join building blocks.

Catalyst and adaptive execution choose the join algorithm from measured sizes. The helpers here
only encode the report semantics (look-back windows and id-list expansion).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions import json as J
from staymetrics.functions.dates import midnight


def lookback_join(
    anchors: DataFrame,
    facts: DataFrame,
    key: str,
    anchor_time: str,
    fact_day: str,
    days: int,
) -> DataFrame:
    """Pair each anchor with the same key's fact rows whose day starts in
    ``[anchor_time - days, anchor_time)``.

    The equality on ``key`` lets Spark run a sort-merge (or broadcast) join, with the time
    window checked as a residual condition inside each key; no row pairs across keys are formed.
    A NULL fact day never matches.
    """
    a, f = anchors.alias("anchor"), facts.alias("fact")
    start = midnight(F.col(f"fact.{fact_day}"))
    at = F.col(f"anchor.{anchor_time}")
    cond = (
        (F.col(f"anchor.{key}") == F.col(f"fact.{key}"))
        & (start >= at - F.make_dt_interval(F.lit(days)))
        & (start < at)
    )
    fact_cols = [F.col(f"fact.{c}") for c in facts.columns if c != key]
    return a.join(f, cond, "inner").select("anchor.*", *fact_cols)


def expand_id_list(df: DataFrame, list_col: str, text: str = "element") -> DataFrame:
    """One row per element of a JSON array column, with its 0-based ``position`` and the
    element as ``element_value`` (variant) and ``listed_id`` (text).

    ``text='element'`` reads strings unquoted and numbers as spelled; ``text='unquoted'`` takes
    the element's JSON text with double quotes removed. NULL, malformed or non-array documents
    and empty arrays give no rows.
    """
    arr = J.array_elements(J.parse(F.col(list_col)))
    exploded = df.select("*", F.posexplode(arr).alias("position", "element_value"))
    to_text = J.element_text if text == "element" else J.element_json_unquoted
    return exploded.withColumn("listed_id", to_text(F.col("element_value")))
