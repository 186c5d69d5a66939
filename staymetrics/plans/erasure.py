"""Removing companies from every source table.

Company ids stand in columns and in JSON lists. A list is taken apart into its JSON tokens, so only
scalars equal to an erased id change and every other value keeps its spelling. Equal list texts are
cleaned once and the result is joined back by text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.functions import json as J

COMPANY_TABLES = ("companies", "reservations", "daily_indicators", "contracts", "attendance_conversations", "cancel_requests")
TENANT_TABLES = ("flow_runs", "flow_events")
TABLES = (*COMPANY_TABLES, "flow_orgs", *TENANT_TABLES, "wallets")

# A string with the colon of an object key, another scalar, or a bracket, comma or colon.
_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*:)?|[^"\s,:\[\]{}]+|[,:\[\]{}])'


def sandbox_companies(companies: DataFrame) -> DataFrame:
    """Ids of test accounts, which contain a point."""
    return companies.where(F.col("company_id").contains(".")).select("company_id").distinct()


def _scalar_text(token: Column) -> Column:
    """A scalar token as text; NULL for null, object keys and punctuation."""
    text = F.try_variant_get(F.try_parse_json(token), "$", "string")
    return F.when(token.rlike(r'^".*"\z'), text).when(~token.rlike(r'^(null|".*|[,:\[\]{}])\z'), token)


def _pieces(text: Column, size: int) -> Column:
    """Every piece of ``size`` characters."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))


def cleaned_lists(lists: DataFrame, erased: DataFrame) -> DataFrame:
    """``(list, cleaned, only_nulls)`` for each text in column ``list`` that names an erased company.

    In well-formed JSON the id becomes null. Malformed text that contains an id anywhere becomes NULL.
    """
    texts = lists.where("list is not null").select("list").distinct().withColumn("ok", J.is_well_formed("list"))
    tokens = texts.where("ok").select("list", F.regexp_extract_all("list", F.lit(_TOKEN), F.lit(1)).alias("tokens"))
    scalars = tokens.select("list", F.explode(F.array_distinct(F.transform("tokens", _scalar_text))).alias("company_id"))
    named = scalars.join(erased, "company_id").groupBy("list").agg(F.collect_set("company_id").alias("ids"))
    blank = F.transform("tokens", lambda t: F.when(F.array_contains("ids", _scalar_text(t)), F.lit("null")).otherwise(t))
    good = tokens.join(named, "list").select("list", blank.alias("new"))
    holds_value = F.exists("new", lambda t: _scalar_text(t).isNotNull())
    good = good.select("list", F.array_join("new", "").alias("cleaned"), (~holds_value).alias("only_nulls"))
    # Ids are looked up among the pieces of malformed text that are as long as some id.
    sizes = erased.select(F.length("company_id").alias("size")).where("size > 0").distinct().collect()
    pieces = [_pieces(F.col("list"), r.size) for r in sizes]
    bad = texts.where("not ok").select("list", F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *pieces))).alias("company_id"))
    bad = bad.join(erased, "company_id", "left_semi").select("list").distinct()
    return good.unionByName(bad.select("list", F.lit(None).cast("string").alias("cleaned"), F.lit(False).alias("only_nulls")))


def _with_cleaned(table: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """The table with cleaned lists, and whether each ``_changed`` and holds ``_only_nulls`` now."""
    changes = cleaned_lists(table.select(F.col(column).alias("list")), erased).withColumn("_changed", F.lit(True))
    joined = table.join(changes, table[column] == changes["list"], "left")
    cleaned = F.when(F.col("_changed"), F.col("cleaned")).otherwise(table[column])
    columns = [cleaned.alias(c) if c == column else table[c] for c in table.columns]
    return joined.select(*columns, F.coalesce("_changed", F.lit(False)).alias("_changed"), F.coalesce("only_nulls", F.lit(False)).alias("_only_nulls"))


def without_companies(tables: Mapping[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """Every table that names companies, without those in ``erased`` (distinct ``company_id``).

    Tenants whose list held only erased companies go, with their runs and events once no row of the
    tenant is left, and so do wallets whose first account id is erased. The two tables with lists have a
    column ``_changed`` that marks rows whose list changed.
    """
    out = {name: tables[name].join(erased, "company_id", "left_anti").select(*tables[name].columns) for name in COMPANY_TABLES}
    tenants = _with_cleaned(tables["flow_orgs"], "ids_external_partner", erased)
    kept = tenants.where(~F.col("_only_nulls"))
    out["flow_orgs"] = kept.drop("_only_nulls")
    gone = tenants.where("_only_nulls").select("id_organization").distinct().join(kept, "id_organization", "left_anti")
    for name in TENANT_TABLES:
        out[name] = tables[name].join(gone, "id_organization", "left_anti").select(*tables[name].columns)
    first = J.scalar(J.parse(F.col("account_external_ids")), 0)
    owned = tables["wallets"].withColumn("_first", first)
    wallets = owned.join(erased, owned["_first"] == erased["company_id"], "left_anti").drop("_first")
    out["wallets"] = _with_cleaned(wallets, "account_external_ids", erased).drop("_only_nulls")
    return out
