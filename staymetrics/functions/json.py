"""JSON access for text columns, following one scalar rule everywhere.

The value at a path is returned as text when it is a string, a number (its JSON spelling) or a
boolean (``true`` / ``false``). It is NULL when the document is NULL or malformed, the key is
missing, or the value is JSON null, an object or an array.

Documents are parsed into Spark's ``VARIANT`` type with ``try_parse_json`` (malformed text gives
NULL instead of failing the job) and read with ``try_variant_get``; both run inside the JVM and
whole-stage code generation. Parse a column once with :func:`parse` and pass the variant column
to several extractions so each document is parsed a single time.

Known limits of the variant encoding: a decimal's trailing zeros are not kept (``1.50`` reads as
``1.5``). Of a repeated key the last value counts, once ``session.configure_session`` has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as given by schema_of_variant) that are not scalars.
_NOT_SCALAR = "^(OBJECT|ARRAY|VOID)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text into a variant; malformed text and NULL give NULL.

    The parser stops after the first document. Text is one document only if it is also valid as the
    single element of an array and as the value of an object key.
    """
    t = _col(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(t))


def is_well_formed(text: Column | str) -> Column:
    """True when the text is one well-formed JSON document, NULL for NULL input."""
    t = _col(text)
    return F.when(t.isNotNull(), parse(t).isNotNull())


def variant_scalar_text(value: Column) -> Column:
    """Text of a variant scalar; NULL for JSON null, objects and arrays.

    The type is read once per value, so a pushed-down filter over this expression re-reads the
    document as few times as possible.
    """
    return F.when(~F.schema_of_variant(value).rlike(_NOT_SCALAR), value.cast("string"))


def path_of(*steps: str | int) -> str:
    """A variant path from steps: strings are object keys, integers are array positions."""
    parts = ["$"]
    for step in steps:
        if isinstance(step, int):
            parts.append(f"[{step}]")
        else:
            parts.append("['" + step.replace("'", "\\'") + "']")
    return "".join(parts)


def scalar(doc: Column, *steps: str | int) -> Column:
    """JSON scalar as text at a path of steps, from a parsed variant column.

    An integer step matches the array position or, for an object, the key spelled as that
    number, so ``scalar(doc, 0, "contractId")`` reads both ``[{"contractId": 1}]`` and
    ``{"0": {"contractId": 1}}``.
    """
    if not any(isinstance(s, int) for s in steps):
        return variant_scalar_text(F.try_variant_get(doc, path_of(*steps), "variant"))
    variants: list[list[str | int]] = [[]]
    for step in steps:
        if isinstance(step, int):
            variants = [v + [step] for v in variants] + [v + [str(step)] for v in variants]
        else:
            variants = [v + [step] for v in variants]
    return F.coalesce(*[variant_scalar_text(F.try_variant_get(doc, path_of(*v), "variant")) for v in variants])


def first_scalar(doc: Column, keys: Sequence[str]) -> Column:
    """The first non-NULL scalar among top-level keys, in order; an empty string counts."""
    return F.coalesce(*[scalar(doc, k) for k in keys])


def array_elements(doc: Column) -> Column:
    """The document as an array of variants; NULL when it is not an array."""
    return F.try_variant_get(doc, "$", "array<variant>")


def element_text(value: Column) -> Column:
    """An array element as text: strings unquoted, numbers and booleans as spelled, JSON null as
    NULL, objects and arrays as their JSON text."""
    kind = F.schema_of_variant(value)
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(is_container, F.to_json(value)).when(kind != "VOID", value.cast("string"))


def element_json_unquoted(value: Column) -> Column:
    """An array element's JSON text with every double quote removed."""
    return F.replace(F.to_json(value), F.lit('"'), F.lit(""))


def array_problem(text: Column | str) -> Column:
    """Why a text is not a JSON array of strings, numbers and nulls: 'malformed', 'not_array',
    'nested', 'boolean' or NULL."""
    t = _col(text)
    doc = parse(t)
    arr = array_elements(doc)
    nested = F.exists(arr, lambda e: F.schema_of_variant(e).startswith("OBJECT") | F.schema_of_variant(e).startswith("ARRAY"))
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(arr.isNull(), F.lit("not_array"))
        .when(nested, F.lit("nested"))
        .when(F.exists(arr, lambda e: F.schema_of_variant(e) == "BOOLEAN"), F.lit("boolean"))
    )
