"""Typed access to JSON text through Spark's VARIANT type.

Topic values and collector posts are JSON objects whose field types matter: a
``ts`` sent as a quoted string is not a timestamp.  ``try_parse_json`` parses
once per row on the JVM; ``schema_of_variant`` then tells a JSON integer from a
string or a decimal without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with new ``columns`` that are computed once per row.

    They are produced by a one-element ``inline`` generator.  Filters on them then stay
    above the generator; without it the optimizer would repeat their expressions in every
    predicate it pushes down.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_parsed(df: DataFrame, text_col: str, alias: str = "_v") -> DataFrame:
    """Adds ``alias``: the VARIANT of ``text_col`` when the whole text is one JSON
    object, else null.  Each row is parsed once.

    Spark's JSON parser stops after the first complete value and ignores what
    follows, so ``{"a":1}}`` would parse.  The text is therefore parsed inside
    an array with its own checksum behind it, ``[text,"checksum"]``: whatever follows
    the object then breaks the array or takes the checksum's place, and no text
    can name its own.  The text must also start with ``{`` (JSON white space before it allowed).
    """
    text = F.col(text_col)
    checksum = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]')))
    parsed = computed_once(df, {"_checksum": checksum, "_wrapped": wrapped})
    single = F.try_variant_get(F.col("_wrapped"), "$[1]", "string") == F.col("_checksum")
    shaped = text.rlike(r"^[ \t\n\r]*\{")
    value = F.when(single & shaped, F.variant_get(F.col("_wrapped"), "$[0]", "variant"))
    return computed_once(parsed, {alias: value}).drop("_wrapped", "_checksum")


def _path(field: str) -> str:
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field_kind(v: Column, field: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID (JSON null); null when the field is missing."""
    return F.schema_of_variant(F.variant_get(v, _path(field), "variant"))


def string_field(v: Column, field: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(field_kind(v, field) == "STRING", F.try_variant_get(v, _path(field), "string"))


def integer_field(v: Column, field: str) -> Column:
    """The field as BIGINT when it is a JSON integer (not quoted, no fraction), else null."""
    return F.when(field_kind(v, field) == "BIGINT", F.try_variant_get(v, _path(field), "bigint"))


def text_field(v: Column, field: str) -> Column:
    """Strings as given, numbers as their digits, objects and arrays as JSON; null or
    missing gives null."""
    kind = field_kind(v, field)
    sub = F.variant_get(v, _path(field), "variant")
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(sub))
            .otherwise(F.try_variant_get(v, _path(field), "string")))


def non_empty(c: Column) -> Column:
    """True for a non-null, non-empty string."""
    return F.coalesce(c != F.lit(""), F.lit(False))
