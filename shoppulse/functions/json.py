"""JSON classification and typed field access on top of Spark's VARIANT type.

Each text is parsed once with ``try_parse_json``; fields are then read from the
binary variant, which keeps their JSON type, so "a quoted integer" and "an integer"
can be told apart from "a string" without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters JSON treats as white space around a value.
JSON_WHITESPACE = " \t\r\n"

# Variant types that hold whole numbers.
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# An integer written as text: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_json_whitespace(text: Column) -> Column:
    """The text without the JSON white space before it.

    Only the start tells what a text is, and Spark looks at every character of a text to strip its end.
    """
    return F.ltrim(text, F.lit(JSON_WHITESPACE))


def with_parsed(df: DataFrame, text_col: str, alias: str = "doc") -> DataFrame:
    """``df`` plus ``alias``, the whole text parsed once as a VARIANT, or NULL when it is not valid JSON.

    Spark's parser stops after the first value, whatever follows. So the text is parsed as one of
    two elements of an array, and the other, its own hash, must come right after it.

    Both steps use a generator (one element per row, NULL kept), which the optimizer treats as a
    boundary: later filters and projections read the parsed value instead of having the parse
    copied into each of them, which would re-parse a long line once per extracted field.

    An object may repeat a key; its last value counts. Spark allows that by a setting, which stays
    on for the session, since a plan runs only later.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text, pair = F.col(text_col), F.col("_pair")
    mark = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.when(F.try_variant_get(pair, F.lit("$[1]"), "bigint") == mark, F.variant_get(pair, "$[0]", "variant"))
    pairs = df.select("*", F.explode(F.array(parsed)).alias("_pair"))
    return pairs.select(*df.columns, F.explode(F.array(whole)).alias(alias))


def document_kind(text: Column, doc: Column) -> Column:
    """Classify a text as 'object', 'empty', 'not_object' or 'bad_json'.

    ``doc`` must be the text as ``with_parsed`` gives it.
    """
    trimmed = strip_json_whitespace(text)
    return (
        F.when(trimmed == "", F.lit("empty"))
        .when(doc.isNull(), F.lit("bad_json"))
        .when(F.substring(trimmed, 1, 1) == "{", F.lit("object"))
        .otherwise(F.lit("not_object"))
    )


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` ('$.a.b'); NULL when absent, a variant null for JSON null."""
    return F.variant_get(doc, path, "variant")


def present(doc: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    return is_object(doc, path) | F.coalesce(json_type(doc, path) != "VOID", F.lit(False))


def json_type(doc: Column, path: str) -> Column:
    """Type name of the value at ``path``: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID', ..."""
    return F.schema_of_variant(field(doc, path))


def is_object(doc: Column, path: str) -> Column:
    """True for an object, which alone can be read as a struct; one without fields copies nothing."""
    return F.try_variant_get(doc, F.lit(path), "struct<>").isNotNull()


def is_string(doc: Column, path: str) -> Column:
    return F.coalesce(json_type(doc, path) == "STRING", F.lit(False))


def text(doc: Column, path: str) -> Column:
    """The value at ``path`` as a string: string contents as written, other values as JSON text."""
    return F.variant_get(doc, path, "string")


def with_values(df: DataFrame, values: dict[str, Column], alias: str) -> DataFrame:
    """``df`` plus ``alias``, a struct of ``values``, each of which is computed once for a row.

    Conditions and casts that use a value several times would otherwise read it from the document
    each time. Values in the struct are computed even if nothing uses them.
    """
    return df.select("*", F.explode(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))).alias(alias))


def typed_text(doc: Column, path: str) -> Column:
    """The value at ``path`` as a struct of its type name (``kind``) and ``text``, both NULL when absent."""
    return F.struct(json_type(doc, path).alias("kind"), text(doc, path).alias("text"))


def integer_value(doc: Column, path: str, sql_type: str = "bigint") -> Column:
    """The integer at ``path``, from a JSON integer or a quoted integer, or NULL.

    NULL also when the value does not fit ``sql_type``.
    """
    return integer_of(typed_text(doc, path), sql_type)


def integer_of(value: Column, sql_type: str = "bigint") -> Column:
    """The same for a value given as ``typed_text``."""
    kind, raw = value["kind"], value["text"]
    ok = kind.isin(*_INTEGRAL_TYPES) | ((kind == "STRING") & raw.rlike(INTEGER_TEXT))
    return F.when(ok, raw.try_cast(sql_type))


def texts_where(doc: Column, path: str, kind: str, value: str, name: str) -> Column:
    """The non-empty strings called ``name`` in those objects of an array whose ``kind`` is ``value``."""
    elements = F.coalesce(F.try_variant_get(doc, F.lit(path), "array<variant>"), F.array().cast("array<variant>"))

    def string(element: Column, key: str) -> Column:
        found = F.try_variant_get(element, F.lit(f"$.{key}"), "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, F.lit("$"), "string"))

    named = F.filter(elements, lambda element: (string(element, kind) == value) & (string(element, name) != ""))
    return F.transform(named, lambda element: string(element, name))


def optional_integer(value: Column, sql_type: str = "bigint") -> Column:
    """The integer of a ``typed_text``, 0 when it is absent or null.

    NULL when the value is present, not null and not a (quoted) integer.
    """
    missing = value["kind"].isNull() | (value["kind"] == "VOID")
    return F.when(missing, F.lit(0).cast(sql_type)).otherwise(integer_of(value, sql_type))
