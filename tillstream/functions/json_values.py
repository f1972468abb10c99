"""Strict parsing of JSON payloads in the format the feed producers write.

Keys are case-sensitive, duplicate keys take their last value, and an unquoted NaN is a number.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# A random key, like a MIME boundary, so payloads cannot collide with it or spoof it.
_END_SENTINEL = f"end_{uuid4().hex[:12]}"


def _has_bare_infinity(text: Column) -> Column:
    """Detect unquoted `Infinity` or `INF`, which the NaN option allows but no producer sends."""
    has_substring = text.contains("Infinity") | text.contains("INF")
    return has_substring & F.regexp_replace(text, _STRING_TOKEN, "").contains("I")


def parse_document(
    text: Column, field_types: Mapping[str, str] | None = None
) -> Column:
    """Parse JSON into the given fields, or a string map by default. See `extract_single_object`.

    `from_json` stops after the first value and ignores the rest. The text is therefore wrapped
    in an array ending in a sentinel object, so that trailing content can be detected.
    """
    body_type = "map<string, string>"
    if field_types is not None:
        fields = {**field_types, _END_SENTINEL: "string"}
        body_type = (
            f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>"
        )
    prefix = f'{{"{_END_SENTINEL}":['
    suffix = f',{{"{_END_SENTINEL}":""}}]}}'
    schema = f"{_END_SENTINEL} array<{body_type}>, corrupt string"
    wrapped = F.when(
        ~_has_bare_infinity(text), F.concat(F.lit(prefix), text, F.lit(suffix))
    )
    return F.from_json(wrapped, schema, _READ_OPTIONS)


def extract_single_object(document: Column) -> Column:
    """Return a parsed document's body if the input was exactly one JSON object, else null."""
    objects = document[_END_SENTINEL]
    is_single_object = (F.array_size(objects) == 2) & F.get(objects, 1)[
        _END_SENTINEL
    ].isNotNull()
    return F.when(is_single_object & document["corrupt"].isNull(), F.get(objects, 0))


def is_present(value: Column) -> Column:
    """Return whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_int(value: Column) -> Column:
    """Cast an integer variant to a 32-bit int; others, including `28.0` and `"28"`, yield null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_float(value: Column) -> Column:
    """Cast a numeric variant to a 32-bit float; others, including quoted numbers, yield null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("DECIMAL", "BIGINT", "DOUBLE"), value.try_cast("float")
    )


def json_string(value: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def mark_strings(text: Column) -> Column:
    """Prefix every key and string with a marker, so `"28"` and `28` differ when parsed as text."""
    return F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')


def marked_key(name: str) -> str:
    """Return the key with the prefix that `mark_strings` adds."""
    return f"{_STRING_MARKER}{name}"


def unmark(marked: Column) -> Column:
    """Strip the `mark_strings` prefix from a key or string."""
    return F.substr(marked, F.lit(len(_STRING_MARKER) + 1))


def value_kind(marked: Column) -> Column:
    """Return the type of a JSON value parsed as text after `mark_strings`."""
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(_STRING_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked == '"NaN"', "nan")
        .when(marked.contains(".") | marked.contains("Infinity"), "decimal")
        .otherwise("integer")
    )


def marked_to_variant(marked: Column) -> Column:
    """Convert text parsed after `mark_strings` to a variant; objects and arrays become `[]`."""
    return (
        F.when(marked.startswith(_STRING_MARKER), unmark(marked).cast("variant"))
        .when(
            marked.startswith("{") | marked.startswith("["), F.parse_json(F.lit("[]"))
        )
        .when(
            marked.startswith('"'),
            F.btrim(marked, F.lit('"')).cast("double").cast("variant"),
        )
        .otherwise(F.try_parse_json(marked))
    )
