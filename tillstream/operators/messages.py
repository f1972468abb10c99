"""JSON message encoding and decoding for both batch and streaming DataFrames.

Decoding keeps one row per message with its envelope. A malformed message has null fields and
`is_object` false; it never fails the job. Request only the fields you need: the rest are skipped.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import json_values
from tillstream.functions.numbers import finite_or_null
from tillstream.functions.times import parse_day_first_date, parse_iso_date
from tillstream.operators.columns import with_computed_columns
from tillstream.operators.orders import cast_order_fields

_WRITE_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}

# Maps each non-string shopping field to the type it is parsed as and its conversion function.
_SHOPPING_FIELD_PARSERS = {
    "age": ("variant", json_values.json_int),
    "quantity": ("variant", json_values.json_int),
    "price": ("variant", json_values.json_float),
    "invoice_date": ("string", parse_iso_date),
}


def encode_shopping(lines: DataFrame, *keep: Column) -> DataFrame:
    """Encode each invoice line as `msg_value` with all ten keys; non-finite prices become null."""
    fields = {name: F.col(name) for name in schemas.SHOPPING_SCHEMA.names}
    return _encode(lines, fields | {"price": finite_or_null(F.col("price"))}, keep)


def encode_orders(orders: DataFrame, *keep: Column) -> DataFrame:
    """Encode each text order as `msg_value` with all nine keys; empty or NaN fields become null."""
    names = schemas.TEXT_ORDERS_SCHEMA.names
    fields = {name: F.when(~F.col(name).isin("", "NaN"), F.col(name)) for name in names}
    return _encode(orders, fields, keep)


def _encode(
    df: DataFrame, fields: Mapping[str, Column], keep: Collection[Column]
) -> DataFrame:
    body = F.struct(*(value.alias(name) for name, value in fields.items()))
    return df.select(
        F.to_json(body, _WRITE_OPTIONS).cast("binary").alias("msg_value"), *keep
    )


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 if the payload is null."""
    return F.coalesce(F.length("msg_value"), F.lit(0))


def _parse_json_body(messages: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    parsed = with_computed_columns(
        messages, body=json_values.parse_document(payload_text(), field_types)
    )
    body = json_values.extract_single_object(F.col("body"))
    return parsed.withColumns({"body": body, "is_object": body.isNotNull()})


def _reparse_failed_as_text(
    parsed: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Reparse messages that failed variant parsing, using an all-string schema.

    A value that is not a valid variant, such as an object with a duplicate key, nulls its record.
    """
    failed_payload = F.when(~F.col("is_object"), payload_text())
    marked_keys = {
        name: json_values.marked_key(name)
        for name, dtype in field_types.items()
        if dtype == "variant"
    }
    fallback_columns = {
        "plain": json_values.parse_document(
            failed_payload, dict.fromkeys(field_types, "string")
        ),
        "marked": json_values.parse_document(
            json_values.mark_strings(failed_payload),
            dict.fromkeys(marked_keys.values(), "string"),
        ),
    }
    objects = {
        name: json_values.extract_single_object(F.col(name))
        for name in fallback_columns
    }
    fallback_body = F.col("plain")
    for name, key in marked_keys.items():
        fallback_body = fallback_body.withField(
            name, json_values.marked_to_variant(F.col("marked")[key])
        )
    is_object = F.col("is_object") | F.col("plain").isNotNull()
    return (
        with_computed_columns(parsed, **fallback_columns)
        .withColumns(objects)
        .withColumns(
            {"body": F.coalesce("body", fallback_body), "is_object": is_object}
        )
        .drop(*fallback_columns)
    )


def decode_shopping(
    messages: DataFrame,
    *fields: str,
    strings_only: Collection[str] = (),
    day_first: bool = False,
) -> DataFrame:
    """Decode shopping fields, all ten by default, and add `has_bad_type`.

    A type mismatch nulls only its own field and sets `has_bad_type`. A string field accepts any
    value as its JSON text, unless it is listed in `strings_only`. Dates are parsed as yyyy-MM-dd,
    or in the raw export format if `day_first` is set.
    """
    fields = fields or schemas.SHOPPING_SCHEMA.names
    parsers = _SHOPPING_FIELD_PARSERS | dict.fromkeys(
        strings_only, ("variant", json_values.json_string)
    )
    if day_first:
        parsers["invoice_date"] = ("string", parse_day_first_date)
    field_types = dict.fromkeys(fields, "string")
    values = {name: F.col("body")[name] for name in fields}
    has_bad_type = F.lit(False)
    for name in filter(parsers.__contains__, fields):
        field_types[name], convert = parsers[name]
        raw_value = values[name]
        is_present = (
            json_values.is_present(raw_value)
            if field_types[name] == "variant"
            else raw_value.isNotNull()
        )
        values[name] = convert(raw_value)
        has_bad_type |= is_present & F.col(name).isNull()
    parsed = _parse_json_body(messages, field_types)
    if "variant" in field_types.values():
        parsed = _reparse_failed_as_text(parsed, field_types)
    return (
        with_computed_columns(parsed, **values)
        .withColumn("has_bad_type", has_bad_type)
        .drop("body")
    )


def decode_orders(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode order fields, all nine by default, as raw strings."""
    fields = fields or schemas.TEXT_ORDERS_SCHEMA.names
    parsed = _parse_json_body(messages, dict.fromkeys(fields, "string"))
    return parsed.select("*", *(f"body.{name}" for name in fields)).drop("body")


def decode_typed_orders(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode and cast order fields, all nine by default; unparseable values become null."""
    return cast_order_fields(decode_orders(messages, *fields), *fields)
