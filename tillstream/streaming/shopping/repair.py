"""Recover sales from quarantined messages that can be repaired unambiguously.

Producers send `28.0` or `"28"` for 28, quote prices, leave dates day-first and change the case of
keys. These can all be normalized safely. Anything else, such as `12,50` in a numeric field or two
case variants of a key with conflicting values, stays in quarantine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FloatType, IntegerType, StructField

from tillstream import schemas
from tillstream.functions.json_values import parse_document, extract_single_object
from tillstream.functions.numbers import finite_or_null, parse_number, parse_whole
from tillstream.functions.times import parse_day_first_date, parse_iso_date
from tillstream.operators.columns import with_computed_columns
from tillstream.operators.messages import payload_text
from tillstream.operators.sales import is_incomplete
from tillstream.sinks.tables import publish
from tillstream.sources.topics import open_shopping_archive
from tillstream.streaming.quarantine import validate_shopping_topic
from tillstream.workspace import resolve_output_dir

# Producers encode a missing number as a bare NaN, which is parsed with quotes, or as a string.
_NAN_LITERALS = ('"NaN"', "NaN")


def _extract_raw_values(name: str) -> Column:
    """Return the exact key's last value if non-null, else the distinct values of case variants."""
    entries = F.map_entries(extract_single_object(F.col("document")))
    exact_value = F.try_element_at(
        F.filter(entries, lambda entry: entry.key == name), F.lit(-1)
    ).value
    case_variants = F.filter(
        entries, lambda entry: (F.lower(entry.key) == name) & (entry.key != name)
    )
    return F.when(exact_value.isNotNull(), F.array(exact_value)).otherwise(
        F.array_distinct(F.array_compact(case_variants.value))
    )


def _parse_field_leniently(field: StructField) -> Column:
    raw_value = F.get(F.col("sent")[field.name], 0)
    match field.dataType:
        case IntegerType():
            return parse_whole(raw_value).try_cast("int")
        case FloatType():
            return finite_or_null(parse_number(raw_value).cast("float"))
        case DateType():
            return F.coalesce(
                parse_iso_date(raw_value), parse_day_first_date(raw_value)
            )
    return raw_value


def repair_sales(quarantined_df: DataFrame) -> DataFrame:
    """Reparse quarantined messages leniently, keeping those that are complete and lose no values."""
    parsed_df = with_computed_columns(
        quarantined_df, document=parse_document(payload_text())
    )
    raw_fields = F.struct(
        *(
            _extract_raw_values(name).alias(name)
            for name in schemas.SHOPPING_SCHEMA.names
        )
    )
    parsed_fields = {
        field.name: _parse_field_leniently(field) for field in schemas.SHOPPING_SCHEMA
    }
    repaired_df = with_computed_columns(
        with_computed_columns(parsed_df, sent=raw_fields), **parsed_fields
    ).filter(~is_incomplete())
    for name in parsed_fields:
        raw_values = F.col("sent")[name]
        is_parsed_or_nan = F.col(name).isNotNull() | F.get(raw_values, 0).isin(
            *_NAN_LITERALS
        )
        repaired_df = repaired_df.filter(
            (F.size(raw_values) == 0) | ((F.size(raw_values) == 1) & is_parsed_or_nan)
        )
    return repaired_df.select(
        *schemas.POSITION_COLUMNS, "reason", *schemas.SHOPPING_SCHEMA.names
    )


def shopping_message_repair(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the sales recovered from quarantine, with their original rejection reasons."""
    output = resolve_output_dir(spark, output)
    quarantined_df = validate_shopping_topic(
        open_shopping_archive(spark, tables), output
    )
    return publish(repair_sales(quarantined_df), f"{output}/repaired_sales")
