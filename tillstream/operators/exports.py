"""Validation and parsing of raw sales export lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.csv_lines import parse_field, split_fields
from tillstream.operators.columns import with_computed_columns

REJECTION_REASONS = ("broken_quotes", "too_few_fields", "too_many_fields")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `fields` and its `verdict`: header, empty, accepted or a rejection reason."""
    tokenized = with_computed_columns(lines, fields=split_fields(F.col("line_text")))
    field_count_diff = F.array_size("fields") - len(schemas.SHOPPING_SCHEMA)
    verdict = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("line_text") == "", "empty")
        .when(F.col("fields").isNull(), "broken_quotes")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .otherwise("accepted")
    )
    return tokenized.withColumn("verdict", verdict)


def get_raw_field(name: str) -> Column:
    """Return a classified line's raw field at the position of the named shopping column."""
    return F.get("fields", schemas.SHOPPING_SCHEMA.names.index(name))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into a `verdict` and typed invoice columns; only rejected lines keep their text.

    An unparseable value becomes null and does not cause its line to be rejected.
    """
    typed_columns = [
        parse_field(get_raw_field(field.name), field.dataType).alias(field.name)
        for field in schemas.SHOPPING_SCHEMA
    ]
    rejected_text = F.when(
        F.col("verdict").isin(*REJECTION_REASONS), F.col("line_text")
    ).alias("line_text")
    return classify_lines(lines).select(
        "file_name", "line_no", "verdict", rejected_text, *typed_columns
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted invoice lines with their source file and line number."""
    accepted = parsed.filter(F.col("verdict") == "accepted")
    return accepted.select("file_name", "line_no", *schemas.SHOPPING_SCHEMA.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, source file, line number and `reason`."""
    rejected = parsed.filter(F.col("verdict").isin(*REJECTION_REASONS))
    return rejected.select(
        *schemas.TEXT_LINES_SCHEMA.names, F.col("verdict").alias("reason")
    )
