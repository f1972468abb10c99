"""Validate raw sales exports before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import parse_day_first_date
from tillstream.operators.exports import (
    REJECTION_REASONS,
    classify_lines,
    get_raw_field,
)
from tillstream.sources.tables import read_text_table

EXPECTED_HEADER = ",".join(schemas.SHOPPING_SCHEMA.names)


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report header validity, line counts by status, invalid dates and the date range per file."""
    status = F.col("verdict")
    date_text = get_raw_field("invoice_date")
    parsed_lines = (
        classify_lines(lines)
        .withColumn(
            "date_text", F.when((status == "accepted") & (date_text != ""), date_text)
        )
        .withColumn("date", parse_day_first_date(F.col("date_text")))
    )
    return parsed_lines.groupBy("file_name").agg(
        F.bool_or((status == "header") & (F.col("line_text") == EXPECTED_HEADER)).alias(
            "header_ok"
        ),
        F.count("*").alias("line_count"),
        F.count_if(status == "empty").alias("empty_lines"),
        F.count_if(status == "accepted").alias("accepted_lines"),
        F.count_if(status.isin(*REJECTION_REASONS)).alias("rejected_lines"),
        (F.count("date_text") - F.count("date")).alias("bad_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def shopping_csv_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Check each raw sales export for an invalid header, malformed lines and unparseable dates."""
    return build_file_report(read_text_table(spark, tables, "shopping_csv_lines"))
