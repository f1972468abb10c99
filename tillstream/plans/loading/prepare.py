"""Prepare raw sales exports: validate, sort by date, profile and re-export."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import files, schemas
from tillstream.operators import profile
from tillstream.operators.exports import get_accepted_rows, parse_lines, rejected_lines
from tillstream.operators.ordering import sort_into_blocks, with_row_index
from tillstream.reporting import print_table
from tillstream.sources.csv_files import write_csv
from tillstream.sources.tables import read_text_table
from tillstream.workspace import resolve_output_dir

PREVIEW_ROWS = 10


def export_order() -> list[Column]:
    """Return the sort order: date (nulls last), then source file name and line number."""
    return [F.asc_nulls_last("invoice_date"), F.asc("file_name"), F.asc("line_no")]


def prepare_exports(lines: DataFrame, output: str) -> DataFrame:
    """Parse numbered export lines into sorted invoice lines with a zero-based `row_index`.

    Prints a data profile and a preview, and overwrites two folders under `output`: `prepared`
    (accepted rows as CSV) and `rejected` (lines that failed to load). All outputs are produced
    concurrently from one sorted copy, in which the accepted lines come first.
    """
    spark = lines.sparkSession
    sorted_lines = sort_into_blocks(
        parse_lines(lines), F.col("verdict") != "accepted", *export_order()
    )
    sales_df = get_accepted_rows(sorted_lines).select(schemas.SHOPPING_SCHEMA.names)
    writers = {
        "prepared": lambda path: write_csv(sales_df, path),
        "rejected": rejected_lines(sorted_lines).write.parquet,
    }
    reports = {
        "Repeated rows": profile.duplicate_count,
        "Columns and statistics": profile.column_summary,
        "Quartiles": profile.quartiles,
        "Earliest rows": lambda df: df.limit(PREVIEW_ROWS),
    }

    def compute_report(title: str) -> tuple:
        report = reports[title](sales_df)
        return title, report.columns, report.collect()

    def write_output(name: str) -> None:
        files.ReplaceableFolder(spark, f"{output}/{name}").replace(writers[name])

    with ThreadPoolExecutor(len(reports) + len(writers)) as pool:
        report_results = pool.map(compute_report, reports)
        write_results = pool.map(write_output, writers)
        for result in report_results:
            print_table(*result)
        list(write_results)
    indexed = with_row_index(
        sorted_lines.filter(F.col("verdict") == "accepted"), "row_index"
    )
    return indexed.select(
        "row_index", "file_name", "line_no", *schemas.SHOPPING_SCHEMA.names
    )


def shopping_csv_prepare(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the raw sales exports, sort them by date, index them and re-export them."""
    lines = read_text_table(spark, tables, "shopping_csv_lines")
    return prepare_exports(lines, resolve_output_dir(spark, output))
