"""End-to-end mall sales pipeline: raw exports -> prepared files -> topic -> sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import files, schemas
from tillstream.functions.numbers import finite_or_null
from tillstream.operators.exports import get_accepted_rows, parse_lines
from tillstream.plans.loading.prepare import export_order
from tillstream.reporting import require_equal_counts
from tillstream.sinks.stores import Store
from tillstream.sinks.versions import Batch, VersionLog
from tillstream.sources.csv_files import write_csv
from tillstream.sources.tables import read_text_table
from tillstream.streaming.feeds import SHOPPING_FEED, UNLIMITED
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.shopping.ingest import get_sales_store, start_ingest
from tillstream.workspace import resolve_output_dir, materialize_to_parquet

_LINE_SCHEMA = "file_name string, line_no bigint, content bigint"


class _StagedDeliveries:
    """Staging area for prepared files: one subdirectory per delivery, with a hidden line index."""

    def __init__(self, spark: SparkSession, folder: str):
        files.make_folder(spark, folder)
        self._spark = spark
        self._log = VersionLog(spark, folder)

    def lines(self) -> DataFrame:
        """Return the file name, line number and content hash of every staged line."""
        index_paths = [
            f"{delivery.path}/_index/lines" for delivery in self._log.versions()
        ]
        return self._spark.read.schema(_LINE_SCHEMA).parquet(*index_paths)

    def add(self, accepted_df: DataFrame) -> None:
        """Stage lines absent from earlier deliveries, then raise if any are still missing."""
        content_hash = F.xxhash64(F.to_json(F.struct(*schemas.SHOPPING_SCHEMA.names)))
        accepted_df = materialize_to_parquet(
            accepted_df.withColumn("content", content_hash)
        )
        join_keys = self.lines().columns
        new_df = accepted_df.join(self.lines(), join_keys, "left_anti")

        def write_delivery(folder: str) -> None:
            write_csv(
                new_df.orderBy(*export_order()).select(schemas.SHOPPING_SCHEMA.names),
                folder,
            )
            new_df.select(join_keys).write.parquet(f"{folder}/_index/lines")

        if not new_df.isEmpty():
            self._log.add(Batch(), write_delivery)
        staged_df = accepted_df.join(self.lines(), join_keys, "left_semi")
        require_equal_counts(
            accepted_lines=accepted_df.count(), prepared_lines=staged_df.count()
        )


def carry_exports(
    lines: DataFrame, output: str, messages_per_second: float | None = UNLIMITED
) -> Store:
    """Incrementally load export lines into the sales table under `output` and return the table.

    Lines loaded earlier with the same file name, line number and values are skipped, so the input
    may contain all exports so far or only the latest. Every stage persists its progress, so
    repeating the call resumes after a failure. Raises if the counts of accepted lines, messages
    and table rows differ.
    """
    spark = lines.sparkSession
    staging_dir = f"{output}/prepared"
    checkpoint = f"{output}/checkpoint"
    deliveries = _StagedDeliveries(spark, staging_dir)
    deliveries.add(get_accepted_rows(parse_lines(lines)))

    topic = SHOPPING_FEED.topic_below(spark, output)
    SHOPPING_FEED.send_files(
        staging_dir, topic, f"{checkpoint}/feed", messages_per_second
    )

    table = get_sales_store(spark, output)
    start_ingest(
        topic, table.append, f"{checkpoint}/ingest", AVAILABLE_NOW
    ).awaitTermination()
    require_equal_counts(
        accepted_lines=deliveries.lines().count(),
        messages=topic.read().count(),
        table_rows=table.read().count(),
    )
    return table


def compute_daily_control_totals(sales_df: DataFrame) -> DataFrame:
    """Compute the row count and revenue per invoice date, for reconciliation with the tills."""
    return sales_df.groupBy("invoice_date", "day_of_week").agg(
        F.count("*").alias("row_count"),
        F.sum(finite_or_null(F.col("total"))).alias("revenue"),
    )


def shopping_end_to_end(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the raw sales exports into the sales table and return its daily control totals."""
    lines = read_text_table(spark, tables, "shopping_csv_lines")
    return compute_daily_control_totals(
        carry_exports(lines, resolve_output_dir(spark, output)).read()
    )
