"""Load the orders and customers files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import files, schemas
from tillstream.operators.orders import cast_order_fields
from tillstream.reporting import preview, print_schema
from tillstream.sinks.tables import ReplaceableTable
from tillstream.sources.csv_files import read_csv, read_customers, write_csv
from tillstream.sources.tables import read_table
from tillstream.workspace import resolve_output_dir

TYPED_TABLE_SCHEMA = (
    f"{schemas.to_ddl(schemas.TYPED_ORDERS_SCHEMA)}, bad_fields string, order_date date"
)
CUSTOMERS_PREVIEW_ROWS = 5


def typed_orders(orders: DataFrame) -> DataFrame:
    """Cast raw orders to the typed schema, listing columns that failed to parse in `bad_fields`."""
    names = schemas.TYPED_ORDERS_SCHEMA.names
    typed = cast_order_fields(orders.withColumn("text", F.struct(*names)))
    bad_fields = [
        F.when(F.col("text")[name].isNotNull() & F.col(name).isNull(), name)
        for name in names
    ]
    return typed.select(*names, F.concat_ws(",", *bad_fields).alias("bad_fields"))


def load_typed_orders(orders: DataFrame, path: str) -> DataFrame:
    """Load raw orders into a table partitioned by `order_date` and return the full table.

    Only partitions present in the input are overwritten, including the null partition if any rows
    have no timestamp. Other partitions are unchanged.
    """
    table = ReplaceableTable(
        orders.sparkSession, path, TYPED_TABLE_SCHEMA, "order_date"
    )
    typed = typed_orders(orders)
    table.replace_partitions(
        typed.withColumn("order_date", F.col("created_at").cast("date"))
    )
    return table.read()


def orders_typed_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load raw string orders into a typed table, recording the fields that failed to parse."""
    path = f"{resolve_output_dir(spark, output)}/typed_orders"
    return load_typed_orders(read_table(spark, tables, "order_csv_rows"), path).drop(
        "order_date"
    )


def inspect_customers(spark: SparkSession, path: str) -> DataFrame:
    """Load a customers file and print its inferred schema and first rows."""
    customers = read_customers(spark, path)
    print_schema(f"Types inferred from {path}", read_csv(spark, path))
    preview("Customers", customers, CUSTOMERS_PREVIEW_ROWS)
    return customers


def customers_csv_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write customers as CSV with a header, read them back, and print the schema and a preview."""
    folder = files.ReplaceableFolder(
        spark, f"{resolve_output_dir(spark, output)}/customers"
    )
    folder.replace(
        lambda path: write_csv(read_table(spark, tables, "customer_accounts"), path)
    )
    return inspect_customers(spark, folder.path)
