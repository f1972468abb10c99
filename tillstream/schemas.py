"""Schema definitions and the topic and table names shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Topic and table names shared by producers, consumers and dashboards.
SHOPPING_TOPIC = "shopping_topic"
ORDERS_TOPIC = "orderstopic"
SALES_TABLE = "shopping_data"
RAW_ORDERS_TABLE = "orders_tbl"
TOTALS_LOG_TABLE = "total_sales_by_source_state"

# Maps the short name used in column names to the payment method value in the point-of-sale data.
PAYMENT_METHODS = {"cash": "Cash", "credit": "Credit Card", "debit": "Debit Card"}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One invoice line, in the column order of the CSV exports and the JSON messages.
SHOPPING_SCHEMA = _build_schema(
    invoice_no=StringType(),
    customer_id=StringType(),
    gender=StringType(),
    age=IntegerType(),
    category=StringType(),
    quantity=IntegerType(),
    price=FloatType(),
    payment_method=StringType(),
    invoice_date=DateType(),
    shopping_mall=StringType(),
)
REQUIRED_SHOPPING_FIELDS = ("invoice_no", "quantity", "price", "invoice_date")

# One online order, in the column order of the orders file and the JSON messages.
TYPED_ORDERS_SCHEMA = _build_schema(
    order_id=LongType(),
    created_at=TimestampNTZType(),
    discount=DoubleType(),
    product_id=LongType(),
    quantity=IntegerType(),
    subtotal=DoubleType(),
    tax=DoubleType(),
    total=DoubleType(),
    customer_id=LongType(),
)

# Order fields are sent as strings, so that no value is lost to a cast before it can be inspected.
TEXT_ORDERS_SCHEMA = _build_schema(
    **dict.fromkeys(TYPED_ORDERS_SCHEMA.names, StringType())
)

ACCOUNTS_SCHEMA = _build_schema(
    id=LongType(),
    full_name=StringType(),
    address=StringType(),
    source=StringType(),
    state=StringType(),
)

# The message envelope. POSITION_COLUMNS identify a message; SEND_ORDER_COLUMNS order by recency.
MESSAGES_SCHEMA = _build_schema(
    msg_offset=LongType(),
    partition_id=IntegerType(),
    topic=StringType(),
    msg_ts=TimestampNTZType(),
    ts_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
POSITION_COLUMNS = ("partition_id", "msg_offset")
POSITION_DDL = "partition_id int, msg_offset bigint"
SEND_ORDER_COLUMNS = ("msg_ts", *POSITION_COLUMNS)

TEXT_LINES_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

TOTALS_LOG_TABLE_SCHEMA = _build_schema(
    source=StringType(),
    state=StringType(),
    total_sum_amount=DoubleType(),
    processed_at=StringType(),
    batch_id=IntegerType(),
)

TABLE_SCHEMAS = {
    "shopping_history": SHOPPING_SCHEMA,
    "shopping_csv_lines": TEXT_LINES_SCHEMA,
    "shopping_messages": MESSAGES_SCHEMA,
    "order_messages": MESSAGES_SCHEMA,
    "order_csv_rows": TEXT_ORDERS_SCHEMA,
    "order_history": TYPED_ORDERS_SCHEMA,
    "customer_accounts": ACCOUNTS_SCHEMA,
    "customer_accounts_earlier": ACCOUNTS_SCHEMA,
    "totals_log": TOTALS_LOG_TABLE_SCHEMA,
}


def to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL column list that can be embedded in a wider table's DDL."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
