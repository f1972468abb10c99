"""Cast raw string order columns to their target types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from tillstream import schemas
from tillstream.functions.numbers import parse_number, parse_whole, to_cents
from tillstream.functions.times import parse_time
from tillstream.operators.columns import with_computed_columns


def _parse_order_field(name: str) -> Column:
    data_type = schemas.TYPED_ORDERS_SCHEMA[name].dataType
    match data_type:
        case DoubleType():
            return parse_number(F.col(name))
        case TimestampNTZType():
            return parse_time(F.col(name))
    return parse_whole(F.col(name)).try_cast(data_type)


def cast_order_fields(orders: DataFrame, *fields: str) -> DataFrame:
    """Cast the given string fields (all nine by default). Unparseable values become null."""
    fields = fields or schemas.TYPED_ORDERS_SCHEMA.names
    return with_computed_columns(
        orders, **{name: _parse_order_field(name) for name in fields}
    )


def get_priced_orders(orders: DataFrame) -> DataFrame:
    """Return typed orders with a valid total, adding that total as `cents`."""
    return orders.withColumn("cents", to_cents(F.col("total"))).filter(
        F.col("cents").isNotNull()
    )
