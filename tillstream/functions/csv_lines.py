"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs stray and unclosed quotes. Exports are validated with these
expressions instead, so that a malformed line is rejected rather than loaded with shifted fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FloatType, IntegerType

from tillstream.functions.numbers import finite_or_null
from tillstream.functions.times import parse_day_first_date

# A fully quoted field (inner quotes doubled) or one with no quotes. Possessive to avoid backtracking.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted field strings; return null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD},)++\z"), F.transform(raw_fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`; return null if it is empty or not in the export format."""
    match data_type:
        case IntegerType():
            return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast(data_type))
        case FloatType():
            return F.when(
                text.rlike(r"\A-?\d+(?:\.\d+)?\z"),
                finite_or_null(text.try_cast(data_type)),
            )
        case DateType():
            return parse_day_first_date(text)
    return F.when(text != "", text)
