"""Column expressions for parsing numbers and handling monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_ZERO_PATTERN = r"\A *[+-]?0+(?:\.0+)?(?:[eE][+-]?\d+)? *\z"
_BIGINT_DIGITS = 19
_SHORT_DECIMAL_PATTERN = (
    rf"\A(?! *[+-]?[0.]*+[1-9][\d.]{{{_BIGINT_DIGITS},}}[1-9]){_DECIMAL_PATTERN}"
)

# Amounts this large or larger are data entry errors, and summing them in cents could overflow.
AMOUNT_LIMIT = 1e12


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. NaN is not, as Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse text such as `17`, ` -3.5 ` or `1.2e+02` as a finite double, or return null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a bigint, or return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole(text: Column) -> Column:
    """Parse integer-valued decimal text (`7`, `007`, `7.0`) as a bigint, or return null.

    IDs can exceed double precision, so the value is parsed as a decimal. That cast is lossless
    for magnitudes of at least 1 with no more significant digits than an ID.
    """
    in_range = F.abs(text.try_cast("double")).between(1, 10.0**_BIGINT_DIGITS)
    decimal_value = text.try_cast(f"decimal(38, {_BIGINT_DIGITS})")
    is_integral = (
        text.rlike(_SHORT_DECIMAL_PATTERN) & in_range & (decimal_value % 1 == 0)
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(is_integral, decimal_value.try_cast("bigint"))
    )


def to_cents(amount: Column, limit: float = AMOUNT_LIMIT) -> Column:
    """Convert an amount to integer cents; return null unless it is finite and below the limit.

    Rounds half away from zero on the decimal form: 1.005 rounds up, though its double is smaller.
    """
    return F.when(
        F.abs(amount) < limit, (amount.try_cast("decimal(18, 2)") * 100).cast("bigint")
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
