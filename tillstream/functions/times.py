"""Date and UTC timestamp expressions, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE

# English weekday names, in the order of Spark's `weekday`.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Spark's casts also accept partial and padded values, so the format is validated first.
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; return null if invalid."""
    return F.when(text.rlike(rf"{_ISO_DATE}\z"), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a day-first date such as `05/08/2024` or `5/8/2024`; return null if invalid."""
    return F.when(
        text.rlike(rf"\A\d\d?/\d\d?/{_YEAR}\z"), F.try_to_date(text, "d/M/yyyy")
    )


def parse_time(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss (`T` or space, optional fraction and `Z`); null if invalid."""
    return F.when(
        text.rlike(rf"{_ISO_DATE}[T ]{_TIME_OF_DAY}Z?\z"),
        text.try_cast("timestamp_ntz"),
    )


def weekday_name(date: Column) -> Column:
    """Return the English weekday name for a date."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {count} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two `timestamp_ntz` values in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    """Floor a `timestamp_ntz` to a multiple of `step_seconds`, which must divide a day evenly.

    `date_trunc` would convert through the session time zone and shift times in a DST gap.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    steps = F.floor((timestamp - midnight).cast("bigint") / step_seconds)
    return midnight + seconds(step_seconds) * steps


def utc_clock(instant: Column) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)
