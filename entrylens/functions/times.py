"""Date and timestamp helpers. Instants are Unix epoch microseconds; nothing depends on the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_day(text: Column) -> Column:
    """Parse a yyyyMMdd string of exactly eight digits as a date. Return null for any other input."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def day_suffix(day: date) -> str:
    """Format a date as yyyyMMdd, as used in the export and its shard names."""
    return day.isoformat().replace("-", "")


def day_before(run_date: date | None = None) -> date:
    """Return the reporting date: the day before `run_date`, which defaults to today in UTC."""
    return (run_date or datetime.now(timezone.utc).date()) - timedelta(days=1)


def utc_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp stored without a time zone to epoch microseconds."""
    seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(19,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round the value down to the nearest multiple of `width`."""
    return value - F.pmod(value, F.lit(width))


def epoch_day(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to whole UTC days since 1970-01-01."""
    return F.call_function(
        "div", floor_to_multiple(epoch_micros, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
    )
