"""Hour keys and hour arithmetic on TIMESTAMP_NTZ columns.

Spark's `date_format`, `date_trunc` and `timestampdiff` use the session time zone, so they shift
hours that fall in a daylight saving gap. These expressions are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    lpad,
    sequence,
    substring,
    unix_date,
    when,
)

HOURS_PER_DAY = 24

# Regex for an hour key (yyyy-MM-dd-HH), compatible with both Java and Python.
HOUR_KEY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}-(?:[01][0-9]|2[0-3])"


def hours_interval(num_hours: Column | int) -> Column:
    """Return an interval of `num_hours` hours."""
    return expr("INTERVAL 1 HOUR") * num_hours


def day_of(time: Column) -> Column:
    """Return the date of a timestamp."""
    return time.cast("date")


def to_epoch_hour(time: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, for ranges and window frames."""
    return unix_date(day_of(time)).cast("long") * HOURS_PER_DAY + hour(time)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp; the inverse of `to_epoch_hour`."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + hours_interval(epoch_hour)


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hour(to_epoch_hour(time))


def format_hour_of_day(time: Column) -> Column:
    """Format the hour of day as two zero-padded digits."""
    return lpad(hour(time).cast("string"), 2, "0")


def hour_key(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd-HH, the key used to request and store hours."""
    return concat(day_of(time).cast("string"), lit("-"), format_hour_of_day(time))


def parse_hour_key(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd-HH string, returning null for other formats and invalid dates."""
    iso_text = concat(
        substring(text, 1, 10), lit(" "), substring(text, 12, 2), lit(":00:00")
    )
    return when(
        text.rlike(rf"\A{HOUR_KEY_PATTERN}\z"), iso_text.try_cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded toward negative infinity."""
    interval = end - start
    truncated_seconds = interval.cast("long")
    return truncated_seconds - (
        interval < truncated_seconds.cast("interval second")
    ).cast("long")


def hour_sequence(start: Column, end: Column) -> Column:
    """Return an array of every hour from `start` to `end`, inclusive."""
    return sequence(start, end, hours_interval(1))
