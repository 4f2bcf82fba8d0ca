"""Column expressions for source file names, output directories and bucket names.

A dump is named after the end of the hour it covers, so the last hour of a month is stored in the
next month's directory. An output directory is named after the start of its hour.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    when,
)

from viewcrest.functions.hours import (
    day_of,
    format_hour_of_day,
    hours_interval,
    parse_hour_key,
)

# Key prefix of the hourly report partitions within a bucket.
REPORT_PREFIX = "pageviews"

# Lowercase letters, digits, hyphens and dots, with a letter or digit at both ends and after each
# dot, and not formatted as an IP address. The regex is compatible with both Java and Python.
BUCKET_NAME_PATTERN = (
    r"(?![0-9]{1,3}(?:\.[0-9]{1,3}){3}$)(?!.*\.[.-])[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?"
)

_HOUR_KEY_LENGTH = len("yyyy-MM-dd-HH")
_DUMP_NAME_PATTERN = r"\Apageviews-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})0000\.gz\z"


def dump_file_name(hour: Column) -> Column:
    """Return the dump file name for an hour: pageviews-yyyyMMdd-HH0000.gz."""
    hour_end = hour + hours_interval(1)
    date_str = replace(day_of(hour_end).cast("string"), lit("-"))
    return concat(
        lit("pageviews-"),
        date_str,
        lit("-"),
        format_hour_of_day(hour_end),
        lit("0000.gz"),
    )


def dump_folder(hour: Column) -> Column:
    """Return the dump directory for an hour: yyyy/yyyy-MM."""
    end_date = day_of(hour + hours_interval(1)).cast("string")
    return concat(
        substring_index(end_date, "-", 1), lit("/"), substring_index(end_date, "-", 2)
    )


def is_dump_name(file_name: Column) -> Column:
    """Check whether a file name matches the dump naming pattern."""
    return file_name.rlike(_DUMP_NAME_PATTERN)


def dump_hour(file_name: Column) -> Column:
    """Return the start of the hour that a dump covers, or null for any other file."""
    hour_end = parse_hour_key(
        regexp_replace(file_name, _DUMP_NAME_PATTERN, "$1-$2-$3-$4")
    )
    return when(is_dump_name(file_name), hour_end - hours_interval(1))


def split_output_key(
    object_key: Column, prefix: str = REPORT_PREFIX
) -> tuple[Column, Column]:
    """Split an object key into its hour key and its path within that hour's partition.

    The hour key is null for objects that are not under a valid hour partition.
    """
    partition_prefix = f"{prefix}/datetime="
    slash_pos = len(partition_prefix) + _HOUR_KEY_LENGTH + 1
    partition_value = substring(object_key, len(partition_prefix) + 1, _HOUR_KEY_LENGTH)
    in_partition = object_key.startswith(partition_prefix) & (
        substring(object_key, slash_pos, 1) == "/"
    )
    relative_path = substr(object_key, lit(slash_pos + 1))
    return (
        when(
            in_partition & parse_hour_key(partition_value).isNotNull(), partition_value
        ),
        relative_path,
    )


def is_valid_bucket_name(name: Column) -> Column:
    """Check whether a name is a valid object store bucket name; false for null."""
    return coalesce(name.rlike(rf"\A{BUCKET_NAME_PATTERN}\z"), lit(False))
