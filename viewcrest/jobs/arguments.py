"""Validation and defaults for job arguments, applied before any data is read or written."""

import re
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

from viewcrest.functions.hours import HOUR_KEY_PATTERN
from viewcrest.functions.locations import BUCKET_NAME_PATTERN, REPORT_PREFIX
from viewcrest.plans.records import REPORT_DELAY_HOURS

HOUR = timedelta(hours=1)


def format_hour(hour: datetime) -> str:
    """Format an hour as yyyy-MM-dd-HH."""
    return hour.isoformat(sep="-", timespec="hours")


def parse_hour(text: str) -> datetime:
    """Parse a strict yyyy-MM-dd-HH string, raising ValueError if it is invalid."""
    error_message = f"Invalid date {text!r}: expected a real hour as yyyy-MM-dd-HH."
    if not re.fullmatch(HOUR_KEY_PATTERN, text):
        raise ValueError(error_message)
    try:
        return datetime.strptime(text, "%Y-%m-%d-%H")
    except ValueError:
        raise ValueError(error_message) from None


def resolve_requested_hours(
    start: str | None = None, end: str | None = None, now: datetime | None = None
) -> list[datetime]:
    """Return the hours from `start` (inclusive) to `end` (exclusive); empty if `end` <= `start`.

    `start` defaults to the current UTC hour yesterday, and `end` to one hour after `start`.
    `now` overrides the current time and is treated as UTC if it is naive.
    """
    start_hour = (
        _default_start_hour(now or datetime.now(UTC))
        if start is None
        else parse_hour(start)
    )
    num_hours = (parse_hour(end) - start_hour) // HOUR if end else 1
    return [start_hour + offset * HOUR for offset in range(num_hours)]


def _default_start_hour(now: datetime) -> datetime:
    now_utc = now.astimezone(UTC) if now.tzinfo else now
    current_hour = now_utc.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    return current_hour - REPORT_DELAY_HOURS * HOUR


def bucket_location(bucket_name: str) -> str:
    """Return the S3A URI of the report in the given bucket."""
    return f"s3a://{_validate_bucket(bucket_name)}/{REPORT_PREFIX}"


def checked_location(location: str) -> str:
    """Validate a path or URI, including any S3 bucket name, and strip trailing slashes."""
    trimmed = (location or "").rstrip("/")
    if not trimmed.strip():
        raise ValueError(f"Invalid location {location!r}.")
    parts = urlsplit(location)
    if parts.scheme in ("s3", "s3a"):
        _validate_bucket(parts.netloc)
    return trimmed


def _validate_bucket(name: str) -> str:
    if not re.fullmatch(BUCKET_NAME_PATTERN, name):
        raise ValueError(f"Invalid bucket name {name!r}.")
    return name
