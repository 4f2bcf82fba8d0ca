"""Test job argument defaults and validation."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, hour, key
from viewcrest.functions.locations import is_valid_bucket_name
from viewcrest.jobs.arguments import (
    bucket_location,
    checked_location,
    resolve_requested_hours,
)

VALID_BUCKETS = ["reports-main", "a", "a.b-c.9", "1.2.3", "1234.2.3.4"]
INVALID_BUCKETS = [
    "",
    "Reports",
    "reports-",
    "-reports",
    "a..b",
    "a.-b",
    "a_b",
    "10.0.0.1",
    "a\n",
]


def test_range_includes_start_and_excludes_end():
    assert resolve_requested_hours(key(0), key(3)) == [hour(0), hour(1), hour(2)]


@pytest.mark.parametrize("end", [0, -5])
def test_range_is_empty_when_end_is_not_after_start(end):
    assert resolve_requested_hours(key(0), key(end)) == []


@pytest.mark.parametrize("end", [None, ""])
def test_end_defaults_to_one_hour_after_start(end):
    assert resolve_requested_hours(key(0), end) == [hour(0)]


@pytest.mark.parametrize(
    "now",
    [
        datetime(2024, 3, 1, 23, 40),
        datetime(2024, 3, 1, 23, 40, tzinfo=UTC),
        datetime(2024, 3, 2, 5, 10, tzinfo=timezone(timedelta(hours=5.5))),
    ],
)
def test_start_defaults_to_same_hour_yesterday_in_utc(now):
    assert resolve_requested_hours(now=now) == [datetime(2024, 2, 29, 23)]


@pytest.mark.parametrize(
    "text", ["", "2024-01-01-24", "2023-02-29-00", "2024-1-1-1", "2024-01-01"]
)
def test_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="Invalid date"):
        resolve_requested_hours(text)


def test_bucket_name_resolves_to_default_location():
    assert bucket_location("reports-main") == "s3a://reports-main/pageviews"


@pytest.mark.parametrize("name", INVALID_BUCKETS)
def test_rejects_invalid_bucket_names(name):
    with pytest.raises(ValueError, match="Invalid bucket name"):
        bucket_location(name)


@pytest.mark.parametrize(
    "location", [None, "", " ", "/", "s3a://Not_Valid/x", "s3a:///x"]
)
def test_rejects_invalid_locations(location):
    with pytest.raises(ValueError, match="Invalid"):
        checked_location(location)


def test_bucket_column_validation_matches_argument_validation(spark):
    names_df = create_df(
        spark,
        [(name,) for name in [*VALID_BUCKETS, *INVALID_BUCKETS, None]],
        "name string",
    )
    valid_names = [
        row.name for row in names_df.filter(is_valid_bucket_name(col("name"))).collect()
    ]
    assert valid_names == VALID_BUCKETS
    assert all(map(bucket_location, valid_names))
