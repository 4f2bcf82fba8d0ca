"""Tests for classifying run requests using hourly _SUCCESS markers."""

from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows_equal, create_df, hour, key
from viewcrest.plans.requests import request_outcomes
from viewcrest.schemas import TABLE_SCHEMAS


@pytest.mark.usefixtures("either_join")
def test_request_outcome_uses_success_markers_matching_its_hours_and_bucket(spark):
    def build_marker_row(offset, delay_seconds, bucket="main", name="_SUCCESS"):
        finished_at = hour(30) + timedelta(seconds=delay_seconds)
        return bucket, f"pageviews/datetime={key(offset)}/{name}", 0, finished_at

    listing = [
        build_marker_row(0, -5),
        build_marker_row(1, 0),
        build_marker_row(2, 3600.9),
        build_marker_row(2, 3600.9),
        build_marker_row(3, 3601),
    ]
    listing += [
        build_marker_row(4, 1, bucket="other"),
        build_marker_row(4, 1, name="_temporary/_SUCCESS"),
    ]
    hour_ranges = [
        (key(0), ""),
        (key(0), key(2)),
        (key(1), key(3)),
        (key(0), key(4)),
        (key(3), key(5)),
    ]
    hour_ranges += [
        ("1900-01-01-00", key(9)),
        (key(2), key(2)),
        ("2024-02-30-00", None),
    ]
    requests = [
        (request_id, hour(30), *bounds, "main")
        for request_id, bounds in enumerate(hour_ranges)
    ]
    requests.append((9, hour(30), key(0), None, None))
    hours_since_1900 = (hour(9) - datetime(1900, 1, 1)) // timedelta(hours=1)
    outcomes_df = request_outcomes(
        create_df(spark, requests, TABLE_SCHEMAS["run_requests"]),
        create_df(spark, listing, TABLE_SCHEMAS["output_listing"]),
    )
    expected = [
        (0, 1, 1, 0, 0, "redundant"),
        (1, 2, 1, 0, 0, "ok"),
        (2, 2, 0, 0, 3600, "ok"),
        (3, 4, 1, 0, 3601, "slow"),
        (4, 2, 0, 1, None, "incomplete"),
        (5, hours_since_1900, 1, hours_since_1900 - 4, None, "incomplete"),
    ]
    assert_rows_equal(outcomes_df.drop("bucket_name"), expected)
