"""Test that the top-N prefilter keeps every candidate row and prunes most other rows."""

import pytest

from tests.support import assert_rows_equal, create_df, hour
from viewcrest.operators import narrowing
from viewcrest.schemas import DOMAIN_HOUR_KEY, HOURLY_VIEW_SCHEMA, PAGE_SCHEMA

UNCERTAIN_PAGES = [("aa", "Doubtful"), ("bb", "Doubtful"), ("aa", None)]
CANDIDATE_ROWS = [
    *[(hour(0), "aa", "Doubtful", 9)] * 3,
    (hour(0), "aa", "First", 7),
    (hour(0), "aa", "Tied", 5),
    (hour(0), "aa", "Also_tied", 5),
    *[(hour(0), None, None, -1)] * 2,
    *[(hour(0), "bb", "Doubtful", count) for count in (3, 2, 1, None)],
    *[(hour(1), "aa", title, None) for title in "ABC"],
]
PRUNED_ROWS = [
    (hour(0), "aa", title, count)
    for title in ("Doubtful", "Low")
    for count in (4, None)
]
PRUNED_SHORT_LIST_ROW = (hour(0), None, "Low", -2)


def select_candidates(spark, uncertain_pages=UNCERTAIN_PAGES):
    df = create_df(
        spark,
        [*CANDIDATE_ROWS, *PRUNED_ROWS, PRUNED_SHORT_LIST_ROW],
        HOURLY_VIEW_SCHEMA,
    )
    return narrowing.prefilter_top_n_candidates(
        df,
        create_df(spark, uncertain_pages, PAGE_SCHEMA),
        DOMAIN_HOUR_KEY,
        "count_views",
        2,
    )


def test_prunes_only_rows_outranked_by_n_rows_that_cannot_be_blacklisted(spark):
    assert_rows_equal(select_candidates(spark), CANDIDATE_ROWS)


def test_groups_beyond_max_threshold_count_are_not_pruned(spark, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_FLOORS", 1)
    assert_rows_equal(
        select_candidates(spark), [*CANDIDATE_ROWS, PRUNED_SHORT_LIST_ROW]
    )


def test_saturated_bloom_filter_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", 1)
    extra_pages = [("cc", f"P{i}") for i in range(1000)]
    assert_rows_equal(
        select_candidates(spark, UNCERTAIN_PAGES + extra_pages),
        [*CANDIDATE_ROWS, *PRUNED_ROWS, PRUNED_SHORT_LIST_ROW],
    )
