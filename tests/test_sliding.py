"""Verify that sliding-window top-N results stay exact when most pages are pruned before aggregation."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.support import assert_rows_equal, create_df, hour
from viewcrest.plans.sliding import sliding_top_pages
from viewcrest.schemas import HOURLY_VIEW_SCHEMA, PAGE_SCHEMA


def reference_top_lists(views, span_hours, top_n):
    """Compute the top-N pages per window and domain by brute force from (offset, domain, title, count) tuples."""
    window_totals = defaultdict(Counter)
    max_offset = max(row[0] for row in views)
    for offset, domain, title, count in views:
        for window_end in range(offset, min(offset + span_hours, max_offset + 1)):
            window_totals[hour(window_end), domain][title] += count
    return [
        (*group_key, rank, title, totals[title])
        for group_key, totals in window_totals.items()
        for rank, title in enumerate(
            sorted(totals, key=lambda t: (-totals[t], t))[:top_n], 1
        )
    ]


def records(spark, views):
    return create_df(
        spark, [(hour(offset), *rest) for offset, *rest in views], HOURLY_VIEW_SCHEMA
    )


@pytest.mark.parametrize(("span", "top_n"), [(1, 1), (4, 1), (5, 3)])
def test_top_pages_match_reference_on_skewed_data(spark, span, top_n):
    rng = Random(span)
    domains = ["busy"] * 12 + ["quiet"]
    views = [
        (rng.randrange(40), rng.choice(domains), f"P{rng.randrange(150)}", count)
        for count in (int(rng.paretovariate(1.2)) for _ in range(900))
    ]
    excluded_views = [
        (9, "busy", "Banned", 999),
        (9, "busy", None, 999),
        (9, "busy", "P1", -999),
    ]
    input_dfs = records(spark, views + excluded_views), create_df(
        spark, [("busy", "Banned")], PAGE_SCHEMA
    )
    assert_rows_equal(
        sliding_top_pages(*input_dfs, span, top_n),
        reference_top_lists(views, span, top_n),
    )


def test_page_with_views_split_evenly_across_periods_wins_tiebreak(spark):
    views = [(0, "aa", "Earlier", 10), (1, "aa", "Earlier", 10), (2, "aa", "Later", 10)]
    views += [(1, "aa", "Astride", 5), (2, "aa", "Astride", 5)]
    top_pages_df = sliding_top_pages(
        records(spark, views), create_df(spark, [], PAGE_SCHEMA), span_hours=2, top_n=1
    )
    assert_rows_equal(
        top_pages_df.select("page_title"), [("Earlier",), ("Earlier",), ("Astride",)]
    )
