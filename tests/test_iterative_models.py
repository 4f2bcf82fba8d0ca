"""Test the iterative models against plain Python reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random
from statistics import mean, pvariance

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    hour,
    hourly_page_views,
    fetch_sql_rows,
)
from viewcrest.models.baselines import clipped_baselines
from viewcrest.operators import correlation
from viewcrest.operators.components import connected_components
from viewcrest.queries import models
from viewcrest.queries.shared_sql import RANKS_CTE
from viewcrest.schemas import HOURLY_VIEW_SCHEMA


def reference_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_consensus_scores_match_reference(spark, data_dir):
    rankings = defaultdict(list)
    ranked_rows = fetch_sql_rows(
        data_dir, f"WITH {RANKS_CTE} FROM places ORDER BY place"
    )
    for view_hour, domain, title, _ in ranked_rows:
        rankings[view_hour, domain].append((domain, title))
    appearances = Counter(page for pages in rankings.values() for page in pages)
    domain_sizes = Counter(domain for domain, _ in appearances)
    scores = {page: 1 / domain_sizes[page[0]] for page in appearances}
    for _ in range(20):
        incoming = dict.fromkeys(appearances, 0.0)
        for pages in rankings.values():
            for rank, page in enumerate(pages, 1):
                contribution = scores[page] / appearances[page] / rank
                for target in pages[:rank]:
                    incoming[target] += contribution
        scores = {
            page: 0.15 / domain_sizes[page[0]] + 0.85 * incoming[page]
            for page in appearances
        }
    expected = [(*page, appearances[page], score) for page, score in scores.items()]
    assert_rows_equal(models.consensus_page_ranking(spark, data_dir), expected)


def test_baselines_match_reference(spark, data_dir):
    def sigma_clip(values, iterations=0):
        avg, variance = mean(values), pvariance(values)
        inliers = [value for value in values if (value - avg) ** 2 <= 9 * variance]
        return (
            (len(inliers), float(avg), iterations)
            if inliers == values
            else sigma_clip(inliers, iterations + 1)
        )

    expected = [
        (
            *page,
            len(series),
            *sigma_clip([Fraction(views) for views in series.values()]),
        )
        for page, series in hourly_page_views(data_dir).items()
        if len(series) >= 24
    ]
    assert expected
    assert_rows_equal(models.robust_page_baselines(spark, data_dir), expected)


def test_clipping_keeps_large_values_exactly_at_threshold(spark):
    base = 2**57
    series = {
        "At_limit": [base] * 27 + [base + 10] * 3,
        "Beyond": [base] * 28 + [base + 10] * 2,
    }
    records = [
        (hour(offset), "aa", title, views)
        for title, values in series.items()
        for offset, views in enumerate(values)
    ]
    baselines = clipped_baselines(create_df(spark, records, HOURLY_VIEW_SCHEMA))
    assert_rows_equal(
        baselines.select("page_title", "hours_kept"), [("At_limit", 30), ("Beyond", 28)]
    )


@pytest.mark.parametrize("block_series", [2048, 150])
def test_co_trending_groups_match_reference(spark, data_dir, monkeypatch, block_series):
    monkeypatch.setattr(correlation, "BLOCK_SERIES", block_series)
    hours = sorted(
        {row[0] for row in fetch_sql_rows(data_dir, "SELECT view_hour FROM page_views")}
    )
    blacklist = set(fetch_sql_rows(data_dir, "FROM blacklist"))
    series = hourly_page_views(data_dir)
    pages_by_domain = defaultdict(list)
    for page, views in series.items():
        if len(views) >= 10 and page not in blacklist:
            pages_by_domain[page[0]].append((-sum(views.values()), page))
    top_pages = [
        page for pages in pages_by_domain.values() for _, page in sorted(pages)[:25]
    ]
    diffs = np.diff(
        [[series[page].get(view_hour, 0) for view_hour in hours] for page in top_pages]
    )
    edges = np.argwhere(np.triu(np.corrcoef(diffs) >= 0.9, 1))
    groups = reference_components(
        (top_pages[src], top_pages[dst]) for src, dst in edges
    )
    assert groups
    expected = [(*page, *min(group), len(group)) for page, group in groups.items()]
    assert_rows_equal(models.co_trending_page_groups(spark, data_dir), expected)


def create_series_df(spark, diffs_by_node):
    rows = [
        (node, list(enumerate(np.cumsum([100, *diffs]).tolist())))
        for node, diffs in diffs_by_node.items()
    ]
    return create_df(
        spark, rows, "node string, points array<struct<position: int, value: long>>"
    )


def test_correlation_edges_include_exact_threshold_and_exclude_undefined(spark):
    diffs = {
        "a": [1, 2, 3, 4, 5],
        "b": [1, 2, 3, 5, 4],
        "rise": [2] * 5,
        "rise too": [2] * 5,
    }
    edges = correlation.diff_correlation_edges(create_series_df(spark, diffs), 6, 0.9)
    assert_rows_equal(edges, [("b", "a")])
    assert correlation.diff_correlation_edges(
        create_series_df(spark, diffs), 6, 0.9 + 1e-12
    ).isEmpty()


def test_edge_count_is_linear_for_identical_series(spark):
    diffs = {f"copy {i}": [1, -3, 8] for i in range(300)}
    assert (
        correlation.diff_correlation_edges(
            create_series_df(spark, diffs), 4, 0.9
        ).count()
        == 299
    )


def test_connected_components_handles_long_chains(spark):
    nodes = Random(5).sample(range(1000), 90)
    edges = [*zip(nodes[:69], nodes[1:70]), *((nodes[70], leaf) for leaf in nodes[71:])]
    expected = [
        (node, min(component))
        for node, component in reference_components(edges).items()
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "one long, other long")), expected
    )
