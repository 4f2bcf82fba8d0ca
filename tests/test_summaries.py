"""Verify that approximate aggregations stay within their documented error bounds."""

from collections import Counter
from random import Random

from tests.support import create_df, setting, fetch_sql_rows
from viewcrest.operators import heavy_hitters
from viewcrest.queries.shared_sql import PAGE_TOTALS_CTE
from viewcrest.queries.traffic import approx_distinct_pages, approx_heavy_pages

EXACT_DISTINCT_PAGES_SQL = """
SELECT domain_code, coalesce(day, 'all'), count(*), count(DISTINCT page_title)
FROM (SELECT *, strftime(view_hour, '%Y-%m-%d') AS day FROM page_views)
WHERE domain_code IS NOT NULL AND page_title IS NOT NULL
GROUP BY domain_code, ROLLUP (day)
"""


def test_approx_distinct_pages_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:3]: row[3] for row in fetch_sql_rows(data_dir, EXACT_DISTINCT_PAGES_SQL)
    }
    estimates = approx_distinct_pages(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        assert abs(row.distinct_pages - exact_counts[row[:3]]) <= max(
            2, 0.05 * exact_counts[row[:3]]
        )


def test_heavy_pages_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    totals_sql = "SELECT *, sum(views) OVER (PARTITION BY domain_code) FROM page_totals"
    exact_totals = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(data_dir, f"WITH {PAGE_TOTALS_CTE} {totals_sql}")
    }
    estimates = approx_heavy_pages(spark, data_dir).collect()
    pages = {row[:2] for row in estimates}
    assert len(pages) == len(estimates)
    assert pages >= {
        page
        for page, (views, domain_views) in exact_totals.items()
        if 100 * views >= domain_views
    }
    for row in estimates:
        views, domain_views = exact_totals[row[:2]]
        assert row.domain_views == domain_views and 200 * views >= domain_views
        assert 0 <= 400 * (views - row.estimated_views) <= domain_views


def test_heavy_hitter_error_bound_holds_across_batches_and_partitions(
    spark, monkeypatch
):
    rng = Random(3)
    num_counters = 9
    num_partitions = 3
    rows = [
        (rng.choice("ab"), f"item {int(rng.paretovariate(0.4))}", rng.randint(1, 9))
        for _ in range(6000)
    ]
    exact_weights, group_totals = Counter(), Counter()
    for group, item, weight in rows:
        exact_weights[group, item] += weight
        group_totals[group] += weight

    monkeypatch.setattr(heavy_hitters, "_ROWS_PER_STEP", 100)
    input_df = create_df(spark, rows, "g string, i string, w long").repartition(
        num_partitions
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        summary_rows = heavy_hitters.heavy_hitter_summary(
            input_df, "g", "i", "w", num_counters
        ).collect()

    estimates = Counter({row[:2]: row.w for row in summary_rows})
    assert len(summary_rows) <= len(group_totals) * (num_counters * num_partitions + 1)
    assert all(
        sum(row.w for row in summary_rows if row.g == group) == group_totals[group]
        for group in group_totals
    )
    for (group, item), weight in exact_weights.items():
        assert (
            0
            <= weight - estimates[group, item]
            <= group_totals[group] / (num_counters + 1)
        )
