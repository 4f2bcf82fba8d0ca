"""Test the ML models for accuracy on held-out data and for data leakage."""

import math
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod, when

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    hour,
    hourly_page_views,
    fetch_sql_rows,
)
from viewcrest.models.blacklist_candidates import (
    NUM_FEATURES,
    score_blacklist_candidates,
    feature_index,
)
from viewcrest.models.forecast import backtest_last_day
from viewcrest.models.machine_traffic import detect_automated_pages
from viewcrest.models.staying import backtest_retention
from viewcrest.queries import models
from viewcrest.queries.shared_sql import COUNTED_CTE, RANKS_CTE
from viewcrest.schemas import HOURLY_VIEW_SCHEMA, PAGE_SCHEMA
from viewcrest.sources.tables import read_views_and_blacklist

STAY_OUTCOMES_SQL = f"""
WITH {RANKS_CTE}
SELECT view_hour, domain_code, page_title,
       (view_hour + INTERVAL 1 HOUR, domain_code, page_title)
           IN (SELECT view_hour, domain_code, page_title FROM places) AS stays
FROM places
WHERE view_hour + INTERVAL 1 HOUR IN (SELECT view_hour FROM page_views)
  AND view_hour::DATE = (SELECT max(view_hour)::DATE FROM page_views)
"""

PAGE_LABELS_SQL = f"""
WITH {COUNTED_CTE}
SELECT domain_code, page_title, sum(count_views) AS views,
       EXISTS (FROM blacklist AS b
               WHERE b.domain_code = c.domain_code AND b.page_title = c.page_title) AS listed
FROM counted AS c GROUP BY domain_code, page_title
"""


def get_last_midnight(data_dir):
    return fetch_sql_rows(
        data_dir, "SELECT max(view_hour)::DATE::TIMESTAMP FROM page_views"
    )[0][0]


def inflate_counts_from(records, cutoff):
    """Multiply view counts at or after `cutoff` by a factor derived from the page title."""
    count = col("count_views")
    is_from_cutoff = expr(f"view_hour >= TIMESTAMP_NTZ '{cutoff}'")
    factor = pmod(F.hash("page_title"), lit(50)) + 2
    return records.withColumn(
        "count_views", when(is_from_cutoff, count * factor).otherwise(count)
    )


def domain_views(data_dir):
    views = Counter()
    for (domain, _), series in hourly_page_views(data_dir).items():
        views.update(
            {(domain, view_hour): count for view_hour, count in series.items()}
        )
    return views


def test_every_known_domain_gets_24_finite_forecasts(spark, data_dir):
    midnight = get_last_midnight(data_dir)
    views = domain_views(data_dir)
    forecast_hours = [midnight + timedelta(hours=offset) for offset in range(24)]
    known_domains = {domain for domain, view_hour in views if view_hour < midnight}
    forecasts = models.domain_traffic_forecast(spark, data_dir)
    expected = [
        (domain, ts, views[domain, ts])
        for domain in known_domains
        for ts in forecast_hours
    ]
    assert_rows_equal(forecasts.drop("forecast_views"), expected)
    assert all(0 <= row.forecast_views < math.inf for row in forecasts.collect())


def test_forecasts_beat_domain_mean_baseline_without_leakage(spark, sample_dir):
    midnight = get_last_midnight(sample_dir)
    train_views = {
        key: n for key, n in domain_views(sample_dir).items() if key[1] < midnight
    }
    num_hours = len({view_hour for _, view_hour in train_views})
    domain_means = Counter()
    for (domain, _), views in train_views.items():
        domain_means[domain] += views / num_hours

    records, _ = read_views_and_blacklist(spark, sample_dir)
    rows = backtest_last_day(records).collect()
    error = sum(abs(row.actual_views - row.forecast_views) for row in rows)
    assert error < 0.8 * sum(
        abs(row.actual_views - domain_means[row.domain_code]) for row in rows
    )
    perturbed_df = backtest_last_day(inflate_counts_from(records, midnight)).drop(
        "actual_views"
    )
    assert_rows_equal(perturbed_df, [(*row[:2], row.forecast_views) for row in rows])


def test_forecast_works_with_one_hour_of_history(spark):
    records = create_df(
        spark, [(hour(0), "aa", "A", 6), (hour(9), "new", "A", 1)], HOURLY_VIEW_SCHEMA
    )
    forecasts = backtest_last_day(records).select("domain_code", "forecast_views")
    assert_rows_equal(forecasts, [("aa", 6.0)] * 24)


def test_every_ranked_row_of_last_day_gets_label_and_probability(spark, data_dir):
    predictions = models.top_list_stay_prediction(spark, data_dir)
    assert_matches_sql(predictions.drop("probability"), data_dir, STAY_OUTCOMES_SQL)
    assert all(0 <= row.probability <= 1 for row in predictions.collect())


def test_retention_predictions_beat_constant_baseline_without_leakage(
    spark, sample_dir
):
    records, blacklist = read_views_and_blacklist(spark, sample_dir)
    rows = backtest_retention(records, blacklist).collect()
    labels, probabilities = np.array([(row.stays, row.probability) for row in rows]).T
    assert np.mean((labels - probabilities) ** 2) < 0.8 * labels.var()

    noon = get_last_midnight(sample_dir) + timedelta(hours=12)
    perturbed_rows = backtest_retention(
        inflate_counts_from(records, noon), blacklist
    ).collect()
    morning_probs = [
        {row[:3]: row.probability for row in run if row[0] < noon}
        for run in (rows, perturbed_rows)
    ]
    assert morning_probs[1] == pytest.approx(morning_probs[0], abs=1e-6)


def test_every_viewed_page_gets_label_and_score(spark, data_dir):
    scores = models.blacklist_candidate_scores(spark, data_dir)
    assert_matches_sql(scores.drop("score"), data_dir, PAGE_LABELS_SQL)
    assert all(0 <= row.score <= 1 for row in scores.collect())


def test_blacklisted_pages_score_higher_without_label_leakage(spark, sample_dir):
    records, blacklist = read_views_and_blacklist(spark, sample_dir)
    rows = score_blacklist_candidates(records, blacklist).collect()
    pos_scores, neg_scores = (
        [row.score for row in rows if row.listed is label] for label in (True, False)
    )
    assert np.mean(np.sign(np.subtract.outer(pos_scores, neg_scores)) + 1) / 2 >= 0.68

    page = max((row for row in rows if row.listed), key=lambda row: row.score)
    reduced_blacklist = blacklist.join(
        create_df(spark, [page[:2]], PAGE_SCHEMA), PAGE_SCHEMA.names, "left_anti"
    )
    [rescored] = [
        row
        for row in score_blacklist_candidates(records, reduced_blacklist).collect()
        if row[:2] == page[:2]
    ]
    assert not rescored.listed and rescored.score == pytest.approx(page.score, abs=1e-9)


@pytest.mark.parametrize("blacklist", [[], [("aa", "A")]])
def test_scoring_handles_single_class_input(spark, blacklist):
    records = create_df(spark, [(hour(0), "aa", "A", 1)], HOURLY_VIEW_SCHEMA)
    [page] = score_blacklist_candidates(
        records, create_df(spark, blacklist, PAGE_SCHEMA)
    ).collect()
    assert page.score == 0.5


def test_feature_index_matches_hashing_tf(spark):
    features = spark.range(50).select(array(F.hash("id")).alias("traits"))
    encoder = HashingTF(numFeatures=NUM_FEATURES, inputCol="traits", outputCol="v")
    encoded = encoder.transform(features)
    for vector, index in encoded.select("v", feature_index(col("traits")[0])).collect():
        assert list(vector.indices) == [index]


def test_daily_profile_clusters_are_tighter_than_six_hour_peak_buckets(spark, data_dir):
    totals = {}
    for page, series in hourly_page_views(data_dir).items():
        if len(series) >= 24:
            totals[page] = [
                sum(n for t, n in series.items() if t.hour == h) for h in range(24)
            ]
    rows = models.page_rhythm_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(totals)
    views = np.array([totals[row[:2]] for row in rows])
    profiles = pd.DataFrame(views / views.sum(axis=1, keepdims=True))

    def compute_squared_distances(cluster_ids):
        centroids = profiles.groupby(np.array(cluster_ids)).transform("mean")
        return ((profiles - centroids) ** 2).sum(axis=1)

    distances = compute_squared_distances([row.cluster_id for row in rows])
    assert [row.peak_hour for row in rows] == list(views.argmax(axis=1))
    assert {row.cluster_id for row in rows} <= {0, 1, 2, 3}
    assert [row.distance for row in rows] == pytest.approx(list(distances), abs=1e-12)
    margin = 0.95 if len(rows) >= 500 else 1
    assert (
        distances.sum()
        <= margin
        * compute_squared_distances([row.peak_hour // 6 for row in rows]).sum()
    )


def test_detects_polled_and_crawled_pages_but_not_human_traffic(spark):
    # Synthetic traffic: human views with daily seasonality, one poller, one crawl and a news spike.
    rng = Random(11)
    start_time = datetime(2024, 1, 1)
    crawl_offset = 40
    records = []
    for offset in range(24 * 4):
        view_hour, seasonality = start_time + timedelta(
            hours=offset
        ), 1 + 0.6 * math.sin(offset * math.tau / 24)
        for i in range(10):
            views = round(60 / (i + 1) * seasonality * rng.uniform(0.7, 1.3))
            records.append((view_hour, "aa", f"Read_{i}", views))
        records.append(
            (view_hour, "aa", "Read_at_night", round(15 * (2 - seasonality)))
        )
        records.append((view_hour, "aa", "Polled", rng.randint(18, 22)))
        records.append((view_hour, "aa", "Polled_and_banned", 20))
        if offset % 30 == 0:
            records.append((view_hour, "aa.d", "Seldom_read", 1))
            records += [(view_hour, None, "A", 5), (view_hour, "aa", None, 5)]
        if offset == crawl_offset:
            records += [(view_hour, "aa.d", f"Unread_{i:02}", 1) for i in range(60)]
            records += [
                (view_hour, "aa.d", "Seldom_read", 1),
                (view_hour, "aa.d", "News", 500),
            ]

    tables = create_df(spark, records, HOURLY_VIEW_SCHEMA), create_df(
        spark, [("aa", "Polled_and_banned")], PAGE_SCHEMA
    )
    crawled = [(f"Unread_{i:02}", "crawled") for i in range(23)]
    detected = detect_automated_pages(*tables).select("page_title", "pattern")
    assert_rows_equal(detected, [("Polled", "flat"), *crawled])


def test_flat_pages_detected_without_blacklist_are_mostly_blacklisted(
    spark, sample_dir
):
    records, blacklist = read_views_and_blacklist(spark, sample_dir)
    flat_df = detect_automated_pages(records, create_df(spark, [], PAGE_SCHEMA)).where(
        col("pattern") == "flat"
    )
    detected = {row[:2] for row in flat_df.collect()}
    blacklisted = set(map(tuple, blacklist.collect()))
    assert len(detected & blacklisted) > len(detected) / 2


def test_automated_pages_are_small_subset_of_ranked_pages(spark, data_dir):
    ranked_pages = set(
        fetch_sql_rows(
            data_dir, f"WITH {RANKS_CTE} SELECT domain_code, page_title FROM places"
        )
    )
    detected = [
        row[:2] for row in models.automated_traffic_detection(spark, data_dir).collect()
    ]
    assert len(set(detected)) == len(detected) < len(ranked_pages) / 10
    assert ranked_pages.issuperset(detected)
