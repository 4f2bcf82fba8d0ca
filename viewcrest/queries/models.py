"""Iterative and machine learning analyses.

Tests validate these against pure Python reference implementations or by accuracy on held-out data.
"""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.models.baselines import clipped_baselines
from viewcrest.models.blacklist_candidates import score_blacklist_candidates
from viewcrest.models.co_trending import co_trending_groups
from viewcrest.models.consensus import consensus_scores
from viewcrest.models.forecast import backtest_last_day
from viewcrest.models.machine_traffic import detect_automated_pages
from viewcrest.models.rhythms import cluster_daily_profiles
from viewcrest.models.staying import backtest_retention
from viewcrest.plans.report import hourly_report
from viewcrest.sources.tables import read_table, read_views_and_blacklist


def consensus_page_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each domain's hourly rankings into one consensus score per ranked page."""
    return consensus_scores(hourly_report(*read_views_and_blacklist(spark, data_dir)))


def robust_page_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hourly views for each regularly viewed page, excluding outlier hours."""
    return clipped_baselines(read_table(spark, data_dir, "page_views"))


def co_trending_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group top pages with correlated traffic, across all domains."""
    return co_trending_groups(*read_views_and_blacklist(spark, data_dir))


def domain_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each domain's hourly views on the last day from earlier days, alongside actuals."""
    return backtest_last_day(read_table(spark, data_dir, "page_views"))


def top_list_stay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each report entry on the last day is ranked an hour later."""
    return backtest_retention(*read_views_and_blacklist(spark, data_dir))


def blacklist_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each viewed page by its similarity to blacklisted pages."""
    return score_blacklist_candidates(*read_views_and_blacklist(spark, data_dir))


def page_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regularly viewed pages into four clusters by their hour-of-day traffic profile."""
    return cluster_daily_profiles(read_table(spark, data_dir, "page_views"))


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pages that rank because of poller or crawler traffic, with supporting metrics."""
    return detect_automated_pages(*read_views_and_blacklist(spark, data_dir))
