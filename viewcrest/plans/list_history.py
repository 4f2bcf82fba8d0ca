"""Rank changes, streaks and traffic coverage of the hourly top-N lists.

A report has at most N rows per hour and domain, so the data downstream of the ranking is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from viewcrest.functions.aggregates import total
from viewcrest.functions.hours import to_epoch_hour, hours_interval
from viewcrest.operators.exclusion import flag_blacklisted
from viewcrest.plans.rankings import top_pages_by_day, top_n_by_views
from viewcrest.plans.records import page_totals, view_day
from viewcrest.plans.report import TOP_N, hourly_report, best_page_ranks
from viewcrest.schemas import BY_PAGE, RANKING_KEY, PAGE_KEY


def hourly_rank_changes(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Compare each top-N page's rank with the previous hour: new, dropped, up, down or same.

    Hours are compared only if both have records, so input gaps do not mark pages as dropped.
    """
    hour = col("view_hour")
    rank = col("place")
    previous_rank = col("previous_place")
    ranks = _with_previous_hour(
        best_page_ranks(hourly_report(records, blacklist, top_n)), "place"
    )
    comparable_hours = (
        _with_previous_hour(records.groupBy(hour).count(), "count")
        .dropna()
        .select(hour)
    )
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return ranks.join(comparable_hours, "view_hour", "left_semi").withColumn(
        "movement", movement
    )


def _with_previous_hour(df: DataFrame, value_col: str) -> DataFrame:
    """Add each key's `value_col` from the previous hour, equivalent to a full outer self-join."""
    keys = [name for name in df.columns if name not in ("view_hour", value_col)]
    offset = col("_age")
    exploded = df.withColumn("_age", explode(array(lit(0), lit(1))))
    return exploded.groupBy(
        (col("view_hour") + hours_interval(offset)).alias("view_hour"), *keys
    ).agg(
        F.max(when(offset == 0, col(value_col))).alias(value_col),
        F.max(when(offset == 1, col(value_col))).alias(f"previous_{value_col}"),
    )


def listing_streaks(report: DataFrame) -> DataFrame:
    """Return each reported page's hours in the top N, best rank and longest consecutive streak."""
    page_window = Window.partitionBy(*BY_PAGE).orderBy("view_hour")
    streaks = (
        best_page_ranks(report)
        .withColumn(
            "run", to_epoch_hour(col("view_hour")) - row_number().over(page_window)
        )
        .groupBy(*PAGE_KEY, "run")
        .agg(
            count("*").alias("length"),
            F.min("view_hour").alias("start"),
            F.min("place").alias("place"),
        )
    )
    return streaks.groupBy(*PAGE_KEY).agg(
        F.sum("length").alias("hours_listed"),
        F.min("place").alias("best_place"),
        F.max("length").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("streak_start"),
    )


def top_n_coverage(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each list's share of its domain's non-blacklisted views and its cutoff at rank N."""
    views = col("count_views")
    traffic = (
        flag_blacklisted(records, blacklist)
        .groupBy(*RANKING_KEY)
        .agg(
            total("count_views", views > 0).alias("all_views"),
            total("count_views", (views > 0) & col("listed")).alias(
                "blacklisted_views"
            ),
        )
    )
    report_views = hourly_report(records, blacklist, top_n).select(
        *RANKING_KEY,
        when(views > 0, views).alias("listed_views"),
        when(col("place") == top_n, views).alias("cutoff_views"),
    )
    sum_cols = ["all_views", "blacklisted_views", "listed_views"]
    combined = traffic.unionByName(report_views, allowMissingColumns=True)
    list_totals = combined.groupBy(*RANKING_KEY).agg(
        *[total(name).alias(name) for name in sum_cols],
        F.max("cutoff_views").alias("cutoff_views"),
    )
    share = try_divide("listed_views", col("all_views") - col("blacklisted_views"))
    return list_totals.select(
        *RANKING_KEY, *sum_cols, share.alias("listed_share"), "cutoff_views"
    )


def daily_recall(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Measure how much of each exact daily top N is recoverable from the hourly reports alone."""
    keys = ["view_day", "domain_code"]
    reported_totals = page_totals(hourly_report(records, blacklist, top_n), view_day())
    rebuilt_ranks = top_n_by_views(reported_totals, *keys, top_n=top_n).select(
        *keys, "page_title", col("place").alias("rebuilt_place")
    )
    joined = top_pages_by_day(records, blacklist, top_n).join(
        rebuilt_ranks, [*keys, "page_title"], "left"
    )
    return joined.groupBy(*keys).agg(
        count("*").alias("true_pages"),
        count("rebuilt_place").alias("found_pages"),
        count_if(col("place") == col("rebuilt_place")).alias("same_place_pages"),
    )
