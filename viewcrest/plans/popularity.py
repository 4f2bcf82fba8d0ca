"""Distribution of views across the pages of a domain.

These metrics depend on the rank of every page, but avoid sorting a whole domain in a single task:
pages with equal totals have consecutive ranks, so a histogram of the totals is sufficient.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from viewcrest.functions.aggregates import to_decimal
from viewcrest.operators.histograms import cumulative_histogram, percentile_of
from viewcrest.operators.overlap import set_overlaps
from viewcrest.operators.ranges import expand_range
from viewcrest.plans.records import allowed_page_totals

MIN_PAGES_TO_FIT = 10


def view_concentration(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each domain's fewest pages for 50% and 90% of views, median views and Gini index."""
    frequency = col("frequency")
    cumulative_count = col("at_most")
    page_count = col("group_size")
    bin_views = col("held")
    descending_window = "OVER (PARTITION BY domain_code ORDER BY views DESC)"
    histogram = (
        _totals_histogram(records, blacklist)
        .withColumn("held", col("views") * frequency)
        .withColumn("held_above", expr(f"sum(held) {descending_window}") - bin_views)
        .withColumn("held_by_all", expr("sum(held) OVER (PARTITION BY domain_code)"))
    )
    # Gini weight: the mean of 2i - n - 1 over the ranks i covered by one histogram bin.
    weight = 2 * cumulative_count - frequency - page_count
    domain_stats = histogram.groupBy("domain_code").agg(
        F.sum(frequency).alias("page_count"),
        F.sum(bin_views).alias("total"),
        _pages_to_reach(50).alias("pages_for_half"),
        _pages_to_reach(90).alias("pages_for_90"),
        percentile_of("views", 50).alias("median_views"),
        F.sum(to_decimal(bin_views) * weight).cast("double").alias("gini"),
    )
    gini = col("gini") / col("page_count") / col("total")
    return domain_stats.withColumn("gini", gini).withColumnRenamed("total", "views")


def _pages_to_reach(percent: int) -> Column:
    scaled_shortfall = (
        to_decimal(col("held_by_all")) * percent - to_decimal(col("held_above")) * 100
    )
    scaled_views = to_decimal(col("views")) * 100
    pages_needed = call_function(
        "div", scaled_shortfall + scaled_views - 1, scaled_views
    )
    pages_above = col("group_size") - col("at_most")
    return F.min(
        when(
            (scaled_shortfall > 0) & (pages_needed <= col("frequency")),
            pages_above + pages_needed,
        )
    )


def power_law_fit(
    records: DataFrame, blacklist: DataFrame, min_pages: int = MIN_PAGES_TO_FIT
) -> DataFrame:
    """Fit ln(views) = intercept - exponent * ln(rank) for each domain by least squares.

    Domains with fewer than `min_pages` pages, or whose pages all have the same total, are excluded.
    """
    frequency = col("frequency")
    page_count = col("group_size")
    histogram = _totals_histogram(records, blacklist)
    eligible_bins = histogram.filter(
        (page_count >= min_pages) & (frequency < page_count)
    )
    first_rank = page_count - col("at_most") + 1
    ranked = expand_range(eligible_bins, first_rank, first_rank + frequency, "rank")
    points = ranked.select("domain_code", ln("views").alias("y"), ln("rank").alias("x"))
    return points.groupBy("domain_code").agg(
        count("*").alias("page_count"),
        (-regr_slope("y", "x")).alias("exponent"),
        regr_intercept("y", "x").alias("intercept"),
        regr_r2("y", "x").alias("r_squared"),
    )


def title_overlap(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the shared title count and Jaccard index for domain pairs that share viewed titles."""
    overlaps = set_overlaps(
        allowed_page_totals(records, blacklist), "domain_code", "page_title"
    )
    return overlaps.toDF("domain_a", "domain_b", "shared_titles", "jaccard")


def _totals_histogram(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    return cumulative_histogram(
        allowed_page_totals(records, blacklist), ["domain_code"], "views"
    )
