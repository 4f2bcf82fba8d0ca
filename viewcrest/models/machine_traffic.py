"""Detection of top-N pages whose rank is driven by bot traffic.

Two patterns indicate automated traffic. A poller requests one page at a constant rate, whereas human
traffic follows a daily cycle. A crawler requests every page a few times within one hour, which
pushes otherwise unread pages into the top-N lists of small domains.
"""

from math import tau

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    greatest,
    hour,
    hypot,
    lit,
    median,
    sin,
    sqrt,
    when,
)

from viewcrest.functions.hours import HOURS_PER_DAY
from viewcrest.operators.joins import join_lookup
from viewcrest.plans.records import filter_countable, hourly_domain_totals, page_totals
from viewcrest.plans.report import TOP_N, hourly_report
from viewcrest.schemas import RANKING_KEY, PAGE_KEY
from viewcrest.storage import materialize

# Minimum daily amplitude of human traffic, as a fraction of mean views. A page is classified as flat
# if its amplitude is below this threshold by more than `STANDARD_ERRORS` standard errors.
MIN_HUMAN_AMPLITUDE = 1 / 3
STANDARD_ERRORS = 2

# A crawl multiplies the number of pages viewed in an hour, but requests each only a few times.
CRAWL_FACTOR = 3
CRAWL_MIN_EXTRA_PAGES = 20
CRAWL_MAX_VIEWS = 3


def detect_automated_pages(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return report pages with suspected bot traffic, with a `pattern` (flat or crawled) and metrics.

    `daily_swing` is the amplitude of a page's daily cycle as a fraction of its mean views, and
    `swing_error` is its standard error. `crawled_hours` counts the top-N appearances attributed to a
    crawl; a page is `crawled` if this covers all of its appearances.
    """
    traffic = materialize(
        hourly_domain_totals(filter_countable(records)), "domain-hours"
    )
    rankings = (
        filter_countable(hourly_report(records, blacklist, top_n))
        .groupBy("view_hour", *PAGE_KEY)
        .agg(F.min("place").alias("place"), F.max("count_views").alias("count_views"))
        .join(_detect_crawls(traffic), list(RANKING_KEY))
    )
    is_crawl_driven = col("crawled") & (col("count_views") <= CRAWL_MAX_VIEWS)
    ranked_pages = materialize(
        rankings.groupBy(*PAGE_KEY).agg(
            count("*").alias("hours_listed"),
            F.min("place").alias("best_place"),
            count_if(is_crawl_driven).alias("crawled_hours"),
        ),
        "listed-pages",
    )
    ranked_page_records = join_lookup(
        records, ranked_pages.select(*PAGE_KEY), PAGE_KEY, "left_semi"
    )
    page_metrics = ranked_pages.join(
        _daily_amplitudes(ranked_page_records, traffic), list(PAGE_KEY)
    )

    is_flat = (
        col("daily_swing") + STANDARD_ERRORS * col("swing_error") < MIN_HUMAN_AMPLITUDE
    )
    is_crawled = col("crawled_hours") == col("hours_listed")
    pattern = when(is_flat, "flat").when(is_crawled, "crawled").alias("pattern")
    metric_columns = page_metrics.drop(*PAGE_KEY).columns
    return page_metrics.select(*PAGE_KEY, pattern, *metric_columns).filter(
        col("pattern").isNotNull()
    )


def _detect_crawls(traffic: DataFrame) -> DataFrame:
    """Flag each hour and domain as `crawled` if the page count spikes in that domain or globally."""
    page_count = col("records")
    baseline = col("usual")
    is_spike = (page_count >= CRAWL_FACTOR * baseline) & (
        page_count >= baseline + CRAWL_MIN_EXTRA_PAGES
    )
    hourly_totals = traffic.groupBy("view_hour").agg(F.sum(page_count).alias("records"))
    global_spikes = hourly_totals.withColumn(
        "usual", hourly_totals.agg(median(page_count)).scalar()
    ).select("view_hour", is_spike.alias("everywhere"))
    return (
        traffic.withColumn(
            "usual", median(page_count).over(Window.partitionBy("domain_code"))
        )
        .join(global_spikes, "view_hour")
        .select(*RANKING_KEY, (is_spike | col("everywhere")).alias("crawled"))
    )


def _daily_amplitudes(records: DataFrame, traffic: DataFrame) -> DataFrame:
    """Estimate the amplitude of the 24-hour Fourier component of each page's views, relative to the mean.

    The phase is unconstrained, since pages in one domain peak at different times of day. The basis
    functions are mean-centered over the observed hours, so gaps in the input add no spurious
    amplitude and hours without views need no rows. Estimates are null with under two days of data.
    """
    angle = hour("view_hour") * (tau / HOURS_PER_DAY)
    basis = (cos(angle), sin(angle))
    observed_hours = traffic.select("view_hour").distinct()
    n_hours, *basis_means = observed_hours.agg(count("*"), *map(avg, basis)).first()

    views = col("views")
    components = [
        F.sum(views * (sinusoid - mean)) for sinusoid, mean in zip(basis, basis_means)
    ]
    amplitude = 2 * hypot(*components) / F.sum(views)
    relative_variance = greatest(
        n_hours * F.sum(views**2) / F.sum(views) ** 2 - 1, lit(0.0)
    )
    has_enough_data = lit(n_hours >= 2 * HOURS_PER_DAY)
    by_page = page_totals(records, "view_hour").groupBy(*PAGE_KEY)
    return by_page.agg(
        F.sum(views).alias("views"),
        when(has_enough_data, amplitude).alias("daily_swing"),
        when(has_enough_data, sqrt(2 * relative_variance / n_hours)).alias(
            "swing_error"
        ),
    )
