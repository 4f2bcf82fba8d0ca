"""Distinct counts, heavy hitters and percentiles computed from compact sketches and histograms."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from viewcrest.operators.exclusion import exclude_blacklisted
from viewcrest.operators.heavy_hitters import heavy_hitter_summary
from viewcrest.operators.histograms import cumulative_histogram, percentile_of
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.records import filter_countable, is_invalid, has_page_key, view_day
from viewcrest.schemas import PAGE_KEY

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
HEAVY_HITTER_SHARE = 0.01
PERCENTILES = (50, 90, 99)


def daily_page_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of titles and an exact `row_count` per domain and day."""
    # Hash first so that empty titles are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("page_title"), SKETCH_PRECISION)
    return (
        records.filter(has_page_key())
        .groupBy("domain_code", view_day())
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def distinct_pages(sketches: DataFrame) -> DataFrame:
    """Estimate each domain's distinct pages per day and across `all` days from daily sketches."""
    period = explode(array(col("view_day").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("domain_code", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_pages"),
        )
    )


def find_heavy_hitter_pages(
    records: DataFrame, blacklist: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all pages with at least `share` of their domain's views, and none below `share / 2`.

    Exact per-page totals are not computed. Estimates never overcount, and undercount by less than
    `share / 4` of the domain's views.
    """
    allowed_records = exclude_blacklisted(filter_countable(records), blacklist)
    counters = heavy_hitter_summary(
        allowed_records, *PAGE_KEY, "count_views", counters=ceil(4 / share)
    )
    summary = counters.withColumnRenamed("count_views", "estimated_views")
    estimate = col("estimated_views")
    domain_totals = summary.groupBy("domain_code").agg(
        F.sum(estimate).alias("domain_views")
    )
    # At most 2 / share pages can each account for share / 2 of a domain's views.
    candidates = top_n_per_group(
        summary.filter(has_page_key()),
        ["domain_code"],
        [estimate.desc()],
        ceil(2 / share),
    )
    return (
        candidates.join(domain_totals, "domain_code")
        .filter(estimate >= col("domain_views") * (share * 3 / 4))
        .select(*PAGE_KEY, estimate, "domain_views")
    )


def count_percentiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of the hourly view counts per domain and day.

    The counts have low cardinality, so a histogram is smaller and faster than a quantile sketch,
    and it is exact.
    """
    keys = ["domain_code", "view_day"]
    counts = records.filter(~is_invalid()).select(
        "domain_code", view_day(), "count_views"
    )
    percentile_structs = [
        struct(
            lit(percent).alias("percentile"),
            F.sum("frequency").alias("row_count"),
            percentile_of("count_views", percent).alias("estimated_views"),
        )
        for percent in percentiles
    ]
    grouped = cumulative_histogram(counts, keys, "count_views").groupBy(*keys)
    return grouped.agg(array(*percentile_structs).alias("values")).select(
        *keys, inline("values")
    )
