"""Groups of top pages with correlated traffic changes, which suggest a common underlying event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, row_number, struct

from viewcrest.operators.components import connected_components
from viewcrest.operators.correlation import diff_correlation_edges
from viewcrest.operators.exclusion import exclude_blacklisted
from viewcrest.operators.joins import join_lookup
from viewcrest.plans.rankings import top_n_by_views
from viewcrest.plans.records import (
    daily_page_totals,
    page_totals,
    filter_records_by_pages,
)
from viewcrest.plans.report import TOP_N
from viewcrest.schemas import PAGE_KEY
from viewcrest.storage import materialize

MIN_HOURS = 10
MIN_CORRELATION = 0.9


def co_trending_groups(
    records: DataFrame,
    blacklist: DataFrame,
    top_n: int = TOP_N,
    min_hours: int = MIN_HOURS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Return each page that correlates with another, with its group's minimum page key and size.

    Two pages share an edge if the hour-over-hour changes in their views are correlated, and each
    group is a connected component. Candidates are limited to each domain's `top_n` pages among those
    viewed in at least `min_hours` hours, so the number of comparisons does not grow with traffic.
    """
    active_pages = (
        daily_page_totals(records)
        .groupBy(*PAGE_KEY)
        .agg(F.sum("views").alias("views"), F.sum("active_hours").alias("active_hours"))
        .filter(col("active_hours") >= min_hours)
    )
    eligible_pages = exclude_blacklisted(active_pages, blacklist, hot_keys=False)
    top_pages = top_n_by_views(eligible_pages, "domain_code", top_n=top_n)

    hour_index = row_number().over(Window.orderBy("view_hour")) - 1
    hours = records.select("view_hour").distinct()
    indexed_hours = materialize(hours.withColumn("position", hour_index), "hours")
    series = materialize(
        page_totals(filter_records_by_pages(records, top_pages), "view_hour")
        .join(indexed_hours, "view_hour")
        .groupBy(struct(*PAGE_KEY).alias("node"))
        .agg(collect_list(struct("position", "views")).alias("points")),
        "series",
    )

    edges = diff_correlation_edges(series, indexed_hours.count(), min_correlation)
    components = connected_components(edges)
    group_sizes = components.groupBy("root").agg(count("*").alias("group_size"))
    return join_lookup(components, group_sizes, ["root"], "inner").select(
        "node.*",
        col("root.domain_code").alias("group_domain"),
        col("root.page_title").alias("group_title"),
        "group_size",
    )
