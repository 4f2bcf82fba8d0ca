"""Traffic aggregations: time series, subtotals, namespace breakdowns and spike detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    struct,
    when,
)

from viewcrest.functions.aggregates import total, to_decimal
from viewcrest.functions.domains import is_mobile, language_of, project_of
from viewcrest.functions.hours import HOURS_PER_DAY, to_epoch_hour, hours_interval
from viewcrest.functions.titles import namespace_of
from viewcrest.operators.exclusion import flag_blacklisted
from viewcrest.operators.partitioning import repartition_by_range
from viewcrest.operators.ranges import fill_missing_hours, first_hour, last_hour
from viewcrest.plans.records import (
    filter_countable,
    page_totals,
    allowed_page_totals,
    view_day,
)
from viewcrest.schemas import BY_PAGE, PAGE_KEY

SPIKE_MIN_VIEWS = 50
SPIKE_FACTOR = 5


def domain_series(records: DataFrame) -> DataFrame:
    """Return gap-filled hourly view and page counts per domain.

    Each row also includes the 24-hour lag and the rolling 24-hour sum of views.
    """
    hourly_totals = (
        page_totals(records, "view_hour")
        .groupBy("domain_code", "view_hour")
        .agg(F.sum("views").alias("views"), count("*").alias("page_count"))
    )
    series = fill_missing_hours(
        hourly_totals, ["domain_code"], first_hour(records), last_hour(records)
    )
    domain_window = Window.partitionBy("domain_code").orderBy("view_hour")
    return series.withColumns(
        {
            "day_before_views": lag("views", HOURS_PER_DAY).over(domain_window),
            "last_day_views": F.sum("views").over(
                domain_window.rowsBetween(1 - HOURS_PER_DAY, 0)
            ),
        }
    )


def daily_subtotals(records: DataFrame) -> DataFrame:
    """Roll up daily views and distinct title counts by language, project and access method.

    `depth` is the number of those dimensions a row is grouped by. A distinct count per grouping
    set would shuffle every page four times. Instead, the rows for each title and day (at most one
    per domain) are sorted by dimension, and only the first row in each group counts the title.
    """
    domain_code = col("domain_code")
    dimensions = {
        "language": language_of(domain_code),
        "project": project_of(domain_code),
        "access": when(is_mobile(domain_code), "mobile").otherwise("desktop"),
    }
    dimension_names = list(dimensions)
    grouping_sets = [
        ["view_day", *dimension_names[:depth]]
        for depth in range(len(dimension_names) + 1)
    ]
    title_window = Window.partitionBy("page_title", "view_day").orderBy(
        *dimension_names
    )
    change_depths = [
        when(~lag(name).over(title_window).eqNullSafe(col(name)), depth)
        for depth, name in enumerate(grouping_sets[-1])
    ]
    title_counts = [
        count_if(col("new_from") <= depth) for depth in range(len(grouping_sets))
    ]
    subtotals = (
        page_totals(records, view_day())
        .withColumns(dimensions)
        .withColumn("new_from", coalesce(*change_depths))
        .groupingSets(grouping_sets, "view_day", *dimension_names)
        .agg(
            (len(dimension_names) - bit_count(grouping_id())).alias("depth"),
            F.sum("views").alias("views"),
            array(*title_counts).alias("titles"),
        )
    )
    title_count = get("titles", col("depth")).alias("title_count")
    return subtotals.select("view_day", "depth", *dimension_names, "views", title_count)


def views_by_hour_of_day(hour: Column | None = None) -> Column:
    """Return an aggregate expression that sums views into an array indexed by hour of day (0-23).

    `hour` is the hour-of-day column and defaults to the hour of `view_hour`.
    """
    hour = F.hour("view_hour") if hour is None else hour
    return array(*[total("count_views", hour == h) for h in range(HOURS_PER_DAY)])


def peak_hour(hourly_views: Column) -> Column:
    """Return the hour of day with the most views, breaking ties by the earliest hour."""
    return (array_position(hourly_views, array_max(hourly_views)) - 1).cast("int")


def daily_series(records: DataFrame) -> DataFrame:
    """Return one row per page and day, with an array of its 24 hourly view counts.

    An output row is several times wider than an input record, so records are shuffled first and
    then aggregated in tasks of bounded size. The result is range-partitioned by day and page.
    """
    group_keys = ["view_day", *PAGE_KEY]
    hour = F.hour("view_hour").alias("hour")
    countable_records = filter_countable(records).select(
        view_day(), *PAGE_KEY, hour, "count_views"
    )
    hourly_views = views_by_hour_of_day(col("hour"))
    daily_totals = (
        repartition_by_range(countable_records, records.count(), *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("count_views").alias("views"), hourly_views.alias("hourly_views"))
    )
    peak_hour_col = peak_hour(col("hourly_views")).alias("peak_hour")
    return daily_totals.select(
        "view_day", *PAGE_KEY, "views", peak_hour_col, "hourly_views"
    )


def detect_spikes(
    records: DataFrame,
    blacklist: DataFrame,
    min_views: int = SPIKE_MIN_VIEWS,
    factor: int = SPIKE_FACTOR,
) -> DataFrame:
    """Return the hours in which a page's views reach `min_views` and `factor` times its baseline.

    The baseline is the page's mean hourly views over the preceding 24 hours. The first 24 hours
    of data are excluded because their lookback window is incomplete.
    """
    hour, views = col("view_hour"), col("views")
    page_window = Window.partitionBy(*BY_PAGE).orderBy(to_epoch_hour(hour))

    def cumulative_views(lag_hours: int) -> Column:
        frame = page_window.rangeBetween(Window.unboundedPreceding, -lag_hours)
        return coalesce(F.sum(views).over(frame), lit(0))

    # Subtract two cumulative sums: Spark recomputes a sliding window frame for every row, but
    # evaluates an expanding frame incrementally.
    previous_24h_views = cumulative_views(1) - cumulative_views(HOURS_PER_DAY + 1)
    return (
        allowed_page_totals(records, blacklist, "view_hour")
        .withColumn("day_before", previous_24h_views)
        .filter(views >= min_views)
        .filter(
            to_decimal(views) * HOURS_PER_DAY >= to_decimal(col("day_before")) * factor
        )
        .filter(hour >= first_hour(records) + hours_interval(HOURS_PER_DAY))
        .select(
            *PAGE_KEY,
            hour,
            views,
            (col("day_before") / HOURS_PER_DAY).alias("baseline")
        )
    )


def traffic_by_namespace(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Aggregate total and blacklisted traffic by domain and title namespace."""
    pages = flag_blacklisted(page_totals(records), blacklist, hot_keys=False)
    is_blacklisted = col("listed")
    top_allowed_page = F.min(when(~is_blacklisted, struct(-col("views"), "page_title")))
    return pages.groupBy(
        "domain_code", namespace_of(col("page_title")).alias("namespace")
    ).agg(
        count("*").alias("page_count"),
        F.sum("views").alias("views"),
        total("views", is_blacklisted).alias("blacklisted_views"),
        top_allowed_page["page_title"].alias("top_unlisted_title"),
    )
