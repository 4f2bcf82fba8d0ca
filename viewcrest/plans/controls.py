"""Control totals and data quality metrics for validating the input and the report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from viewcrest.functions.aggregates import total
from viewcrest.functions.hours import hours_interval, seconds_between
from viewcrest.operators.exclusion import flag_blacklisted, top_n_excluding_blacklisted
from viewcrest.operators.histograms import cumulative_histogram, percentile_of
from viewcrest.operators.joins import join_lookup
from viewcrest.operators.ranges import hour_spine
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.records import is_late, latest_deliveries
from viewcrest.plans.report import TOP_N, ranking_order
from viewcrest.schemas import (
    DOMAIN_HOUR_KEY,
    RANKING_KEY,
    PAGE_KEY,
    PAGE_VIEW_SCHEMA,
    VIEW_COLUMNS,
)

# An hour is anomalous if its row count is above or below the median by more than this factor.
VOLUME_ANOMALY_FACTOR = 2


def stage_totals(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the hourly row count, views and first row of the `read`, `filtered` and `top` stages.

    Finding a first row requires a sort, so the raw records are only counted. The report's first row
    is also the first row after filtering, and only a blacklisted row can precede it.
    """
    flagged_df = flag_blacklisted(records.select(*VIEW_COLUMNS), blacklist)
    report_df = top_n_per_group(
        flagged_df.filter(~col("listed")), DOMAIN_HOUR_KEY, ranking_order(), top_n
    )
    top_totals_df = report_df.groupBy(col("view_hour").alias("top_hour")).agg(
        count("*").alias("top_rows"),
        F.sum("count_views").alias("top_views"),
        F.min(_file_sort_key()).alias("first_top"),
    )

    def build_stage_struct(stage_name: str, first_row: Column) -> Column:
        return struct(
            lit(stage_name).alias("stage"),
            zeroifnull(f"{stage_name}_rows").alias("row_count"),
            zeroifnull(f"{stage_name}_views").alias("total_views"),
            first_row["domain_code"].alias("first_domain"),
            first_row["page_title"].alias("first_title"),
            bitwise_not(first_row["inverted_count"]).alias("first_views"),
        )

    stages = array(
        build_stage_struct("read", least("first_banned", "first_top")),
        build_stage_struct("filtered", col("first_top")),
        build_stage_struct("top", col("first_top")),
    )
    # Plain equality would push a not-null filter down to one side only. Null-safe equality lets both
    # sides reuse the shuffle of the records that a large blacklist requires.
    join_condition = col("view_hour").eqNullSafe(col("top_hour"))
    return (
        _input_totals(flagged_df)
        .join(top_totals_df, join_condition, "left")
        .select("view_hour", inline(stages))
    )


def _input_totals(flagged_df: DataFrame) -> DataFrame:
    """Return hourly row and view totals before and after filtering, and the first blacklisted row.

    A single pass aggregates each hour to one row per blacklisted page and one row for all the rest.
    """
    is_blacklisted = col("listed")
    blacklisted_page_key = (
        when(is_blacklisted, col(name)).alias(name) for name in PAGE_KEY
    )
    subtotals_df = flagged_df.groupBy(
        "view_hour", is_blacklisted, *blacklisted_page_key
    ).agg(
        count("*").alias("rows"),
        F.sum("count_views").alias("views"),
        F.max("count_views").alias("count_views"),
    )
    return subtotals_df.groupBy("view_hour").agg(
        F.sum("rows").alias("read_rows"),
        F.sum("views").alias("read_views"),
        F.sum(when(~is_blacklisted, col("rows"))).alias("filtered_rows"),
        F.sum(when(~is_blacklisted, col("views"))).alias("filtered_views"),
        F.min(when(is_blacklisted, _file_sort_key())).alias("first_banned"),
    )


def _file_sort_key() -> Column:
    # Structs sort ascending with nulls first. Bitwise NOT reverses the sort order of the count
    # and, unlike negation, cannot overflow.
    return struct(
        "domain_code",
        col("count_views").isNull().alias("uncounted"),
        bitwise_not("count_views").alias("inverted_count"),
        "page_title",
    )


def restatement_changes(records: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Compare the latest delivery with the records it replaces, per restated hour and domain.

    Both sides are unioned and summed per page in a single aggregation to avoid a full outer join.
    """
    restated_hours_df = restated_df.select("view_hour").distinct()
    replaced_df = join_lookup(
        records.select(*VIEW_COLUMNS), restated_hours_df, ["view_hour"], "left_semi"
    )
    combined_df = replaced_df.withColumn("is_new", lit(False)).unionByName(
        latest_deliveries(restated_df).withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    view_count = col("count_views")
    page_totals_df = (
        combined_df.dropna(subset=PAGE_VIEW_SCHEMA.names)
        .groupBy(*RANKING_KEY, "page_title")
        .agg(
            F.sum(when(~is_new, view_count)).alias("old"),
            F.sum(when(is_new, view_count)).alias("new"),
        )
    )
    old_views, new_views = col("old"), col("new")
    return page_totals_df.groupBy(*RANKING_KEY).agg(
        count_if(old_views.isNull()).alias("pages_added"),
        count_if(new_views.isNull()).alias("pages_dropped"),
        count_if(old_views != new_views).alias("pages_changed"),
        count_if(old_views == new_views).alias("pages_same"),
        total("old").alias("old_views"),
        total("new").alias("new_views"),
    )


def arrival_delays(records: DataFrame) -> DataFrame:
    """Return exact arrival delay percentiles per hour, in seconds from the end of the hour.

    `missed_rows` counts the records that arrived too late for the scheduled run.
    """
    delay_seconds = seconds_between(
        col("view_hour") + hours_interval(1), col("arrived_at")
    )
    histogram_df = cumulative_histogram(
        records.withColumn("delay", delay_seconds),
        ["view_hour"],
        "delay",
        count_if(is_late()).alias("missed"),
    )
    return histogram_df.groupBy("view_hour").agg(
        F.sum("frequency").alias("row_count"),
        percentile_of("delay", 50).alias("median_delay"),
        percentile_of("delay", 99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
        F.sum("missed").alias("missed_rows"),
    )


def settling_times(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return when each hour's report became final and how much of it the scheduled run missed.

    A late-arriving record matters only if it ranks in the top N. `late_places` counts those records,
    `late_lists` counts the rankings that contain them, and `settled_after` is the number of seconds
    from the end of the hour to the latest arrival of any top-N record.
    """
    order_by = ranking_order("arrived_at")
    final_report_df = top_n_excluding_blacklisted(
        records, blacklist, DOMAIN_HOUR_KEY, order_by, top_n, score="count_views"
    )
    ranking_stats_df = final_report_df.groupBy(*DOMAIN_HOUR_KEY).agg(
        count_if(is_late()).alias("late_places"),
        F.max("arrived_at").alias("settled_at"),
    )
    return ranking_stats_df.groupBy("view_hour").agg(
        count("*").alias("list_count"),
        count_if(col("late_places") > 0).alias("late_lists"),
        F.sum("late_places").alias("late_places"),
        seconds_between(
            col("view_hour") + hours_interval(1), F.max("settled_at")
        ).alias("settled_after"),
    )


def detect_volume_anomalies(
    records: DataFrame, factor: int = VOLUME_ANOMALY_FACTOR
) -> DataFrame:
    """Classify each hour's row count against the median for that hour of day across all days."""
    domain_counts_df = records.groupBy(*RANKING_KEY).agg(count("*").alias("rows"))
    hourly_counts_df = domain_counts_df.groupBy("view_hour").agg(
        F.sum("rows").alias("row_count"), count("domain_code").alias("domain_count")
    )
    lower_median = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY row_count) OVER (PARTITION BY hour(view_hour))"
    )
    row_count = col("row_count")
    baseline = col("typical_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        hour_spine(records)
        .join(hourly_counts_df, "view_hour", "left")
        .fillna(0)
        .withColumn("typical_rows", lower_median.cast("long"))
        .withColumn("status", status)
    )
