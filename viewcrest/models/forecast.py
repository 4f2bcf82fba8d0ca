"""Next-day forecasts of each domain's hourly views, based on daily seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from viewcrest.functions.hours import HOURS_PER_DAY, day_of, hours_interval
from viewcrest.operators.ranges import fill_missing_hours, first_hour, last_hour
from viewcrest.plans.records import hourly_domain_totals
from viewcrest.schemas import RANKING_KEY
from viewcrest.storage import materialize

# Number of neighboring hours on each side whose history is pooled into an hour of day's estimate.
POOLED_HOURS = 1


def forecast_day(traffic: DataFrame, day: Column) -> DataFrame:
    """Compute `forecast_views` for each hour of `day`, for each domain with earlier views.

    `traffic` is the output of `hourly_domain_totals`. Each forecast is the median of the domain's
    historical views at and around the same hour of day. The median minimizes absolute error and is
    robust to crawls, spikes and incomplete hours. Hours in which the domain had no views count as 0,
    while hours missing for all domains are excluded.
    """
    day_start = day.cast("timestamp_ntz")
    past_traffic = traffic.filter(col("view_hour") < day_start)
    active_hours = past_traffic.filter(col("views") > 0).select(*RANKING_KEY, "views")
    history = fill_missing_hours(
        active_hours,
        ["domain_code"],
        first_hour(traffic),
        day_start - hours_interval(1),
    ).join(past_traffic.select("view_hour").distinct(), "view_hour", "left_semi")
    hour_offsets = explode(sequence(lit(-POOLED_HOURS), lit(POOLED_HOURS)))
    hour_of_day = pmod(F.hour("view_hour") + col("offset"), lit(HOURS_PER_DAY))
    daily_profiles = (
        history.withColumn("offset", hour_offsets)
        .groupBy("domain_code", hour_of_day.alias("hour"))
        .agg(median("views").alias("typical"))
        .groupBy("domain_code")
        .agg(
            map_from_entries(collect_list(struct("hour", "typical"))).alias("rhythm"),
            avg("typical").alias("level"),
        )
    )
    hour = col("hour")
    all_hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    return daily_profiles.withColumn("hour", explode(all_hours)).select(
        "domain_code",
        (day_start + hours_interval(hour)).alias("view_hour"),
        coalesce(try_element_at("rhythm", hour), "level").alias("forecast_views"),
    )


def backtest_last_day(records: DataFrame) -> DataFrame:
    """Forecast the last day of `records` from the preceding days, and add its `actual_views`."""
    traffic = materialize(hourly_domain_totals(records), "domain-hours")
    forecasts = forecast_day(traffic, day_of(last_hour(traffic)))
    return forecasts.join(traffic, list(RANKING_KEY), "left").select(
        "domain_code",
        "view_hour",
        coalesce("views", lit(0)).alias("actual_views"),
        "forecast_views",
    )
