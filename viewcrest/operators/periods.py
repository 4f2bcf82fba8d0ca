"""Merge overlapping or nearby hourly intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewcrest.functions.hours import hours_interval


def merge_periods(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap_hours: int,
    *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (`first_hour`, `last_hour`) that are at most `max_gap_hours` apart.

    Returns one row per merged period, with `aggregates` computed over its intervals. Merging is
    associative, so stored periods can be merged incrementally with new intervals. Pre-aggregate
    duplicate intervals so that each key's window size is bounded by the time range.
    """
    window = Window.partitionBy(*keys).orderBy("first_hour", "last_hour")
    previous_max_end = F.max("last_hour").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_period_start = previous_max_end.isNull() | (
        col("first_hour") > previous_max_end + hours_interval(max_gap_hours)
    )
    return (
        intervals_df.withColumn("_opens", is_period_start.cast("int"))
        .withColumn("_period", F.sum("_opens").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            *aggregates,
        )
        .drop("_period")
    )
