"""Explode ranges into rows and fill gaps in time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from viewcrest.functions.hours import (
    to_epoch_hour,
    hours_interval,
    hour_sequence,
    from_epoch_hour,
)
from viewcrest.operators.partitioning import repartition_by_keys

CHUNK_SIZE = 4096


def expand_range(
    df: DataFrame, start: Column, stop: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer in [`start`, `stop`), dropping empty ranges.

    Ranges are split into chunks and repartitioned before being exploded, so a very long range
    produces neither an oversized array nor a skewed task.
    """
    range_start = col("_start")
    range_stop = col("_stop")
    chunks_df = (
        df.withColumns({"_start": start, "_stop": stop})
        .filter(range_start < range_stop)
        .withColumn(
            "_start", explode(sequence(range_start, range_stop - 1, lit(CHUNK_SIZE)))
        )
    )
    return (
        repartition_by_keys(chunks_df, *chunks_df.columns)
        .withColumn(
            output_col,
            explode(
                sequence(range_start, least(range_start + CHUNK_SIZE, range_stop) - 1)
            ),
        )
        .drop("_start", "_stop")
    )


def expand_hours(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each row into one row per `view_hour` in [`start_col`, `end_col`)."""
    epoch_hours_df = expand_range(
        df, to_epoch_hour(col(start_col)), to_epoch_hour(col(end_col)), "view_hour"
    )
    return epoch_hours_df.withColumn("view_hour", from_epoch_hour(col("view_hour")))


def first_hour(df: DataFrame) -> Column:
    """Return the earliest `view_hour` in `df` as a scalar subquery."""
    return df.agg(F.min("view_hour")).scalar()


def last_hour(df: DataFrame) -> Column:
    """Return the latest `view_hour` in `df` as a scalar subquery."""
    return df.agg(F.max("view_hour")).scalar()


def hour_spine(df: DataFrame) -> DataFrame:
    """Return every `view_hour` from the earliest to the latest in `df`, including empty hours."""
    bounds_df = df.agg(
        F.min("view_hour").alias("start"),
        (F.max("view_hour") + hours_interval(1)).alias("end"),
    )
    return expand_hours(bounds_df, "start", "end").select("view_hour")


def fill_missing_hours(
    series_df: DataFrame, keys: Sequence[str], first_hour: Column, last_hour: Column
) -> DataFrame:
    """Zero-fill each key's series to cover every `view_hour` in [`first_hour`, `last_hour`].

    `series_df` must have at most one row per key and hour, all within that range.
    """
    hour = col("view_hour")
    window = Window.partitionBy(*keys).orderBy(hour)
    fill_ranges_df = series_df.withColumns(
        {"_previous": lag(hour).over(window), "_next": lead(hour).over(window)}
    ).withColumns(
        {
            "_from": when(col("_previous").isNull(), first_hour).otherwise(hour),
            "_through": coalesce(col("_next") - hours_interval(1), last_hour),
        }
    )
    filled_df = fill_ranges_df.withColumn(
        "_hour", explode(hour_sequence(col("_from"), col("_through")))
    )
    measures = [
        when(col("_hour") == hour, col(name)).otherwise(0).alias(name)
        for name in series_df.columns
        if name not in (*keys, "view_hour")
    ]
    return filled_df.select(*keys, col("_hour").alias("view_hour"), *measures)
