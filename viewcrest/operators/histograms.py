"""Compute exact order statistics from histograms.

Each group is aggregated to its distinct values and their frequencies before sorting, so window size
depends on the number of distinct values rather than the row count. View counts that sum to V have
fewer than sqrt(2V) distinct positive values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value of `value_col`, with any extra `aggregates`.

    `frequency` is the number of rows with that value, `at_most` is the cumulative count up to and
    including it, and `group_size` is the group's total row count.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(
        count("*").alias("frequency"), *aggregates
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "at_most": F.sum("frequency").over(cumulative_window),
            "group_size": F.sum("frequency").over(group_window),
        }
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a cumulative histogram."""
    reaches_percentile = col("at_most") * 100 >= col("group_size") * percent
    return F.min(when(reaches_percentile, col(value_col)))
