"""Repartitioning helpers for workloads whose cost is not proportional to their size in bytes."""

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_RANGE = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, at_most: int | None = None
) -> DataFrame:
    """Hash-partition `df` by `keys`, using the session's partition count capped at `at_most`.

    Adaptive query execution coalesces small partitions, which hurts parallelism when rows are about
    to be exploded or are expensive to process. An explicit partition count prevents that.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartition(min(num_partitions, at_most or num_partitions), *keys)


def repartition_by_range(
    df: DataFrame, max_rows: int, *keys: Column | str
) -> DataFrame:
    """Range-partition up to `max_rows` rows by `keys`, with about `ROWS_PER_RANGE` per partition.

    The partition count scales with the row count, regardless of the session's shuffle settings.
    """
    return df.repartitionByRange(max_rows // ROWS_PER_RANGE + 1, *keys)
