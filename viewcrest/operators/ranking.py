"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group by `order_by`, with a 1-based rank in the `place` column.

    No group is shuffled to a single task in full. Up to the window group limit threshold, Spark
    keeps `n` rows per group map-side; above it, the same per-partition limit is applied explicitly.
    The limit sorts each partition, which is fastest with the highest-cardinality key first.
    """
    if n < 1:
        raise ValueError(f"A top list needs at least one place, not {n}.")
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        partition_tagged_df = df.withColumn("_slice", spark_partition_id())
        df = _limit_per_group(partition_tagged_df, [*keys, "_slice"], order_by, n).drop(
            "_slice"
        )
    return _limit_per_group(df, keys, order_by, n)


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
