"""Compare two versions of a result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def row_differences(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames, treating nulls as equal.

    `rows_v1` and `rows_v2` hold the left and right counts. One aggregation covers both directions.
    """
    tagged_df = left_df.withColumn("_first", lit(True)).unionByName(
        right_df.withColumn("_first", lit(False))
    )
    return (
        tagged_df.groupBy(*left_df.columns)
        .agg(
            count_if("_first").alias("rows_v1"),
            count_if(~col("_first")).alias("rows_v2"),
        )
        .filter(col("rows_v1") != col("rows_v2"))
    )
