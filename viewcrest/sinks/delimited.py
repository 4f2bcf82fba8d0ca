"""Compressed delimited exports with a configurable number of output files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from viewcrest.sources.delimited import DEFAULT_CSV_OPTIONS, CsvOptions

_DEFAULT_WRITE_OPTIONS: CsvOptions = {
    **DEFAULT_CSV_OPTIONS,
    "compression": "gzip",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 0,
}


def write_delimited(
    df: DataFrame,
    location: str,
    file_count: int,
    *,
    order: Sequence[Column] = (),
    options: CsvOptions | None = None,
    repeatable: bool = False,
) -> None:
    """Write `df` as at most `file_count` files to a location that must not exist yet.

    If `order` is given, the output is globally sorted when read in file name order. `options` are
    Spark CSV writer options that override the defaults: gzip, space-separated and no header.

    Many rows with the same sort key may span several files. They are split at input partition
    boundaries, or at any row if `repeatable` is set. Set it only if row order is deterministic
    across task retries, which holds for a file scan but not after a shuffle.
    """
    if file_count < 1:
        raise ValueError(f"An export needs at least one file, not {file_count}.")
    if order:
        tiebreaker = (
            monotonically_increasing_id() if repeatable else spark_partition_id()
        )
        partitioned_df = (
            df.withColumn("_position", tiebreaker)
            .repartitionByRange(file_count, *order, "_position")
            .drop("_position")
            .sortWithinPartitions(*order)
        )
    else:
        partitioned_df = df.repartition(file_count)
    write_options = {**_DEFAULT_WRITE_OPTIONS, **(options or {})}
    partitioned_df.write.mode("errorifexists").options(**write_options).csv(location)
