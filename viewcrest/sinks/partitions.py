"""Write selected `column=value` partitions of a dataset, leaving the others untouched.

Rows are first written in Spark's default save mode to a new staging directory under `_pending`.
This works with any output committer, and neither task retries nor reruns after a crash produce
duplicates. Completed partitions are then moved into place. Replaced partitions are not deleted but
backed up under `_replaced`, which is never read and can be cleared by a retention policy.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from viewcrest import storage
from viewcrest.sources.delimited import CsvOptions
from viewcrest.sources.tables import empty_table

PENDING_DIR = "_pending"
BACKUP_DIR = "_replaced"


def get_partition_path(location: str, column: str, value: str) -> str:
    """Return the directory path of a partition."""
    return f"{location}/{column}={value}"


def list_partitions(
    spark: SparkSession, location: str, column: str, pattern: str = "*"
) -> list[str]:
    """List the partition values of the paths matching the glob `column=pattern`."""
    paths = storage.glob_paths(spark, location, f"{column}={pattern}")
    return [path.rpartition(f"/{column}=")[2].partition("/")[0] for path in paths]


@contextmanager
def staged_partitions(
    df: DataFrame,
    location: str,
    column: str,
    *,
    expected: Collection[str],
    order: Sequence[Column | str],
    file_format: str,
    options: CsvOptions,
) -> Iterator[str]:
    """Write `df` to a staging directory, with each file sorted by `order`, and yield its path.

    Any `expected` partition that received no rows is staged as an empty partition.
    """
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(
        observation, collect_set(col(column).cast("string")).alias("written")
    )
    with storage.scratch_folder(
        spark, "write", f"{location}/{PENDING_DIR}"
    ) as staging_dir:
        writer = observed_df.sortWithinPartitions(column, *order).write.options(
            **options
        )
        writer.save(f"{staging_dir}/rows", file_format, partitionBy=column)
        empty_writer = empty_table(spark, df.drop(column).schema).write.options(
            **options
        )
        for value in expected and set(expected).difference(observation.get["written"]):
            empty_writer.save(
                get_partition_path(f"{staging_dir}/rows", column, value), file_format
            )
        yield staging_dir


def back_up_partitions(
    spark: SparkSession, staging_dir: str, location: str, column: str
) -> None:
    """Move the existing partitions that the staged ones will replace to a backup directory."""
    staged_values = list_partitions(spark, f"{staging_dir}/rows", column)
    replaced_values = set(staged_values).intersection(
        list_partitions(spark, location, column)
    )
    backup_dir = f"{location}/{BACKUP_DIR}/{uuid.uuid4().hex}"
    storage.move_each(
        spark, [f"{column}={value}" for value in replaced_values], location, backup_dir
    )


def move_in(spark: SparkSession, staging_dir: str, location: str, column: str) -> None:
    """Move the staged partitions to their target paths, which must not exist yet."""
    staged_values = list_partitions(spark, f"{staging_dir}/rows", column)
    storage.move_each(
        spark,
        [f"{column}={value}" for value in staged_values],
        f"{staging_dir}/rows",
        location,
    )


def append_staged_files(spark: SparkSession, staging_dir: str, location: str) -> None:
    """Move staged files into their target partitions, skipping any that already exist.

    This also completes an interrupted `move_in` call.
    """
    staged_paths = storage.glob_paths(spark, f"{staging_dir}/rows", "*=*/part-*")
    relative_paths = ("/".join(path.split("/")[-2:]) for path in staged_paths)
    missing_paths = [
        path
        for path in relative_paths
        if not storage.exists(spark, f"{location}/{path}")
    ]
    storage.move_each(spark, missing_paths, f"{staging_dir}/rows", location)
