"""Plain partitioned Parquet tables that support partition-level updates."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import KW_ONLY, dataclass
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viewcrest import storage
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.sinks.partitions import (
    PENDING_DIR,
    append_staged_files,
    list_partitions,
    move_in,
    get_partition_path,
    back_up_partitions,
    staged_partitions,
)
from viewcrest.sources.tables import empty_table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchMetadata:
    """A batch's id and optional input record count, as stored in a table's commit log."""

    id: str
    n_records: int = 0

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.id):
            raise ValueError(f"A batch id must be usable as a file name: {self.id!r}")


class IncompleteWriteError(RuntimeError):
    """Raised when a table is inconsistent because a write is in progress or was interrupted."""


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A Parquet table with one partition column, readable by any query engine.

    Partitions are hours, days or hash buckets, identified by their string values, so the partition
    list stays small as the table grows. `derived_from` computes the partition column if the input
    does not include it. Files are sorted by `order`. With `single_files`, each partition is written
    as one file, which suits partitions of bounded size.

    New rows are written once to a staging directory, followed by a commit marker. A write that
    fails before the marker is created leaves the table unchanged. One that fails afterwards is
    completed by the next write, and reads raise `IncompleteWriteError` until then. Writes with
    `BatchMetadata` are recorded in the `_applied` commit log and are idempotent. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: str
    _: KW_ONLY
    derived_from: Column | None = None
    order: Sequence[Column | str] = ()
    compression: str = "snappy"
    single_files: bool = False

    def partitions(self) -> list[str]:
        """List the table's existing partition values."""
        return list_partitions(self.spark, self.location, self.partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        values_df = df.select(self._partition_value()).distinct()
        return sorted(str(value) for (value,) in values_df.collect())

    def applied_batches(self) -> dict[str, int]:
        """Return record counts by committed batch id. Runs recovery, so is for writers only."""
        self.recover()
        commit_paths = storage.glob_paths(
            self.spark, f"{self.location}/_applied", "[^.]*"
        )
        parts = (basename(path).partition("@") for path in commit_paths)
        return {batch_id: int(n_records or 0) for batch_id, _, n_records in parts}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `partitions` (all by default) without scanning any other partition directory."""
        if self._unfinished_writes():
            raise IncompleteWriteError(
                f"Let the job that writes {self.location} end, or rerun it."
            )
        existing = (
            self.partitions() if partitions is None else self._stored_among(partitions)
        )
        if not existing:
            return empty_table(self.spark, self.schema)
        paths = [
            get_partition_path(self.location, self.partition_by, value)
            for value in existing
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*map(storage.escaped, paths)).select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        *,
        batch: BatchMetadata | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `partitions`.

        Rebalancing writes a small partition as one file and splits a large one across tasks. It
        adds a shuffle, which is unnecessary if each task already holds only a few partitions. A
        `batch` that is already committed is skipped.
        """
        self.recover()
        if not batch or batch.id not in self.applied_batches():
            self._write(df, "swap", partitions, batch, rebalance)

    def append(self, build_df: Callable[[], DataFrame], batch: BatchMetadata) -> None:
        """Append the result of `build_df`, which may read this table, without rewriting files."""
        if batch.id not in self.applied_batches():
            self._write(build_df(), "add", batch=batch, rebalance=True)

    def merge(
        self, df: DataFrame, merge_fn: Transform, batch: BatchMetadata | None = None
    ) -> None:
        """Upsert `df`, rewriting only the affected partitions.

        `merge_fn` receives the union of the existing and new rows and returns the rows to keep.
        """
        with storage.cached(self._conform(df)) as new_df:
            self.update(
                self.partitions_of(new_df),
                lambda existing_df: merge_fn(existing_df.unionByName(new_df)),
                batch,
            )

    def update(
        self,
        partitions: Collection[str],
        transform: Transform,
        batch: BatchMetadata | None = None,
    ) -> None:
        """Apply `transform` to the rows of `partitions` and overwrite them with the result."""
        applied = self.applied_batches()
        if not batch or batch.id not in applied:
            self._write(transform(self.read(partitions)), "swap", partitions, batch)

    def recover(self) -> None:
        """Complete any write that was interrupted while moving its staged files into the table."""
        for marker_path in self._unfinished_writes():
            self._finish(marker_path)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partitions: Collection[str] = (),
        batch: BatchMetadata | None = None,
        rebalance: bool = False,
    ) -> None:
        df = self._conform(df)
        partition_col = col(self.partition_by)
        if self.single_files:
            df = repartition_by_keys(df, partition_col)
        elif rebalance:
            df = df.hint("rebalance", partition_col)
        with staged_partitions(
            df,
            self.location,
            self.partition_by,
            expected=self._stored_among(partitions),
            order=self.order,
            file_format="parquet",
            options={"compression": self.compression},
        ) as staging_dir:
            commit_name = f"{batch.id}@{batch.n_records}" if batch else ""
            marker_path = f"{staging_dir}/{mode}+{commit_name}"
            storage.touch(self.spark, marker_path)
            self._finish(marker_path)

    def _unfinished_writes(self) -> list[str]:
        """List the markers of fully staged writes. Each encodes a write mode and a commit name."""
        return storage.glob_paths(
            self.spark, f"{self.location}/{PENDING_DIR}", "*/{swap,add}+*"
        )

    def _finish(self, marker_path: str) -> None:
        staging_dir, (mode, _, commit_name) = dirname(marker_path), basename(
            marker_path
        ).partition("+")
        append_marker_path = f"{staging_dir}/add+{commit_name}"
        if mode == "swap":
            back_up_partitions(
                self.spark, staging_dir, self.location, self.partition_by
            )
            # Switch to append mode for recovery: from here on, any target partition directory holds
            # new data, even if an object store's non-atomic rename has moved only part of it.
            storage.move(self.spark, marker_path, append_marker_path)
            move_in(self.spark, staging_dir, self.location, self.partition_by)
        else:
            append_staged_files(self.spark, staging_dir, self.location)
        commit_path = (
            f"{self.location}/_applied/{commit_name}"
            if commit_name
            else f"{staging_dir}/done"
        )
        storage.move(self.spark, append_marker_path, commit_path)

    def _partition_value(self) -> Column:
        return (
            col(self.partition_by) if self.derived_from is None else self.derived_from
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        with_partition_df = df.withColumn(self.partition_by, self._partition_value())
        return with_partition_df.select(*self.schema.names)

    def _stored_among(self, partitions: Collection[str]) -> list[str]:
        return (
            sorted(set(partitions).intersection(self.partitions()))
            if partitions
            else []
        )
