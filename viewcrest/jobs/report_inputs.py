"""The inputs of a stored report, persisted in hidden subdirectories for later corrections."""

from collections.abc import Collection
from functools import reduce
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewcrest import storage
from viewcrest.operators.exclusion import blacklisted_pages
from viewcrest.operators.joins import join_lookup
from viewcrest.plans.records import hour_partition_key
from viewcrest.schemas import (
    HOURLY_VIEW_SCHEMA,
    PAGE_SCHEMA,
    PAGE_KEY,
    TEXT,
    VIEW_COLUMNS,
    extend_schema,
)
from viewcrest.sinks.table import PartitionedTable

_SETTLED_MARKER = "_SETTLED"


class BlacklistVersionLog:
    """A log of the numbered blacklist versions used to compute a report's hours.

    A version is recorded before any hour is written with it, and marked as settled once all hours
    are consistent with it. Even after an interrupted job, every hour therefore reflects the last
    settled version or a later one.
    """

    def __init__(self, report_table: PartitionedTable):
        self.spark = report_table.spark
        self.location = f"{report_table.location}/_blacklists"

    def record(self, blacklist: DataFrame) -> DataFrame:
        """Save `blacklist` as a new version unless it matches the latest one, and return it."""
        pages_df = blacklisted_pages(blacklist)
        versions = self._with_marker(storage.SUCCESS_MARKER)
        if (
            versions
            and _find_inconsistent_pages([pages_df, self._read(versions[-1])]).isEmpty()
        ):
            return self._read(versions[-1])
        version_paths = storage.glob_paths(self.spark, self.location, "[0-9]*")
        next_version = (
            max((int(basename(path)) for path in version_paths), default=0) + 1
        )
        pages_df.write.parquet(f"{self.location}/{next_version}")
        return self._read(next_version)

    def in_use(self) -> list[DataFrame]:
        """Return the versions that a stored hour may still reflect."""
        last_settled = max(self._with_marker(_SETTLED_MARKER), default=0)
        return [
            self._read(version)
            for version in self._with_marker(storage.SUCCESS_MARKER)
            if version >= last_settled
        ]

    def disputed_pages(self) -> DataFrame:
        """Return the pages that are blacklisted in some, but not all, of the versions in use."""
        return _find_inconsistent_pages(self.in_use())

    def settle(self) -> None:
        """Mark the latest version as applied to every hour."""
        latest_version = self._with_marker(storage.SUCCESS_MARKER)[-1]
        storage.touch(self.spark, f"{self.location}/{latest_version}/{_SETTLED_MARKER}")

    def _with_marker(self, marker: str) -> list[int]:
        marker_paths = storage.glob_paths(self.spark, self.location, f"*/{marker}")
        return sorted(int(basename(dirname(path))) for path in marker_paths)

    def _read(self, version: int) -> DataFrame:
        return self.spark.read.schema(PAGE_SCHEMA).parquet(
            storage.escaped(f"{self.location}/{version}")
        )


class AppliedRestatements:
    """The restated deliveries that supersede the original records of their hours."""

    def __init__(self, report_table: PartitionedTable):
        self.table = PartitionedTable(
            report_table.spark,
            f"{report_table.location}/_deliveries",
            extend_schema(HOURLY_VIEW_SCHEMA, datetime=TEXT),
            "datetime",
            derived_from=hour_partition_key(),
        )

    def record(self, deliveries_df: DataFrame, hours: Collection[str]) -> DataFrame:
        """Save `deliveries_df` as the complete input for `hours`, and return the saved rows."""
        self.table.replace(deliveries_df)
        return self.table.read(hours)

    def forget(self, hours: Collection[str]) -> None:
        """Delete the restatements for `hours`, so that the original records apply again."""
        self.table.recover()
        if set(hours).intersection(self.table.partitions()):
            self.table.replace(self.table.read([]), hours)

    def laid_over(self, records_df: DataFrame) -> DataFrame:
        """Return `records_df` with each restated hour replaced by its restatement."""
        restated_df, records_df = (
            df.select(*VIEW_COLUMNS) for df in (self.table.read(), records_df)
        )
        unchanged_df = join_lookup(
            records_df, restated_df.select("view_hour"), ["view_hour"], "left_anti"
        )
        return unchanged_df.union(restated_df)


def _find_inconsistent_pages(version_dfs: list[DataFrame]) -> DataFrame:
    page_counts_df = reduce(DataFrame.union, version_dfs).groupBy(*PAGE_KEY).count()
    return page_counts_df.filter(col("count") < len(version_dfs)).drop("count")
