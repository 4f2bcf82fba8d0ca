"""Report sink: one partition per hour, with one sorted gzip text file and a success marker."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from posixpath import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from viewcrest import storage
from viewcrest.functions.fields import SEPARATOR, split_fields, cast_fields
from viewcrest.functions.hours import HOUR_KEY_PATTERN
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.plans.report import file_order
from viewcrest.schemas import PAGE_KEY, PAGE_VIEW_SCHEMA, REPORT_SCHEMA
from viewcrest.session import run_concurrently
from viewcrest.sinks.partitions import (
    list_partitions,
    get_partition_path,
    back_up_partitions,
    staged_partitions,
)
from viewcrest.sources.tables import empty_table

# Report lines use the same unquoted format as the dumps. Quoting cannot be disabled in the CSV
# writer, so the quote and comment options are set to a character that no field can contain.
_REPORT_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "compression": "gzip",
    "quote": "\r",
    "comment": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 0,
}


@dataclass(frozen=True)
class HourlyReportSink:
    """Reads and writes the `datetime=yyyy-MM-dd-HH` partitions under `location`.

    Hours are identified by their partition values.
    """

    spark: SparkSession
    location: str

    def folder(self, hour: str) -> str:
        """Return the partition path for `hour`."""
        return get_partition_path(self.location, "datetime", hour)

    def existing(self, hours: Collection[str] | None = None) -> set[str]:
        """Return the hours that have a partition, complete or not, limited to `hours` if given."""
        return self._hours_with("", hours)

    def finished(self, hours: Collection[str] | None = None) -> set[str]:
        """Return the hours that have a success marker, limited to `hours` if given."""
        return self._hours_with(f"/{storage.SUCCESS_MARKER}", hours)

    def write(self, report_df: DataFrame, hours: Collection[str]) -> None:
        """Overwrite the partitions for `hours` with `report_df` in a single Spark job.

        An hour with no rows gets an empty file. A single task writes each hour, which has only N
        rows per domain. Each partition is then moved into place and marked complete independently,
        so one that fails to publish never appears finished and does not block the others.
        """
        output_df = report_df.select(
            "datetime", *map(_validate_unquoted_column, PAGE_KEY), "count_views"
        )
        with staged_partitions(
            repartition_by_keys(output_df, "datetime", at_most=len(hours)),
            self.location,
            "datetime",
            expected=hours,
            order=file_order(),
            file_format="csv",
            options=_REPORT_CSV_OPTIONS,
        ) as staging_dir:
            back_up_partitions(self.spark, staging_dir, self.location, "datetime")
            staged_hours = list_partitions(
                self.spark, f"{staging_dir}/rows", "datetime"
            )
            run_concurrently(
                self.spark,
                [partial(self._publish, staging_dir, hour) for hour in staged_hours],
            )

    def read(self, hours: Collection[str] | None = None) -> DataFrame:
        """Read `hours` (by default, all finished hours) without scanning other partitions."""
        hours = self.finished() if hours is None else hours
        if not hours:
            return empty_table(self.spark, REPORT_SCHEMA)
        lines_df = (
            self.spark.read.schema("value string, datetime string")
            .option("basePath", self.location)
            .text([storage.escaped(self.folder(hour)) for hour in sorted(hours)])
        )
        # Unlike in a dump, a line containing only spaces is kept and parsed as a row of nulls.
        fields_df = lines_df.select(
            "datetime", split_fields(col("value"), PAGE_VIEW_SCHEMA).alias("fields")
        )
        return fields_df.select(
            "datetime", *cast_fields(col("fields"), PAGE_VIEW_SCHEMA)
        )

    def _publish(self, staging_dir: str, hour: str) -> None:
        staged_path = get_partition_path(f"{staging_dir}/rows", "datetime", hour)
        storage.move(self.spark, staged_path, self.folder(hour))
        storage.touch(self.spark, f"{self.folder(hour)}/{storage.SUCCESS_MARKER}")

    def _hours_with(self, path_suffix: str, hours: Collection[str] | None) -> set[str]:
        pattern = f"{commonprefix(list(hours or ()))}*{path_suffix}"
        partition_values = list_partitions(
            self.spark, self.location, "datetime", pattern
        )
        hour_keys = {
            value for value in partition_values if re.fullmatch(HOUR_KEY_PATTERN, value)
        }
        return hour_keys if hours is None else hour_keys.intersection(hours)


def _validate_unquoted_column(name: str) -> Column:
    value = col(name)
    error_message = concat(lit(f"A report line cannot hold this {name}: "), value)
    return (
        when(value.rlike(r"[ \r\n]"), raise_error(error_message))
        .otherwise(value)
        .alias(name)
    )
