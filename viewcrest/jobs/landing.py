"""Typed landing and aggregate tables, so downstream jobs need not parse or scan the raw input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from viewcrest.jobs.arguments import (
    checked_location,
    format_hour,
    resolve_requested_hours,
)
from viewcrest.jobs.hourly_report import WorkList
from viewcrest.plans.records import hour_partition_key, view_day
from viewcrest.plans.summaries import daily_page_sketches
from viewcrest.plans.traffic import daily_series
from viewcrest.schemas import (
    COUNT,
    DAY,
    HOURLY_VIEW_SCHEMA,
    PAGE_KEY,
    TEXT,
    extend_schema,
    record,
)
from viewcrest.sinks.table import PartitionedTable
from viewcrest.sources.dumps import list_available_hours, read_dumps

_DAILY_SERIES_SCHEMA = record(
    view_day=DAY,
    domain_code=TEXT,
    page_title=TEXT,
    views=COUNT,
    peak_hour=IntegerType(),
    hourly_views=ArrayType(COUNT),
)
_PAGE_SKETCH_SCHEMA = record(
    domain_code=TEXT, view_day=DAY, row_count=COUNT, sketch=BinaryType()
)


def get_landing_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of parsed dump lines, partitioned by hour."""
    schema = extend_schema(HOURLY_VIEW_SCHEMA, datetime=TEXT)
    return PartitionedTable(
        spark, location, schema, "datetime", derived_from=hour_partition_key()
    )


def ingest_dumps(
    table: PartitionedTable, source: str, start: str, end: str
) -> WorkList:
    """Load the dumps for a range of hours. Reloading an hour overwrites its partition.

    Each dump is already one partition, so the task that parses it writes it without a shuffle.
    """
    source, hours = checked_location(source), resolve_requested_hours(start, end)
    available_hours = list_available_hours(table.spark, source, hours)

    def ingest_hours(batch_hours: list[datetime]) -> None:
        partition_keys = [format_hour(hour) for hour in batch_hours]
        table.replace(
            read_dumps(table.spark, source, batch_hours),
            partition_keys,
            rebalance=False,
        )

    work = WorkList(
        available_hours, skipped=[], missing=sorted(set(hours) - set(available_hours))
    )
    return work.process(table.spark, ingest_hours)


def get_daily_series_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the long-term table with one row per page and day, partitioned by day."""
    return PartitionedTable(
        spark,
        location,
        _DAILY_SERIES_SCHEMA,
        "view_day",
        order=PAGE_KEY,
        compression="zstd",
    )


def compact_days(table: PartitionedTable, records_df: DataFrame) -> None:
    """Write the daily series for each day in `records_df`, overwriting its partition."""
    _overwrite_day_partitions(
        table, records_df, daily_series(records_df), rebalance=False
    )


def get_page_sketch_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table with one sketch of viewed titles per domain and day, partitioned by day."""
    return PartitionedTable(
        spark, location, _PAGE_SKETCH_SCHEMA, "view_day", order=["domain_code"]
    )


def write_daily_sketches(table: PartitionedTable, records_df: DataFrame) -> None:
    """Write the title sketches for each day in `records_df`, overwriting its partition."""
    _overwrite_day_partitions(table, records_df, daily_page_sketches(records_df))


def _overwrite_day_partitions(
    table: PartitionedTable,
    records_df: DataFrame,
    output_df: DataFrame,
    *,
    rebalance: bool = True
) -> None:
    table.recover()
    # An existing partition must be cleared if its records no longer produce any output rows.
    days = (
        table.partitions_of(records_df.select(view_day())) if table.partitions() else []
    )
    table.replace(output_df, days, rebalance=rebalance)
