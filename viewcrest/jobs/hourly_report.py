"""The report job: read hourly dump files and publish one output directory per hour.

A single Spark job reads, ranks and writes many hours. Gzip files are not splittable, so the scan's
parallelism comes from the number of hours.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from viewcrest.functions.aggregates import total
from viewcrest.jobs.arguments import (
    checked_location,
    format_hour,
    resolve_requested_hours,
)
from viewcrest.operators.exclusion import flag_blacklisted
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.records import hour_partition_key
from viewcrest.plans.report import (
    TOP_N,
    to_storage_format,
    hourly_report,
    ranking_order,
)
from viewcrest.schemas import DOMAIN_HOUR_KEY, COUNT, TEXT, record
from viewcrest.sinks.report_folders import HourlyReportSink
from viewcrest.sources.dumps import (
    process_readable_hours,
    list_available_hours,
    read_blacklist,
    read_dumps,
)
from viewcrest.sources.tables import create_literal_df
from viewcrest.storage import workspace

log = logging.getLogger(__name__)

_METRIC_COLUMNS = ("rows_read", "rows_blacklisted", "rows_written", "views_written")
_BACKFILL_SUMMARY_SCHEMA = record(
    datetime=TEXT, status=TEXT, **dict.fromkeys(_METRIC_COLUMNS, COUNT)
)


class ExistingOutputPolicy(StrEnum):
    """How to handle a requested hour whose output directory already exists."""

    SKIP = "skip"
    REDO_UNFINISHED = "redo-unfinished"
    OVERWRITE = "overwrite"


@dataclass(frozen=True)
class WorkList:
    """The requested hours, grouped by processing status."""

    due: list[datetime]
    skipped: list[datetime]
    missing: list[datetime]
    unreadable: list[datetime] = field(default_factory=list)

    def process(
        self, spark: SparkSession, job: Callable[[list[datetime]], None]
    ) -> "WorkList":
        """Run `job` on the due hours, and move those with a corrupt dump to `unreadable`."""
        unreadable = process_readable_hours(spark, self.due, job)
        return replace(
            self, due=sorted(set(self.due) - set(unreadable)), unreadable=unreadable
        )

    @property
    def is_complete(self) -> bool:
        """Whether every requested hour was written or skipped."""
        return not (self.missing or self.unreadable)

    @property
    def due_keys(self) -> list[str]:
        """The due hours formatted as yyyy-MM-dd-HH."""
        return [format_hour(hour) for hour in self.due]


class MissingInputError(FileNotFoundError):
    """Raised when a run stops at an `hour` with no dump, after writing the due hours of `work`."""

    def __init__(self, hour: datetime, work: WorkList):
        super().__init__(f"No input file for hour {format_hour(hour)}.")
        self.hour = hour
        self.work = work


def plan_work(
    source: str,
    sink: HourlyReportSink,
    hours: list[datetime],
    existing: ExistingOutputPolicy,
) -> WorkList:
    """Determine which hours to process from one listing each of the output and the source."""
    partition_keys = [format_hour(hour) for hour in hours]
    if existing is ExistingOutputPolicy.SKIP:
        keys_to_skip = sink.existing(partition_keys)
    elif existing is ExistingOutputPolicy.REDO_UNFINISHED:
        keys_to_skip = sink.finished(partition_keys)
    else:
        keys_to_skip = set()
    pending_hours = [
        hour for hour, key in zip(hours, partition_keys) if key not in keys_to_skip
    ]
    available_hours = list_available_hours(sink.spark, source, pending_hours)
    work = WorkList(
        available_hours,
        sorted(set(hours) - set(pending_hours)),
        sorted(set(pending_hours) - set(available_hours)),
    )
    log.info(
        "%d hours are due and %d have output already.", len(work.due), len(work.skipped)
    )
    if work.missing:
        log.warning("No input file for: %s", ", ".join(map(format_hour, work.missing)))
    return work


def publish_report(
    sink: HourlyReportSink, report_df: DataFrame, hours: Sequence[datetime]
) -> None:
    """Overwrite the output directories of `hours` with `report_df`."""
    sink.write(to_storage_format(report_df), [format_hour(hour) for hour in hours])
    log.info("Wrote %d hours to %s.", len(hours), sink.location)


def report_hours(
    source: str,
    blacklist: str,
    sink: HourlyReportSink,
    top_n: int,
    hours: Sequence[datetime],
) -> None:
    """Read, rank and publish `hours` in one pass."""
    records_df = read_dumps(sink.spark, source, hours)
    publish_report(
        sink,
        hourly_report(records_df, read_blacklist(sink.spark, blacklist), top_n),
        hours,
    )


def run_report(
    spark: SparkSession,
    source: str,
    blacklist: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
    *,
    now: datetime | None = None,
    top_n: int = TOP_N,
    existing: ExistingOutputPolicy = ExistingOutputPolicy.SKIP,
    stop_at_missing: bool = False,
) -> WorkList:
    """Publish the report for each hour from `start` (inclusive) to `end` (exclusive).

    Hours are yyyy-MM-dd-HH in UTC and default to the same hour yesterday, relative to `now`.
    `source` is the root directory of the dumps and `blacklist` is a text file of pages to exclude.
    Returns the hours that were written (`due`), `skipped`, `missing` and `unreadable`.

    A missing or corrupt dump does not block other hours. With `stop_at_missing`, the run writes
    only the hours before the first missing one and raises `MissingInputError`.
    """
    source = checked_location(source)
    blacklist = checked_location(blacklist)
    sink = HourlyReportSink(spark, checked_location(output))
    work = plan_work(
        source,
        sink,
        resolve_requested_hours(start, end, now),
        ExistingOutputPolicy(existing),
    )
    should_stop = stop_at_missing and bool(work.missing)
    if should_stop:
        work = replace(work, due=[hour for hour in work.due if hour < work.missing[0]])
    work = work.process(spark, partial(report_hours, source, blacklist, sink, top_n))
    if should_stop:
        raise MissingInputError(work.missing[0], work)
    return work


def backfill(
    spark: SparkSession,
    source: str,
    blacklist: str,
    output: str,
    start: str,
    end: str,
    *,
    top_n: int = TOP_N,
) -> DataFrame:
    """Publish every unfinished hour in a range and return a summary with one row per hour.

    `status` is `done`, `missing` (no dump), `unreadable` (corrupt dump) or `skipped` (already
    finished). The metrics count the rows this run read, dropped as blacklisted and wrote, and the
    views in the written rows. Each dump is parsed once, for both the report and the summary.
    """
    source, blacklist = checked_location(source), checked_location(blacklist)
    sink = HourlyReportSink(spark, checked_location(output))
    requested_hours = resolve_requested_hours(start, end)
    metrics_by_hour = {
        format_hour(hour): dict.fromkeys(_METRIC_COLUMNS, 0) for hour in requested_hours
    }

    def publish_and_collect_metrics(hours: list[datetime]) -> None:
        flagged_df = flag_blacklisted(
            read_dumps(spark, source, hours), read_blacklist(spark, blacklist)
        )
        with workspace(spark, "backfill") as materialize:
            records_df = materialize(flagged_df, "records")
            allowed_df = records_df.filter(~col("listed"))
            publish_report(
                sink,
                top_n_per_group(allowed_df, DOMAIN_HOUR_KEY, ranking_order(), top_n),
                hours,
            )
            written_df = sink.read([format_hour(hour) for hour in hours])
            for row in _compute_hourly_metrics(records_df, written_df).collect():
                metrics_by_hour[row.datetime] = row.asDict()

    work = plan_work(
        source, sink, requested_hours, ExistingOutputPolicy.REDO_UNFINISHED
    )
    work = work.process(spark, publish_and_collect_metrics)
    hours_by_status = {
        "done": work.due,
        "missing": work.missing,
        "unreadable": work.unreadable,
        "skipped": work.skipped,
    }
    summary_rows = [
        {"datetime": key, "status": status, **metrics_by_hour[key]}
        for status, hours in hours_by_status.items()
        for key in map(format_hour, hours)
    ]
    return create_literal_df(spark, _BACKFILL_SUMMARY_SCHEMA, summary_rows)


def _compute_hourly_metrics(records_df: DataFrame, written_df: DataFrame) -> DataFrame:
    """Compute input and output metrics for each hour that has records."""
    input_metrics_df = records_df.groupBy("view_hour").agg(
        count("*").alias("rows_read"), count_if("listed").alias("rows_blacklisted")
    )
    output_metrics_df = written_df.groupBy("datetime").agg(
        count("*").alias("rows_written"), total("count_views").alias("views_written")
    )
    keyed_input_df = input_metrics_df.select(
        hour_partition_key(), "rows_read", "rows_blacklisted"
    )
    return keyed_input_df.join(output_metrics_df, "datetime", "left").fillna(0)
