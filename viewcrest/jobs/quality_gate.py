"""The report job with a data quality gate: invalid lines are counted, quarantined and not published."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import BooleanType, DoubleType

from viewcrest.jobs.arguments import (
    checked_location,
    format_hour,
    resolve_requested_hours,
)
from viewcrest.jobs.hourly_report import ExistingOutputPolicy, plan_work, publish_report
from viewcrest.plans.line_quality import (
    INVALID_REASONS,
    MAX_INVALID_RATIO,
    classify_lines,
    file_quality,
)
from viewcrest.plans.records import hour_partition_key
from viewcrest.plans.report import TOP_N, hourly_report
from viewcrest.schemas import COUNT, TEXT, TIME, record
from viewcrest.session import run_concurrently
from viewcrest.sinks.report_folders import HourlyReportSink
from viewcrest.sinks.table import PartitionedTable
from viewcrest.sources.dumps import read_blacklist, read_dump_lines
from viewcrest.storage import Materializer, workspace

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = record(
    datetime=TEXT, file_name=TEXT, line_text=TEXT, verdict=TEXT, lines=COUNT
)
_HOURLY_QUALITY_SCHEMA = record(
    datetime=TEXT,
    file_name=TEXT,
    blank_lines=COUNT,
    data_lines=COUNT,
    **dict.fromkeys(INVALID_REASONS, COUNT),
    invalid_share=DoubleType(),
    over_limit=BooleanType(),
)


@dataclass(frozen=True)
class QualityGateResult:
    """The requested hours, grouped by outcome. `failed` hours had too many invalid lines."""

    published: list[datetime]
    failed: list[datetime]
    skipped: list[datetime]
    missing: list[datetime]
    unreadable: list[datetime]


def get_quarantine_table(spark: SparkSession, audit_dir: str) -> PartitionedTable:
    """Return the table of distinct invalid lines per hour, with their file, reason and count."""
    return PartitionedTable(
        spark,
        f"{audit_dir}/quarantine",
        _QUARANTINE_SCHEMA,
        "datetime",
        derived_from=hour_partition_key(),
    )


def get_quality_table(spark: SparkSession, audit_dir: str) -> PartitionedTable:
    """Return the table of line counts and invalid-line ratios for each validated hour."""
    return PartitionedTable(
        spark,
        f"{audit_dir}/quality",
        _HOURLY_QUALITY_SCHEMA,
        "datetime",
        derived_from=hour_partition_key(),
        single_files=True,
    )


def run_gated_report(
    spark: SparkSession,
    source: str,
    blacklist: str,
    output: str,
    audit_dir: str,
    start: str | None = None,
    end: str | None = None,
    *,
    now: datetime | None = None,
    top_n: int = TOP_N,
    existing: ExistingOutputPolicy = ExistingOutputPolicy.SKIP,
    max_invalid_share: float = MAX_INVALID_RATIO,
) -> QualityGateResult:
    """Like `run_report`, but use only valid lines and reject hours with too many invalid ones.

    Quality metrics and invalid lines are written under `audit_dir`. A failed hour gets no output
    directory, so the next run retries it. Each dump is parsed once, for both audit and report.
    """
    if not 0 <= max_invalid_share <= 1:
        raise ValueError(f"The limit is a share from 0 to 1, not {max_invalid_share}.")
    source, blacklist, audit_dir = map(checked_location, (source, blacklist, audit_dir))
    sink = HourlyReportSink(spark, checked_location(output))
    work = plan_work(
        source,
        sink,
        resolve_requested_hours(start, end, now),
        ExistingOutputPolicy(existing),
    )

    failed_hours = []

    def validate_and_publish(hours: list[datetime]) -> None:
        blacklist_df = read_blacklist(spark, blacklist)
        classified_df = classify_lines(read_dump_lines(spark, source, hours))
        text_if_invalid = when(col("verdict").isin(*INVALID_REASONS), col("line_text"))
        with workspace(spark, "gate") as materialize:
            lines_df = materialize(
                classified_df.withColumn("line_text", text_if_invalid), "lines"
            )
            partition_keys = [format_hour(hour) for hour in hours]
            failed_hours.extend(
                _write_audit_tables(
                    lines_df, audit_dir, partition_keys, max_invalid_share, materialize
                )
            )
            if passed_hours := sorted(set(hours) - set(failed_hours)):
                in_passed_hours = col("view_hour").isin(
                    [lit(str(hour)).cast(TIME) for hour in passed_hours]
                )
                valid_df = lines_df.filter(
                    in_passed_hours & (col("verdict") == "valid")
                )
                publish_report(
                    sink, hourly_report(valid_df, blacklist_df, top_n), passed_hours
                )

    work = work.process(spark, validate_and_publish)
    if failed_hours:
        log.error(
            "Too many invalid lines in: %s", ", ".join(map(format_hour, failed_hours))
        )
    published_hours = sorted(set(work.due) - set(failed_hours))
    return QualityGateResult(
        published_hours, failed_hours, work.skipped, work.missing, work.unreadable
    )


def _write_audit_tables(
    lines_df: DataFrame,
    audit_dir: str,
    hours: list[str],
    max_invalid_share: float,
    materialize: Materializer,
) -> list[datetime]:
    """Write both audit tables from classified lines and return the hours over the threshold."""
    spark = lines_df.sparkSession
    is_invalid = col("verdict").isin(*INVALID_REASONS)
    grouped = lines_df.groupBy("view_hour", "file_name", "verdict", "line_text")
    line_counts_df = materialize(grouped.agg(count("*").alias("lines")), "tally")
    quality_df = file_quality(line_counts_df, max_invalid_share)
    jobs = [
        quality_df.filter("over_limit").select("view_hour").collect,
        partial(get_quality_table(spark, audit_dir).replace, quality_df, hours),
        partial(
            get_quarantine_table(spark, audit_dir).replace,
            line_counts_df.filter(is_invalid),
            hours,
        ),
    ]
    over_limit_rows, *_ = run_concurrently(spark, jobs)
    return sorted(hour for (hour,) in over_limit_rows)
