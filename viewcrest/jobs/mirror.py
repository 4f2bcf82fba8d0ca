"""Mirror dumps from the publisher's web server to the shared storage that all other jobs read.

Each dump is downloaded once, by one task, so every later run and rerun sees the same input.
"""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from viewcrest import storage
from viewcrest.jobs.arguments import (
    checked_location,
    format_hour,
    resolve_requested_hours,
)
from viewcrest.jobs.hourly_report import WorkList
from viewcrest.sources.dumps import get_dump_path, list_available_hours
from viewcrest.sources.web import download_lines

log = logging.getLogger(__name__)

# Public servers tend to reject clients that open many concurrent connections.
DEFAULT_CONNECTIONS = 3


def mirror_dumps(
    spark: SparkSession,
    origin: str,
    source: str,
    start: str | None = None,
    end: str | None = None,
    *,
    now: datetime | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> WorkList:
    """Download the dumps in a range of hours that are missing from `source`, from the URL `origin`.

    The range has the same defaults as `run_report`. Returns the hours that were downloaded (`due`),
    already present (`skipped`) and unavailable at the origin (`missing`). A dump is moved to its
    final path only once complete, so a job watching the source never reads a partial file.
    """
    origin = checked_location(origin)
    source = checked_location(source)
    hours = resolve_requested_hours(start, end, now)
    existing_hours = list_available_hours(spark, source, hours)
    pending_hours = sorted(set(hours) - set(existing_hours))
    downloaded_hours = (
        _download_dumps(spark, origin, source, pending_hours, connections)
        if pending_hours
        else []
    )
    work = WorkList(
        downloaded_hours,
        existing_hours,
        sorted(set(pending_hours) - set(downloaded_hours)),
    )
    log.info(
        "Fetched %d dumps; %d were there already.", len(work.due), len(work.skipped)
    )
    if work.missing:
        log.warning(
            "The origin has no dump for: %s", ", ".join(map(format_hour, work.missing))
        )
    return work


def _download_dumps(
    spark: SparkSession,
    origin: str,
    source: str,
    hours: list[datetime],
    connections: int,
) -> list[datetime]:
    urls = [get_dump_path(origin, hour) for hour in hours]
    downloaded_hours = []
    with storage.scratch_folder(spark, "_incoming", source) as staging_dir:
        (
            download_lines(spark, urls, connections=connections, skip_absent=True)
            .sortWithinPartitions("file_no", "line_no")
            .drop("line_no")
            .write.partitionBy("file_no")
            .option("maxRecordsPerFile", 0)
            .text(f"{staging_dir}/dumps", compression="gzip")
        )
        for file_no, hour in enumerate(hours):
            for part_file in storage.glob_paths(
                spark, f"{staging_dir}/dumps/file_no={file_no}", "part-*"
            ):
                storage.move(spark, part_file, get_dump_path(source, hour))
                downloaded_hours.append(hour)
    return downloaded_hours
