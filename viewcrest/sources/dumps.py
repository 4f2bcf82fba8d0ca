"""Readers for the hourly dumps and the blacklist, stored as space-separated text on shared storage.

Each hourly dump is stored under the source directory at yyyy/yyyy-MM/pageviews-yyyyMMdd-HH0000.gz,
where the timestamp is the end of the hour.
"""

import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from math import ceil
from posixpath import basename

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from viewcrest import storage
from viewcrest.functions.fields import is_blank, split_fields, cast_fields
from viewcrest.functions.locations import dump_file_name, dump_folder, dump_hour
from viewcrest.schemas import PAGE_SCHEMA, PAGE_VIEW_SCHEMA
from viewcrest.sources.tables import (
    MAX_FILE_AGE,
    MAX_FILES_PER_TRIGGER,
    create_string_df,
)
from viewcrest.sources.web import download_lines, is_url

log = logging.getLogger(__name__)

# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 256 * 1024

# Hours processed per job, raised to the number of cores if that is larger.
HOURS_PER_JOB = 168

_LINES_PER_RUN = 1024
_DUMP_GLOB = "pageviews-????????-??0000.gz"


def get_dump_path(source: str, hour: datetime) -> str:
    """Return the path under `source` of the dump for the hour starting at `hour`."""
    return f"{source}/{hour + timedelta(hours=1):%Y/%Y-%m/pageviews-%Y%m%d-%H0000.gz}"


def list_available_hours(
    spark: SparkSession, source: str, hours: Sequence[datetime]
) -> list[datetime]:
    """Return the subset of `hours` whose dump exists at its expected path."""
    file_sizes = storage.get_file_sizes(
        spark, [get_dump_path(source, hour) for hour in hours]
    )
    return [hour for hour in hours if get_dump_path(source, hour) in file_sizes]


def process_readable_hours(
    spark: SparkSession,
    hours: Sequence[datetime],
    job: Callable[[list[datetime]], None],
) -> list[datetime]:
    """Run `job` over `hours` in batches and return the hours whose dumps it could not read.

    Output from earlier batches is kept if a later batch fails. If a dump is truncated or corrupt,
    the batch is retried without that hour, so `job` must be idempotent. No data from such a dump is
    used.
    """
    unreadable_hours = []
    batch_size = max(HOURS_PER_JOB, spark.sparkContext.defaultParallelism)
    for start in range(0, len(hours), batch_size):
        hours_by_file = {
            basename(get_dump_path("", hour)): hour
            for hour in hours[start : start + batch_size]
        }
        while hours_by_file:
            try:
                job(list(hours_by_file.values()))
                break
            except (Py4JJavaError, PySparkException) as error:
                file_match = re.search(
                    r"\[FAILED_READ_FILE\b.*?(pageviews-[0-9-]+\.gz)", str(error)
                )
                if not file_match or file_match[1] not in hours_by_file:
                    raise
                log.error(
                    "The dump %s cannot be read, so its hour is left out.",
                    file_match[1],
                )
                unreadable_hours.append(hours_by_file.pop(file_match[1]))
    return sorted(unreadable_hours)


def read_dumps(
    spark: SparkSession, source: str, hours: Sequence[datetime]
) -> DataFrame:
    """The records of the dumps of `hours`: view_hour, domain_code, page_title and count_views."""
    return parse_lines(
        read_dump_lines(spark, source, hours), PAGE_VIEW_SCHEMA, keep=["view_hour"]
    )


def read_dump_lines(
    spark: SparkSession, source: str, hours: Sequence[datetime]
) -> DataFrame:
    """Read the raw dump lines for `hours` in one scan as file_name, line_text and view_hour."""
    paths = [get_dump_path(source, hour) for hour in hours]
    # Parsing a file name costs as much as parsing a line, so do it once per file. The lookup table
    # has one short row per hour, which is small enough to broadcast.
    file_names_df = create_string_df(
        spark, "file_name", [basename(path) for path in paths]
    )
    file_hours_df = file_names_df.withColumn("view_hour", dump_hour(col("file_name")))
    return _read_balanced_lines(spark, paths).join(
        broadcast(file_hours_df), "file_name"
    )


def stream_dump_hours(
    spark: SparkSession, source: str, files_per_batch: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the `view_hour` of each dump that arrives at its expected path under `source`.

    Streams files rather than lines so that an empty dump still emits its hour. Copies in other
    directories are ignored.
    """
    source = storage.qualify_path(spark, source)
    files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(pathGlobFilter=_DUMP_GLOB, recursiveFileLookup=True)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .load(storage.escaped(source))
    )
    hour = dump_hour(substring_index("path", "/", -1))
    expected_path = concat_ws(
        "/", lit(source.rstrip("/")), dump_folder(hour), dump_file_name(hour)
    )
    return files_df.filter(col("path") == expected_path).select(hour.alias("view_hour"))


def read_blacklist(spark: SparkSession, location: str) -> DataFrame:
    """Read a blacklist with one `domain title` line per page from a file, directory or URL."""
    if is_url(location):
        blacklist_df = parse_lines(download_lines(spark, [location]), PAGE_SCHEMA)
        return storage.materialize(blacklist_df, "blacklist")
    return parse_lines(
        spark.read.text(storage.escaped(location)).toDF("line_text"), PAGE_SCHEMA
    )


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank `line_text` into the `schema` columns, placed after those in `keep`."""
    line = col("line_text")
    # The generator blocks predicate pushdown. With a plain projection, Spark would push filters
    # down and split the line again for every field they reference.
    non_blank_fields = explode(when(~is_blank(line), array(split_fields(line, schema))))
    fields_df = lines.select(*keep, non_blank_fields.alias("fields"))
    return fields_df.select(*keep, *cast_fields(col("fields"), schema))


def _read_balanced_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from gzip files, repartitioning oversized files to avoid skew during parsing.

    Gzip files are not splittable. If a file exceeds twice the input size per core, as with an
    unusually large hour or a single-hour run, its task only decompresses it and shuffles the lines
    in chunks. A line's chunk depends only on its position, so task retries are deterministic.
    """

    def read_lines(file_paths: set[str]) -> DataFrame:
        text_df = spark.read.schema("line_text string").text(
            sorted(map(storage.escaped, file_paths))
        )
        return text_df.select("_metadata.file_name", "line_text")

    file_sizes = storage.get_file_sizes(spark, paths)
    bytes_per_task = max(
        sum(file_sizes.values()) / spark.sparkContext.defaultParallelism, MIN_TASK_BYTES
    )
    oversized_paths = {
        path for path, size in file_sizes.items() if size > 2 * bytes_per_task
    }
    lines = read_lines(set(paths) - oversized_paths)
    if not oversized_paths:
        return lines
    num_partitions = ceil(
        sum(file_sizes[path] for path in oversized_paths) / bytes_per_task
    )
    chunk_id = floor(monotonically_increasing_id() / _LINES_PER_RUN)
    return (
        read_lines(oversized_paths).repartition(num_partitions, chunk_id).union(lines)
    )
