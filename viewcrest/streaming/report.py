"""Streaming job that publishes the hourly report as dumps arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewcrest.jobs.arguments import checked_location
from viewcrest.jobs.hourly_report import report_hours
from viewcrest.plans.report import TOP_N
from viewcrest.sinks.report_folders import HourlyReportSink
from viewcrest.sources.dumps import process_readable_hours, stream_dump_hours
from viewcrest.sources.tables import MAX_FILES_PER_TRIGGER
from viewcrest.streaming.launch import start_stream


def start_report_stream(
    spark: SparkSession,
    source: str,
    blacklist: str,
    output: str,
    *,
    top_n: int = TOP_N,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each hour's report when its complete dump arrives at the expected path in `source`.

    A dump contains an hour's entire input, so the stream is stateless and accepts files in any
    order. Replaying a batch rewrites the same directories. A corrupt dump is logged and skipped
    without blocking others; once it is repaired, use `run_report` to backfill its hour.
    """
    source, blacklist, output = map(checked_location, (source, blacklist, output))

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_spark = batch_df.sparkSession
        hours = sorted(hour for (hour,) in batch_df.collect())
        job = partial(
            report_hours,
            source,
            blacklist,
            HourlyReportSink(batch_spark, output),
            top_n,
        )
        process_readable_hours(batch_spark, hours, job)

    writer = stream_dump_hours(spark, source, files_per_batch).writeStream.foreachBatch(
        publish_batch
    )
    return start_stream(spark, writer, output, every)
