"""Validate report run requests, expand them into hours and track pending work."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from viewcrest.functions.hours import (
    HOURS_PER_DAY,
    hour_key,
    to_epoch_hour,
    hours_interval,
    parse_hour_key,
    seconds_between,
    start_of_hour,
)
from viewcrest.functions.locations import (
    dump_file_name,
    dump_folder,
    is_valid_bucket_name,
)
from viewcrest.operators.joins import join_lookup
from viewcrest.operators.periods import merge_periods
from viewcrest.operators.ranges import expand_hours, expand_range
from viewcrest.plans.inventory import list_hour_objects, published_dumps
from viewcrest.plans.records import REPORT_DELAY_HOURS, hour_partition_key
from viewcrest.storage import SUCCESS_MARKER

# A run is slow if its last hour completes more than this many seconds after submission.
SLOW_AFTER_SECONDS = 3600


def with_hour_bounds(requests: DataFrame) -> DataFrame:
    """Add `start_hour` and `end_hour`, applying defaults. Invalid dates yield null.

    A null start defaults to one day before the submission hour. A null or empty end defaults to
    one hour after the start.
    """
    start = col("start_date")
    end = col("end_date")
    default_start = start_of_hour(col("submitted_at")) - hours_interval(
        REPORT_DELAY_HOURS
    )
    default_end = col("start_hour") + hours_interval(1)
    return requests.withColumn(
        "start_hour",
        when(start.isNull(), default_start).otherwise(parse_hour_key(start)),
    ).withColumn(
        "end_hour",
        when(end.isNull() | (end == ""), default_end).otherwise(parse_hour_key(end)),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's `status` (its first failed check) and, if accepted, its hour range."""
    start = col("start_hour")
    end = col("end_hour")
    status = (
        when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(~is_valid_bucket_name(col("bucket_name")), "bad_bucket")
        .when(end <= start, "empty")
        .otherwise("ok")
    )
    is_accepted = col("status").isin("ok", "empty")
    hour_count = greatest(to_epoch_hour(end) - to_epoch_hour(start), lit(0))
    validated = with_hour_bounds(requests).withColumn("status", status)
    return validated.select(
        "request_id",
        "status",
        when(is_accepted, start).alias("start_hour"),
        when(is_accepted, end).alias("end_hour"),
        when(is_accepted, hour_count).alias("hour_count"),
    )


def expand_request_hours(requests: DataFrame) -> DataFrame:
    """Return one row per request and hour, with its partition key and source dump location."""
    ranges = with_hour_bounds(requests).select("request_id", "start_hour", "end_hour")
    hour = col("view_hour")
    return expand_hours(ranges, "start_hour", "end_hour").select(
        "request_id",
        hour,
        hour_partition_key(),
        dump_folder(hour).alias("source_folder"),
        dump_file_name(hour).alias("source_file"),
    )


def find_pending_hours(
    requests: DataFrame, listing: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Return requested hours with no folder in their bucket, flagging those with a ready dump."""
    existing_hours = (
        list_hour_objects(listing).select("bucket_name", "datetime").distinct()
    )
    ready_hours = (
        published_dumps(source_files)
        .filter("in_place")
        .select(hour_partition_key(), lit(True).alias("source_ready"))
        .distinct()
    )
    missing_hours = _hourly_request_counts(requests).join(
        existing_hours, existing_hours.columns, "left_anti"
    )
    pending_hours = join_lookup(missing_hours, ready_hours, ["datetime"], "left")
    return pending_hours.withColumn("source_ready", col("source_ready").isNotNull())


def runs_to_submit(pending_hours: DataFrame) -> DataFrame:
    """Merge the source-ready rows of `find_pending_hours` into the fewest ranges per bucket.

    The ranges cover exactly those hours. `start_date` and `end_date` are formatted as run arguments.
    """
    hour = parse_hour_key(col("datetime"))
    ready_hours = pending_hours.filter("source_ready").withColumns(
        {"first_hour": hour, "last_hour": hour}
    )
    return merge_periods(
        ready_hours, ["bucket_name"], 1, count("*").alias("hour_count")
    ).select(
        "bucket_name",
        hour_key(col("first_hour")).alias("start_date"),
        hour_key(col("last_hour") + hours_interval(1)).alias("end_date"),
        "hour_count",
    )


def request_outcomes(
    requests: DataFrame,
    listing: DataFrame,
    slow_after_seconds: int = SLOW_AFTER_SECONDS,
) -> DataFrame:
    """Return the completion status and latency of each request with a bucket and a non-empty range.

    An hour's completion time is the modification time of its success marker. Of `hours_asked`,
    `hours_before` completed before submission and `hours_open` are still pending. `wait_seconds`
    is the time from submission to the last completion, and is null while any hour is pending.
    `status` is the first match among `incomplete`, `redundant` (already complete at submission),
    `slow` and `ok`.

    Requests are joined to markers by bucket and day, so a long range costs one row per day, and a
    busy bucket's requests are never cross-joined with all of its markers.
    """
    start = col("start")
    end = col("end")
    submitted_at = col("submitted_at")
    ranges = (
        with_hour_bounds(requests.filter(col("bucket_name").isNotNull()))
        .withColumns(
            {bound: to_epoch_hour(col(f"{bound}_hour")) for bound in ("start", "end")}
        )
        .select("request_id", "bucket_name", submitted_at, start, end)
    )
    first_day = when(start < end, floor(start / HOURS_PER_DAY))
    request_days = expand_range(ranges, first_day, ceil(end / HOURS_PER_DAY), "day")
    joined = join_lookup(
        request_days, _daily_completions(listing), ["bucket_name", "day"], "left"
    )
    completion_times = F.filter(
        "finishes", lambda completion: completion["hour"].between(start, end - 1)
    )["time"]

    def count_completions(times: Column) -> Column:
        return zeroifnull(F.sum(array_size(times)))

    request_stats = joined.groupBy(ranges.columns).agg(
        (end - start).alias("hours_asked"),
        count_completions(
            F.filter(completion_times, lambda time: time < submitted_at)
        ).alias("hours_before"),
        (end - start - count_completions(completion_times)).alias("hours_open"),
        F.max(array_max(completion_times)).alias("last_finish"),
    )
    wait_seconds = greatest(seconds_between(submitted_at, col("last_finish")), lit(0))
    status = (
        when(col("hours_open") > 0, "incomplete")
        .when(col("hours_before") == col("hours_asked"), "redundant")
        .when(wait_seconds > slow_after_seconds, "slow")
        .otherwise("ok")
    )
    outcome_cols = {
        "wait_seconds": when(col("hours_open") == 0, wait_seconds),
        "status": status,
    }
    return request_stats.withColumns(outcome_cols).drop(
        "submitted_at", "start", "end", "last_finish"
    )


def _daily_completions(listing: DataFrame) -> DataFrame:
    """Collect up to 24 (`hour`, marker `time`) structs as `finishes` per bucket and epoch `day`."""
    hour = to_epoch_hour(parse_hour_key(col("datetime"))).alias("hour")
    return (
        list_hour_objects(listing)
        .filter(col("name") == SUCCESS_MARKER)
        .groupBy("bucket_name", hour)
        .agg(F.max("modified_at").alias("time"))
        .groupBy("bucket_name", floor(col("hour") / HOURS_PER_DAY).alias("day"))
        .agg(collect_list(struct("hour", "time")).alias("finishes"))
    )


def _hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Return the `request_count` for each bucket and requested `datetime`.

    The count changes only at range boundaries, so it is a running sum over start and end events.
    Each hour is therefore emitted once per bucket, regardless of how many requests overlap it.
    """
    start = col("start_hour")
    end = col("end_hour")
    start_event = struct(start.alias("since"), lit(1).alias("change"))
    end_event = struct(end.alias("since"), lit(-1).alias("change"))
    bucket_window = Window.partitionBy("bucket_name").orderBy("since")
    intervals = (
        with_hour_bounds(requests)
        .select("bucket_name", inline(when(start < end, array(start_event, end_event))))
        .filter(col("bucket_name").isNotNull())
        .groupBy("bucket_name", "since")
        .agg(F.sum("change").alias("change"))
        .withColumn("request_count", F.sum("change").over(bucket_window))
        .withColumn("until", lead("since").over(bucket_window))
        .filter(col("request_count") > 0)
    )
    requested_hours = expand_hours(intervals, "since", "until")
    return requested_hours.select("bucket_name", hour_partition_key(), "request_count")
