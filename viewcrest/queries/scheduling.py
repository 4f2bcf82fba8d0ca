"""Scheduling queries over run requests, source file availability and report output."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.plans.inventory import folder_states, outdated_folders, source_coverage
from viewcrest.plans.requests import (
    find_pending_hours,
    expand_request_hours,
    request_outcomes,
    runs_to_submit,
    validate_requests,
)
from viewcrest.queries.shared_sql import DUMP_END_HOUR, HOUR_KEY, strict_timestamp_sql
from viewcrest.sources.tables import read_table, read_tables

_BOUNDS = f"""bounds AS (
    SELECT request_id, bucket_name, submitted_at,
           CASE WHEN start_date IS NULL THEN date_trunc('hour', submitted_at) - INTERVAL 1 DAY
                ELSE {strict_timestamp_sql("start_date")} END AS start_hour,
           CASE WHEN coalesce(end_date, '') = '' THEN start_hour + INTERVAL 1 HOUR
                ELSE {strict_timestamp_sql("end_date")} END AS end_hour
    FROM run_requests
)"""

_ASKED = f"""{_BOUNDS},
asked AS (
    SELECT *, {HOUR_KEY} AS datetime,
           strftime(view_hour + INTERVAL 1 HOUR, '%Y/%Y-%m') AS source_folder,
           strftime(view_hour + INTERVAL 1 HOUR, 'pageviews-%Y%m%d-%H0000.gz') AS source_file
    FROM (
        SELECT request_id, bucket_name, submitted_at,
               unnest(range(start_hour, end_hour, INTERVAL 1 HOUR)) AS view_hour
        FROM bounds
    )
)"""


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the arguments of each run request, filling in default start and end hours."""
    return validate_requests(read_table(spark, data_dir, "run_requests"))


RUN_REQUEST_VALIDATION_SQL = rf"""
WITH {_BOUNDS},
checked AS (
    SELECT *, CASE
        WHEN start_hour IS NULL THEN 'bad_start'
        WHEN end_hour IS NULL THEN 'bad_end'
        WHEN bucket_name IS NULL OR bucket_name LIKE '%-'
            OR NOT regexp_full_match('.' || bucket_name, '(\.[a-z0-9][a-z0-9-]*)+')
            OR regexp_full_match('.' || bucket_name, '(\.[0-9]{{1,3}}){{4}}') THEN 'bad_bucket'
        WHEN end_hour <= start_hour THEN 'empty'
        ELSE 'ok' END AS status
    FROM bounds
)
SELECT request_id, status,
       if(status LIKE 'bad%', NULL, start_hour) AS start_hour,
       if(status LIKE 'bad%', NULL, end_hour) AS end_hour,
       CASE status WHEN 'ok' THEN date_diff('hour', start_hour, end_hour) WHEN 'empty' THEN 0 END
           AS hour_count
FROM checked
"""


def requested_hour_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request to one row per hour, with its output partition key and source dump."""
    return expand_request_hours(read_table(spark, data_dir, "run_requests"))


REQUESTED_HOUR_FILES_SQL = f"""
WITH {_ASKED}
SELECT request_id, view_hour, datetime, source_folder, source_file FROM asked
"""


def pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested hours with no output in their bucket, and whether the source is ready."""
    tables = read_tables(
        spark, data_dir, "run_requests", "output_listing", "source_files"
    )
    return find_pending_hours(*tables)


PENDING_HOURS_SQL = f"""
WITH {_ASKED}
SELECT bucket_name, datetime, count(*) AS request_count,
       bool_or(EXISTS (
           SELECT 1 FROM source_files WHERE file_name = source_file AND folder = source_folder
       )) AS source_ready
FROM asked
WHERE bucket_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM output_listing AS o
    WHERE o.bucket_name = asked.bucket_name
      AND left(object_key, 33) = 'pageviews/datetime=' || datetime || '/'
)
GROUP BY bucket_name, datetime
"""


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pending hours whose source is ready into the fewest backfill runs per bucket."""
    return runs_to_submit(pending_hours(spark, data_dir))


BACKFILL_RANGES_SQL = f"""
WITH ready AS (
    SELECT bucket_name, strptime(datetime, '%Y-%m-%d-%H') AS view_hour,
           row_number() OVER (PARTITION BY bucket_name ORDER BY datetime) AS position
    FROM ({PENDING_HOURS_SQL}) WHERE source_ready
)
SELECT bucket_name, min({HOUR_KEY}) AS start_date,
       strftime(max(view_hour) + INTERVAL 1 HOUR, '%Y-%m-%d-%H') AS end_date, count(*) AS hour_count
FROM ready GROUP BY bucket_name, view_hour - to_hours(position)
"""


def run_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion status and wait time of each run request."""
    return request_outcomes(
        *read_tables(spark, data_dir, "run_requests", "output_listing")
    )


RUN_REQUEST_ALERTS_SQL = f"""
WITH {_ASKED},
markers AS (SELECT *, 'pageviews/datetime=' || datetime || '/_SUCCESS' AS object_key FROM asked),
objects AS (
    SELECT bucket_name, object_key, max(modified_at) AS finish FROM output_listing GROUP BY ALL
),
counted AS (
    SELECT request_id, bucket_name, count(*) AS hours_asked,
           count(*) FILTER (finish < submitted_at) AS hours_before,
           count(*) - count(finish) AS hours_open,
           CASE WHEN hours_open = 0
                THEN greatest(max(epoch_us(finish) - epoch_us(submitted_at)), 0) // 1000000 END
               AS wait_seconds
    FROM markers LEFT JOIN objects USING (bucket_name, object_key)
    WHERE bucket_name IS NOT NULL GROUP BY request_id, bucket_name
)
SELECT *, CASE WHEN hours_open > 0 THEN 'incomplete'
               WHEN hours_before = hours_asked THEN 'redundant'
               WHEN wait_seconds > 3600 THEN 'slow' ELSE 'ok' END AS status
FROM counted
"""


def source_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's dump status (ok, misfiled or missing) and publication delay."""
    return source_coverage(read_table(spark, data_dir, "source_files"))


SOURCE_FILE_COVERAGE_SQL = f"""
WITH files AS (
    SELECT published_at, {DUMP_END_HOUR} AS hour_end, folder = strftime(hour_end, '%Y/%Y-%m') AS in_place
    FROM source_files WHERE hour_end IS NOT NULL
),
ends AS (
    SELECT unnest(generate_series(min(hour_end), max(hour_end), INTERVAL 1 HOUR)) AS hour_end
    FROM files
)
SELECT hour_end - INTERVAL 1 HOUR AS view_hour,
       CASE bool_or(in_place) WHEN true THEN 'ok' WHEN false THEN 'misfiled' ELSE 'missing' END
           AS status,
       count(DISTINCT published_at) FILTER (in_place) AS publications,
       floor((epoch_us(min(published_at) FILTER (in_place)) - epoch_us(hour_end)) / 1e6)::BIGINT
           AS delay_seconds
FROM ends LEFT JOIN files USING (hour_end) GROUP BY hour_end
"""


def output_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each hourly output partition to find broken ones that runs would always skip."""
    return folder_states(read_table(spark, data_dir, "output_listing"))


OUTPUT_FOLDER_AUDIT_SQL = f"""
WITH objects AS (
    SELECT bucket_name, size_bytes, object_key[20:32] AS datetime, object_key[34:] AS name,
           ends_with(name, '.csv.gz') AND NOT contains(name, '/') AS is_data
    FROM output_listing WHERE object_key[:19] = 'pageviews/datetime=' AND object_key[33] = '/'
)
SELECT bucket_name, datetime,
       CASE WHEN NOT bool_or(name = '_SUCCESS') THEN 'unfinished'
            WHEN NOT bool_or(is_data) THEN 'no_data'
            WHEN count(*) FILTER (is_data) > 1 THEN 'many_files'
            ELSE 'complete' END AS status,
       count(*) FILTER (is_data) AS data_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       bool_or(starts_with(name, '_temporary/')) AS has_leftovers
FROM objects WHERE {strict_timestamp_sql("datetime")} IS NOT NULL
GROUP BY bucket_name, datetime
"""


def outdated_report_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale partitions to overwrite: those written before their dump was last published."""
    return outdated_folders(
        *read_tables(spark, data_dir, "output_listing", "source_files")
    )


OUTDATED_REPORT_HOURS_SQL = f"""
WITH files AS (
    SELECT published_at, {DUMP_END_HOUR} AS hour_end, hour_end - INTERVAL 1 HOUR AS view_hour
    FROM source_files WHERE folder = strftime(hour_end, '%Y/%Y-%m')
)
SELECT bucket_name, {HOUR_KEY} AS datetime, max(modified_at) AS written_at,
       max(files.published_at) AS published_at
FROM output_listing JOIN files ON left(object_key, 33) = 'pageviews/datetime=' || {HOUR_KEY} || '/'
WHERE ends_with(object_key, '.csv.gz') AND NOT contains(object_key[34:], '/')
GROUP BY bucket_name, view_hour HAVING max(modified_at) < max(files.published_at)
"""
