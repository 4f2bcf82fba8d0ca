"""Queries that build, store and correct the hourly report from the page views table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewcrest.functions.hours import parse_hour_key
from viewcrest.jobs.export import export_records, read_export
from viewcrest.jobs.report_table import (
    diff_report_versions,
    find_ranked_pages_between,
    overwrite_restated,
    refresh_after_edits,
    get_report_table,
    store_report,
)
from viewcrest.operators.exclusion import exclude_blacklisted
from viewcrest.operators.partitioning import shuffle_partitions
from viewcrest.plans.report import (
    to_storage_format,
    hourly_report,
    all_time_top_counts,
    build_report_sql,
    summed_hourly_report,
)
from viewcrest.queries.shared_sql import (
    EDITED_BLACKLIST_CTE,
    HOUR_KEY,
    RANKING_ORDER,
    LATEST_DELIVERIES_CTE,
    REPORT_CTE,
    build_report_cte,
)
from viewcrest.schemas import RANKING_KEY
from viewcrest.session import run_concurrently
from viewcrest.sinks.table import PartitionedTable
from viewcrest.sources.tables import read_table, read_tables, read_views_and_blacklist
from viewcrest.storage import create_scratch_path


def ranked_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 25 most viewed rows per domain and hour, excluding blacklisted pages."""
    report = hourly_report(*read_views_and_blacklist(spark, data_dir))
    return report.select(*RANKING_KEY, "place", "page_title", "count_views")


RANKED_HOURLY_REPORT_SQL = f"""
WITH {REPORT_CTE}
SELECT view_hour, domain_code, place, page_title, count_views FROM report
"""


def blacklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out records of blacklisted pages, for consumers that need unranked data."""
    return exclude_blacklisted(*read_views_and_blacklist(spark, data_dir))


BLACKLIST_FILTER_SQL = """
SELECT * FROM page_views ANTI JOIN blacklist USING (domain_code, page_title)
"""


def top_rows_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's 25 highest hourly counts of all time, including blacklisted pages."""
    return all_time_top_counts(read_table(spark, data_dir, "page_views"))


TOP_ROWS_PER_DOMAIN_SQL = f"""
SELECT domain_code,
       row_number() OVER (PARTITION BY domain_code ORDER BY {RANKING_ORDER}, view_hour)::INT AS place,
       page_title, view_hour, count_views
FROM page_views QUALIFY place <= 25
"""


def report_single_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for all hours with one standalone SQL statement that analysts can run."""
    records, blacklist = read_views_and_blacklist(spark, data_dir)
    statement = build_report_sql("{records}", "{blacklist}")
    return spark.sql(statement, records=records, blacklist=blacklist)


REPORT_ROWS_SQL = f"""
WITH {REPORT_CTE}
SELECT view_hour, domain_code, page_title, count_views FROM report
"""


def report_columnar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report to an LZ4-compressed Parquet table partitioned by hour and read it back."""
    return _write_report_table(spark, data_dir).read()


REPORT_COLUMNAR_TABLE_SQL = f"""
WITH {REPORT_CTE}
SELECT {HOUR_KEY} AS datetime, domain_code, page_title, count_views FROM report
"""


def report_range_lookup(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-26-18",
    end: str = "2024-02-27-18",
) -> DataFrame:
    """Return the pages in the stored report from `start` (inclusive) to `end` (exclusive)."""
    return find_ranked_pages_between(_write_report_table(spark, data_dir), start, end)


REPORT_RANGE_LOOKUP_SQL = f"""
WITH {REPORT_CTE}
SELECT domain_code, page_title, count(DISTINCT view_hour) AS hours_listed,
       min({HOUR_KEY}) AS first_listed, max({HOUR_KEY}) AS last_listed,
       coalesce(sum(count_views), 0)::BIGINT AS listed_views
FROM report
WHERE view_hour >= TIMESTAMP '2024-02-26 18:00:00' AND view_hour < TIMESTAMP '2024-02-27 18:00:00'
GROUP BY ALL
"""


def report_overwrite_restated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partitions for restated hours and return the stored report."""
    table = _write_report_table(spark, data_dir)
    restated_hours = overwrite_restated(
        table, *read_tables(spark, data_dir, "restated_views", "blacklist")
    )
    return table.read().withColumn("restated", col("datetime").isin(restated_hours))


REPORT_OVERWRITE_RESTATED_HOURS_SQL = f"""
WITH {LATEST_DELIVERIES_CTE},
corrected AS (
    SELECT view_hour, domain_code, page_title, count_views
    FROM page_views ANTI JOIN newest USING (view_hour)
    UNION ALL SELECT * FROM newest
),
{build_report_cte("corrected")}
SELECT {HOUR_KEY} AS datetime, domain_code, page_title, count_views,
       view_hour IN (SELECT view_hour FROM newest) AS restated
FROM report
"""


def report_refresh_after_blacklist_edits(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Recompute the rankings affected by blacklist edits and return the stored report."""
    table = _write_report_table(spark, data_dir)
    inputs = read_tables(spark, data_dir, "page_views", "blacklist", "blacklist_edits")
    refresh_after_edits(table, *inputs)
    return table.read()


REPORT_REFRESH_AFTER_BLACKLIST_EDITS_SQL = f"""
WITH {EDITED_BLACKLIST_CTE}, {build_report_cte("page_views", "edited")}
SELECT {HOUR_KEY} AS datetime, domain_code, page_title, count_views FROM report
"""


def report_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the report against a version that sums views per page and hour before ranking."""
    staging = get_report_table(spark, create_scratch_path(spark, "staging-report"))
    summed_report = to_storage_format(
        summed_hourly_report(*read_views_and_blacklist(spark, data_dir))
    )
    jobs = [
        partial(_write_report_table, spark, data_dir),
        partial(staging.replace, summed_report),
    ]
    production, _ = run_concurrently(spark, jobs)
    diff = diff_report_versions(production, staging)
    timestamped_diff = diff.withColumn("datetime", parse_hour_key(col("datetime")))
    return timestamped_diff.withColumnRenamed("datetime", "view_hour")


REPORT_VERSION_DIFF_SQL = f"""
WITH summed AS (
    SELECT view_hour, domain_code, page_title, sum(count_views)::BIGINT AS count_views
    FROM page_views GROUP BY ALL
),
{REPORT_CTE},
{build_report_cte("summed", name="staging")}
SELECT view_hour, domain_code, page_title, count_views,
       count(*) FILTER (version = 1) AS rows_v1, count(*) FILTER (version = 2) AS rows_v2
FROM (SELECT *, 1 AS version FROM report UNION ALL SELECT *, 2 FROM staging)
GROUP BY ALL HAVING rows_v1 <> rows_v2
"""


def sorted_views_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records to sorted, gzipped TSV files with a header and read them back."""
    export_path = create_scratch_path(spark, "export")
    options = {"sep": "\t", "header": True}
    export_records(spark, data_dir, export_path, shuffle_partitions(spark), options)
    return read_export(spark, export_path, options)


SORTED_VIEWS_EXPORT_SQL = """
SELECT view_hour, nullif(domain_code, '') AS domain_code, nullif(page_title, '') AS page_title,
       count_views
FROM page_views
"""


def _write_report_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    table = get_report_table(spark, create_scratch_path(spark, "report"))
    store_report(table, *read_views_and_blacklist(spark, data_dir))
    return table
