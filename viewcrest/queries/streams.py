"""Streaming queries, each run until it has processed all available page view records."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.queries.shared_sql import ALLOWED_CTE, PAGE_TOTALS_CTE
from viewcrest.schemas import VIEW_COLUMNS
from viewcrest.sources.tables import read_table, stream_table
from viewcrest.storage import create_scratch_path
from viewcrest.streaming import feeds, totals


def stream_domain_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of records, invalid records and views per hour and domain."""
    table = totals.get_domain_totals_table(
        spark, create_scratch_path(spark, "domain-totals")
    )
    stream_df = stream_table(spark, data_dir, "page_views")
    totals.start_domain_totals(stream_df, table).awaitTermination()
    return table.read().drop("view_day")


STREAM_DOMAIN_HOURLY_TOTALS_SQL = """
SELECT view_hour, domain_code, count(*) AS row_count,
       count(*) FILTER (domain_code IS NULL OR count_views IS NULL) AS invalid_rows,
       coalesce(sum(count_views), 0)::BIGINT AS views, max(count_views) AS max_views
FROM page_views GROUP BY view_hour, domain_code
"""


def stream_running_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running leaderboard of each domain's top 25 pages by all-time views."""
    table = totals.get_leaderboard_table(
        spark, create_scratch_path(spark, "leaderboard")
    )
    totals.start_leaderboard(
        *_load_stream_and_blacklist(spark, data_dir), table
    ).awaitTermination()
    return table.read().drop("bucket")


STREAM_RUNNING_TOP_PAGES_SQL = f"""
WITH {PAGE_TOTALS_CTE}
SELECT domain_code,
       row_number() OVER (PARTITION BY domain_code ORDER BY views DESC, page_title)::INT AS place,
       page_title, views
FROM page_totals QUALIFY place <= 25
"""


def stream_busy_page_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a page had at least 50 views per hour, allowing one-hour gaps."""
    table = totals.get_busy_periods_table(
        spark, create_scratch_path(spark, "busy-periods")
    )
    totals.start_busy_periods(
        *_load_stream_and_blacklist(spark, data_dir), table
    ).awaitTermination()
    return table.read()


STREAM_BUSY_PAGE_PERIODS_SQL = f"""
WITH {ALLOWED_CTE},
busy AS (
    SELECT *, 0 = count(*) OVER (
        PARTITION BY domain_code, page_title ORDER BY view_hour
        RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS opens
    FROM allowed WHERE count_views >= 50
),
periods AS (
    SELECT *, max(view_hour) FILTER (opens) OVER (
        PARTITION BY domain_code, page_title ORDER BY view_hour) AS first_hour
    FROM busy
)
SELECT domain_code, page_title, first_hour, max(view_hour) AS last_hour,
       sum(count_views)::BIGINT AS views, max(count_views) AS peak_views
FROM periods GROUP BY ALL
"""


def stream_deduplicated_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the page view stream and return the distinct records."""
    table = feeds.get_deduplicated_table(
        spark, create_scratch_path(spark, "unique-records")
    )
    stream_df = stream_table(spark, data_dir, "page_views")
    feeds.start_deduplication(stream_df, table).awaitTermination()
    return table.read().select(*VIEW_COLUMNS)


STREAM_DEDUPLICATED_VIEWS_SQL = """
SELECT DISTINCT view_hour, domain_code, page_title, count_views FROM page_views
"""


def stream_record_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records and views per hour and route: accepted, invalid, blacklisted or late."""
    output_path = create_scratch_path(spark, "routed-records")
    feeds.start_routing(
        *_load_stream_and_blacklist(spark, data_dir), output_path
    ).awaitTermination()
    return feeds.aggregate_by_route(feeds.read_routed(spark, output_path))


STREAM_RECORD_ROUTING_SQL = """
SELECT view_hour,
       CASE WHEN domain_code IS NULL OR count_views IS NULL THEN 'invalid'
            WHEN banned THEN 'blacklisted'
            WHEN arrived_at > view_hour + INTERVAL 24 HOUR THEN 'late'
            ELSE 'accepted' END AS route,
       count(*) AS row_count, coalesce(sum(count_views), 0)::BIGINT AS views
FROM page_views
LEFT JOIN (SELECT DISTINCT *, true AS banned FROM blacklist) USING (domain_code, page_title)
GROUP BY view_hour, route
"""


def _load_stream_and_blacklist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "page_views"), read_table(
        spark, data_dir, "blacklist"
    )
