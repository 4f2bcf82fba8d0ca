"""Data quality checks on the input and control totals for the report."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.plans.controls import (
    arrival_delays,
    detect_volume_anomalies,
    restatement_changes,
    settling_times,
    stage_totals,
)
from viewcrest.plans.line_quality import invalid_line_ratios
from viewcrest.queries.shared_sql import (
    HOUR_SPINE_CTE,
    DUMP_LINES_CTE,
    RANKING_ORDER,
    LATEST_DELIVERIES_CTE,
    REPORT_CTE,
)
from viewcrest.sources.tables import read_table, read_tables, read_views_and_blacklist


def invalid_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump's invalid lines by cause and flag dumps that are more than 5% invalid."""
    return invalid_line_ratios(read_table(spark, data_dir, "dump_lines"))


INVALID_LINE_REPORT_SQL = f"""
WITH {DUMP_LINES_CTE}
SELECT file_name, count(*) FILTER (blank) AS blank_lines, count(*) FILTER (NOT blank) AS data_lines,
       count(*) FILTER (NOT blank AND domain_code IS NULL) AS no_domain,
       count(domain_code) FILTER (count_text IS NULL) AS no_count,
       count(domain_code) FILTER (count_text IS NOT NULL AND count_views IS NULL) AS bad_count,
       (no_domain + no_count + bad_count) / nullif(data_lines, 0) AS invalid_share,
       20 * (no_domain + no_count + bad_count) > data_lines AS over_limit
FROM lines GROUP BY file_name
"""


def report_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's row count, views and first row at the read, filtered and top stages."""
    return stage_totals(*read_views_and_blacklist(spark, data_dir))


REPORT_STAGE_TOTALS_SQL = f"""
WITH {REPORT_CTE},
staged AS (
    SELECT 'read' AS stage, * EXCLUDE (arrived_at) FROM page_views
    UNION ALL
    SELECT 'filtered', * EXCLUDE (arrived_at)
    FROM page_views ANTI JOIN blacklist USING (domain_code, page_title)
    UNION ALL
    SELECT 'top', * EXCLUDE (place) FROM report
),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY view_hour, stage) AS n,
           sum(count_views) OVER (PARTITION BY view_hour, stage) AS views
    FROM staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY view_hour, stage ORDER BY domain_code NULLS FIRST, {RANKING_ORDER})
),
stages AS (
    SELECT view_hour, unnest(['read', 'filtered', 'top']) AS stage
    FROM (SELECT DISTINCT view_hour FROM page_views)
)
SELECT view_hour, stage, coalesce(n, 0) AS row_count, coalesce(views, 0)::BIGINT AS total_views,
       domain_code AS first_domain, page_title AS first_title, count_views AS first_views
FROM stages LEFT JOIN firsts USING (view_hour, stage)
"""


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between restated and original records by hour and domain."""
    return restatement_changes(
        *read_tables(spark, data_dir, "page_views", "restated_views")
    )


RESTATEMENT_DIFF_SQL = f"""
WITH {LATEST_DELIVERIES_CTE},
later AS (
    SELECT view_hour, domain_code, page_title, sum(count_views) AS new_sum
    FROM newest WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT view_hour, domain_code, page_title, sum(count_views) AS old_sum
    FROM page_views SEMI JOIN newest USING (view_hour) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT view_hour, domain_code,
       count(*) - count(old_sum) AS pages_added, count(*) - count(new_sum) AS pages_dropped,
       count(*) FILTER (old_sum <> new_sum) AS pages_changed,
       count(*) FILTER (old_sum = new_sum) AS pages_same,
       coalesce(sum(old_sum), 0)::BIGINT AS old_views,
       coalesce(sum(new_sum), 0)::BIGINT AS new_views
FROM earlier FULL JOIN later USING (view_hour, domain_code, page_title) GROUP BY ALL
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's arrival delay percentiles and count of rows past the 24-hour cutoff."""
    return arrival_delays(read_table(spark, data_dir, "page_views"))


ARRIVAL_DELAY_PROFILE_SQL = """
WITH hours AS (
    SELECT view_hour, count(*) AS n,
           list_sort(list(floor((epoch_us(arrived_at) - epoch_us(view_hour)) / 1e6)::BIGINT - 3600))
               AS delays,
           count(*) FILTER (arrived_at > view_hour + INTERVAL 24 HOUR) AS missed_rows
    FROM page_views GROUP BY view_hour
)
SELECT view_hour, n AS row_count, delays[(n + 1) // 2] AS median_delay,
       delays[(99 * n + 99) // 100] AS p99_delay, delays[n] AS max_delay, missed_rows
FROM hours
"""


def report_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each hour's report became final and how many rows missed the scheduled run."""
    return settling_times(*read_views_and_blacklist(spark, data_dir))


REPORT_SETTLING_TIMES_SQL = f"""
WITH winners AS (
    SELECT *, arrived_at > view_hour + INTERVAL 24 HOUR AS late
    FROM page_views ANTI JOIN blacklist USING (domain_code, page_title)
    QUALIFY 25 >= row_number() OVER (
        PARTITION BY view_hour, domain_code ORDER BY {RANKING_ORDER}, arrived_at)
)
SELECT view_hour, count(DISTINCT [domain_code]) AS list_count,
       count(DISTINCT [domain_code]) FILTER (late) AS late_lists,
       count(*) FILTER (late) AS late_places,
       floor((epoch_us(max(arrived_at)) - epoch_us(view_hour)) / 1e6)::BIGINT - 3600
           AS settled_after
FROM winners GROUP BY view_hour
"""


def unusual_hour_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour's row count as missing, low, high or normal for its hour of day."""
    return detect_volume_anomalies(read_table(spark, data_dir, "page_views"))


UNUSUAL_HOUR_VOLUMES_SQL = f"""
WITH {HOUR_SPINE_CTE},
volumes AS (
    SELECT view_hour, count(arrived_at) AS row_count, count(DISTINCT domain_code) AS domain_count
    FROM clock LEFT JOIN page_views USING (view_hour) GROUP BY view_hour
),
typical AS (
    SELECT hour(view_hour) AS hour_of_day,
           list_sort(list(row_count))[(count(*) + 1) // 2] AS typical_rows
    FROM volumes GROUP BY ALL
)
SELECT view_hour, row_count, domain_count, typical_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < typical_rows / 2 THEN 'low'
            WHEN row_count > 2 * typical_rows THEN 'high' ELSE 'normal' END AS status
FROM volumes JOIN typical ON hour_of_day = hour(view_hour)
"""
