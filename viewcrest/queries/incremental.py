"""Queries that load tables incrementally, in daily batches by arrival date."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.jobs.daily_merges import (
    get_null_key_records_table,
    get_latest_records_table,
    merge_latest_records,
    merge_page_totals,
    merge_report_rows,
    get_page_totals_table,
    get_running_report_table,
)
from viewcrest.jobs.report_history import (
    ReportSources,
    build_rank_history,
    revise_report,
    get_revisions_table,
)
from viewcrest.queries.shared_sql import COUNTED_CTE, RANKING_ORDER, PAGE_STATES_CTE
from viewcrest.sources.tables import read_table, read_tables, read_views_and_blacklist
from viewcrest.storage import create_scratch_path


def report_merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily batch, including late-arriving rows, and return the stored report."""
    records, blacklist = read_views_and_blacklist(spark, data_dir)
    table = get_running_report_table(
        spark, create_scratch_path(spark, "running-report")
    )
    merge_report_rows(table, records, blacklist=blacklist)
    return table.read().drop("datetime")


REPORT_MERGE_LATE_ROWS_SQL = f"""
SELECT * FROM page_views ANTI JOIN blacklist USING (domain_code, page_title)
QUALIFY 25 >= row_number() OVER (
    PARTITION BY view_hour, domain_code ORDER BY {RANKING_ORDER}, arrived_at)
"""


def page_totals_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily batch and return the stored all-time totals per page."""
    table = get_page_totals_table(spark, create_scratch_path(spark, "page-totals"))
    merge_page_totals(table, read_table(spark, data_dir, "page_views"))
    return table.read()


PAGE_TOTALS_INCREMENTAL_MERGE_SQL = f"""
WITH {COUNTED_CTE}
SELECT domain_code, page_title, sum(count_views)::BIGINT AS total_views, count(*) AS row_count,
       min(view_hour) AS first_hour, max(view_hour) AS last_hour, max(count_views) AS peak_views
FROM counted GROUP BY ALL
"""


def latest_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch and return the latest record per page and hour."""
    table = get_latest_records_table(
        spark, create_scratch_path(spark, "latest-records")
    )
    quarantine = get_null_key_records_table(
        spark, create_scratch_path(spark, "keyless-records")
    )
    merge_latest_records(
        table, read_table(spark, data_dir, "page_views"), quarantine=quarantine
    )
    return table.read()


LATEST_RECORD_UPSERT_SQL = """
SELECT *, count(*) OVER (PARTITION BY view_hour, domain_code, page_title) AS versions
FROM page_views WHERE domain_code IS NOT NULL AND page_title IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY view_hour, domain_code, page_title
    ORDER BY arrived_at DESC, count_views DESC NULLS LAST)
"""


def report_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 rank history from late records, restatements and blacklist edits."""
    table_names = ("page_views", "restated_views", "blacklist", "blacklist_edits")
    table = get_revisions_table(spark, create_scratch_path(spark, "report-revisions"))
    revise_report(table, ReportSources(*read_tables(spark, data_dir, *table_names)))
    return build_rank_history(table)


REPORT_REVISION_HISTORY_SQL = f"""
WITH {PAGE_STATES_CTE},
days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number, lead(day) OVER (ORDER BY day) AS next
    FROM (
        SELECT arrived_at::DATE AS day FROM page_views
        UNION SELECT delivered_at::DATE FROM restated_views
        UNION SELECT edited_at::DATE FROM blacklist_edits
    )
),
banned AS (
    SELECT day, domain_code, page_title
    FROM days JOIN states ON edited_at IS NULL OR edited_at::DATE <= day
    QUALIFY listed AND 1 = row_number() OVER (
        PARTITION BY day, domain_code, page_title ORDER BY edited_at DESC NULLS LAST, edit_id DESC)
),
delivered AS (
    SELECT * FROM days JOIN restated_views ON delivered_at::DATE <= day
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY day, view_hour)
),
arrived AS (SELECT * FROM days JOIN page_views ON arrived_at::DATE <= day),
known AS (
    SELECT * FROM delivered
    UNION ALL BY NAME
    SELECT * FROM arrived ANTI JOIN delivered USING (day, view_hour)
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY day, view_hour, domain_code ORDER BY {RANKING_ORDER})
        AS place
    FROM known ANTI JOIN banned USING (day, domain_code, page_title)
    QUALIFY place <= 25
),
runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY view_hour, domain_code, place, page_title, count_views ORDER BY day) AS run
    FROM places
)
SELECT view_hour, domain_code, place::INT AS place, min(day) AS valid_from,
       last(next ORDER BY day) AS valid_to, page_title, count_views
FROM runs GROUP BY view_hour, domain_code, place, page_title, count_views, run
"""
