"""Queries for blacklist maintenance and impact analysis."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.jobs.blacklist_table import (
    get_blacklist_table,
    read_current_blacklist,
    split_edits_into_batches,
    merge_edits,
    seed_blacklist,
)
from viewcrest.plans.blacklist import (
    entry_impact,
    blacklist_periods,
    report_as_of_hour,
    find_unlisted_title_variants,
)
from viewcrest.queries.shared_sql import (
    EDITED_BLACKLIST_CTE,
    RANKING_ORDER,
    PAGE_STATES_CTE,
)
from viewcrest.sources.tables import read_tables, read_views_and_blacklist
from viewcrest.storage import create_scratch_path


def blacklist_merge_edits(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge the edit log into the blacklist table in batches and return the current blacklist."""
    blacklist, edits = read_tables(spark, data_dir, "blacklist", "blacklist_edits")
    table = get_blacklist_table(spark, create_scratch_path(spark, "blacklist"))
    seed_blacklist(table, blacklist)
    for batch in split_edits_into_batches(edits, num_batches):
        merge_edits(table, batch)
    return read_current_blacklist(table)


BLACKLIST_MERGE_EDITS_SQL = f"""
WITH {EDITED_BLACKLIST_CTE}
SELECT * FROM edited
"""


def blacklist_listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of report hours during which each page was blacklisted."""
    return blacklist_periods(
        *read_tables(spark, data_dir, "blacklist", "blacklist_edits")
    )


BLACKLIST_LISTING_PERIODS_SQL = f"""
WITH {PAGE_STATES_CTE},
hourly AS (
    SELECT domain_code, page_title, listed,
           coalesce(date_trunc('hour', edited_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                    '-infinity') AS since
    FROM states
    QUALIFY 1 = row_number() OVER (
        PARTITION BY domain_code, page_title, since ORDER BY edited_at DESC, edit_id DESC)
),
ended AS (
    SELECT *, (
        SELECT min(since) FROM hourly AS later
        WHERE later.domain_code = h.domain_code AND later.page_title = h.page_title
          AND later.since > h.since AND NOT later.listed
    ) AS listed_until
    FROM hourly AS h WHERE listed
)
SELECT domain_code, page_title, nullif(min(since), '-infinity') AS listed_from, listed_until
FROM ended GROUP BY ALL
"""


def report_with_blacklist_as_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using each hour's point-in-time blacklist, unaffected by later edits."""
    tables = read_tables(spark, data_dir, "page_views", "blacklist", "blacklist_edits")
    return report_as_of_hour(*tables).drop("place")


REPORT_WITH_BLACKLIST_AS_OF_HOUR_SQL = f"""
WITH {PAGE_STATES_CTE},
banned AS (
    SELECT view_hour, domain_code, page_title
    FROM page_views JOIN states USING (domain_code, page_title)
    WHERE edited_at IS NULL OR edited_at <= view_hour
    GROUP BY ALL HAVING first(listed ORDER BY edited_at DESC NULLS LAST, edit_id DESC)
)
SELECT view_hour, domain_code, page_title, count_views
FROM page_views ANTI JOIN banned USING (view_hour, domain_code, page_title)
QUALIFY row_number() OVER (PARTITION BY view_hour, domain_code ORDER BY {RANKING_ORDER}) <= 25
"""


def blacklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, views and top-25 rows removed by each blacklist entry."""
    return entry_impact(*read_views_and_blacklist(spark, data_dir))


BLACKLIST_IMPACT_SQL = f"""
WITH entries AS (
    SELECT domain_code, page_title, count(*) AS times_listed FROM blacklist
    WHERE domain_code IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY view_hour, domain_code ORDER BY {RANKING_ORDER}) AS place
    FROM page_views
)
SELECT domain_code, page_title, times_listed, count(place) AS rows_removed,
       coalesce(sum(count_views), 0)::BIGINT AS views_removed,
       count(*) FILTER (place <= 25) AS top_rows_removed
FROM entries LEFT JOIN ranked USING (domain_code, page_title) GROUP BY ALL
"""


def blacklist_spelling_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewed pages that fail to match the blacklist only because of their title encoding."""
    return find_unlisted_title_variants(*read_views_and_blacklist(spark, data_dir))
