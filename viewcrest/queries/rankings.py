"""Top-N rankings by aggregated views, and analyses of hourly ranking history."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.plans import list_history, rankings, sliding
from viewcrest.plans.report import hourly_report
from viewcrest.queries.shared_sql import (
    ALLOWED_CTE,
    HOUR_SPINE_CTE,
    RANKS_CTE,
    REPORT_CTE,
)
from viewcrest.sources.tables import read_views_and_blacklist


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most viewed pages per domain and day."""
    return rankings.top_pages_by_day(*read_views_and_blacklist(spark, data_dir))


DAILY_TOP_PAGES_SQL = f"""
WITH {ALLOWED_CTE}
SELECT view_hour::DATE AS view_day, domain_code,
       row_number() OVER (
           PARTITION BY view_day, domain_code ORDER BY sum(count_views) DESC, page_title
       )::INT AS place,
       page_title, sum(count_views)::BIGINT AS views, count(DISTINCT view_hour) AS active_hours
FROM allowed GROUP BY view_day, domain_code, page_title QUALIFY place <= 25
"""


def rolling_day_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most viewed pages per domain over a 24-hour window that slides hourly."""
    return sliding.sliding_top_pages(*read_views_and_blacklist(spark, data_dir))


ROLLING_DAY_TOP_PAGES_SQL = f"""
WITH {ALLOWED_CTE}, {HOUR_SPINE_CTE}
SELECT clock.view_hour AS last_hour, domain_code,
       row_number() OVER (
           PARTITION BY last_hour, domain_code ORDER BY sum(count_views) DESC, page_title
       )::INT AS place,
       page_title, sum(count_views)::BIGINT AS views
FROM clock JOIN allowed
  ON allowed.view_hour BETWEEN clock.view_hour - INTERVAL 23 HOUR AND clock.view_hour
GROUP BY last_hour, domain_code, page_title QUALIFY place <= 25
"""


def site_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most viewed titles per site and hour, combining desktop and mobile."""
    return rankings.top_titles_by_site(*read_views_and_blacklist(spark, data_dir))


SITE_TOP_PAGES_SQL = f"""
WITH {ALLOWED_CTE},
sited AS (
    SELECT *, string_split(domain_code, '.') AS pieces, pieces[2] = 'm' AS mobile,
           if(mobile, array_to_string(pieces[:1] || pieces[3:], '.'), domain_code) AS site
    FROM allowed
)
SELECT view_hour, site,
       row_number() OVER (
           PARTITION BY view_hour, site ORDER BY sum(count_views) DESC, page_title
       )::INT AS place,
       page_title, sum(count_views)::BIGINT AS views,
       sum(if(mobile, count_views, 0))::BIGINT AS mobile_views
FROM sited GROUP BY view_hour, site, page_title QUALIFY place <= 25
"""


def global_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most viewed titles per hour across domains, with each title's top domain."""
    return rankings.top_titles_across_domains(
        *read_views_and_blacklist(spark, data_dir)
    )


GLOBAL_TOP_TITLES_SQL = f"""
WITH {ALLOWED_CTE},
pages AS (
    SELECT view_hour, page_title, domain_code, sum(count_views) AS n FROM allowed GROUP BY ALL
)
SELECT view_hour,
       row_number() OVER (PARTITION BY view_hour ORDER BY sum(n) DESC, page_title)::INT AS place,
       page_title, sum(n)::BIGINT AS views, count(*) AS domain_count,
       first(domain_code ORDER BY n DESC, domain_code) AS top_domain
FROM pages GROUP BY view_hour, page_title QUALIFY place <= 25
"""


def decoded_title_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most viewed decoded titles per domain, combining encoding variants."""
    return rankings.top_normalized_titles(*read_views_and_blacklist(spark, data_dir))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 pages per domain and day with the largest day-over-day increase in views."""
    return rankings.top_pages_by_growth(*read_views_and_blacklist(spark, data_dir))


TRENDING_PAGES_SQL = f"""
WITH {ALLOWED_CTE},
days AS (
    SELECT view_hour::DATE AS view_day, domain_code, page_title, sum(count_views)::BIGINT AS views
    FROM allowed GROUP BY ALL
),
shifted AS (SELECT view_day + 1 AS view_day, domain_code, page_title, views AS earlier FROM days),
gains AS (
    SELECT *, coalesce(earlier, 0) AS previous_views, views - previous_views AS gain
    FROM days LEFT JOIN shifted USING (view_day, domain_code, page_title)
)
SELECT view_day, domain_code,
       row_number() OVER (PARTITION BY view_day, domain_code ORDER BY gain DESC, page_title)::INT
           AS place,
       page_title, views, previous_views, gain
FROM gains WHERE gain > 0 AND view_day > (SELECT min(view_hour)::DATE FROM page_views)
QUALIFY place <= 25
"""


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's hour-over-hour rank change as new, dropped, up, down or same."""
    return list_history.hourly_rank_changes(*read_views_and_blacklist(spark, data_dir))


RANK_MOVEMENTS_SQL = f"""
WITH {RANKS_CTE},
earlier AS (
    SELECT view_hour + INTERVAL 1 HOUR AS view_hour, domain_code, page_title,
           place AS previous_place
    FROM places
)
SELECT view_hour, domain_code, page_title, place, previous_place,
       CASE WHEN previous_place IS NULL THEN 'new' WHEN place IS NULL THEN 'dropped'
            WHEN place < previous_place THEN 'up' WHEN place > previous_place THEN 'down'
            ELSE 'same' END AS movement
FROM places FULL JOIN earlier USING (view_hour, domain_code, page_title)
WHERE view_hour IN (SELECT view_hour FROM page_views)
  AND view_hour - INTERVAL 1 HOUR IN (SELECT view_hour FROM page_views)
"""


def top_list_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's number of ranked hours, best rank and longest consecutive streak."""
    return list_history.listing_streaks(
        hourly_report(*read_views_and_blacklist(spark, data_dir))
    )


TOP_LIST_STREAKS_SQL = f"""
WITH {RANKS_CTE},
openings AS (
    SELECT *, lag(view_hour) OVER (PARTITION BY domain_code, page_title ORDER BY view_hour)
              IS DISTINCT FROM view_hour - INTERVAL 1 HOUR AS opens
    FROM places
),
running AS (
    SELECT *, max(view_hour) FILTER (opens) OVER (
        PARTITION BY domain_code, page_title ORDER BY view_hour) AS since
    FROM openings
)
SELECT domain_code, page_title, count(*) AS hours_listed, min(place) AS best_place,
       max(date_diff('hour', since, view_hour)) + 1 AS longest_streak,
       first(since ORDER BY date_diff('hour', since, view_hour) DESC, since) AS streak_start
FROM running GROUP BY ALL
"""


def top_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25's share of traffic and cutoff view count per domain and hour."""
    return list_history.top_n_coverage(*read_views_and_blacklist(spark, data_dir))


TOP_LIST_COVERAGE_SQL = f"""
WITH {REPORT_CTE},
traffic AS (
    SELECT view_hour, domain_code, sum(greatest(count_views, 0))::BIGINT AS all_views,
           sum(if(banned, greatest(count_views, 0), 0))::BIGINT AS blacklisted_views
    FROM page_views
    LEFT JOIN (SELECT DISTINCT *, true AS banned FROM blacklist) USING (domain_code, page_title)
    GROUP BY ALL
)
SELECT t.view_hour, t.domain_code, all_views, blacklisted_views,
       sum(greatest(count_views, 0))::BIGINT AS listed_views,
       listed_views / nullif(all_views - blacklisted_views, 0) AS listed_share,
       max(count_views) FILTER (place = 25) AS cutoff_views
FROM traffic AS t
LEFT JOIN report AS r
  ON r.view_hour = t.view_hour AND r.domain_code IS NOT DISTINCT FROM t.domain_code
GROUP BY t.view_hour, t.domain_code, all_views, blacklisted_views
"""


def daily_top_recall_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of daily rankings derived from hourly reports against exact rankings."""
    return list_history.daily_recall(*read_views_and_blacklist(spark, data_dir))


DAILY_TOP_RECALL_FROM_REPORT_SQL = f"""
WITH {REPORT_CTE},
truth AS ({DAILY_TOP_PAGES_SQL}),
cheap AS (
    SELECT view_hour::DATE AS view_day, domain_code, page_title,
           row_number() OVER (
               PARTITION BY view_day, domain_code ORDER BY sum(count_views) DESC, page_title
           ) AS cheap_place
    FROM report WHERE page_title IS NOT NULL AND count_views > 0
    GROUP BY view_day, domain_code, page_title QUALIFY cheap_place <= 25
)
SELECT view_day, domain_code, count(*) AS true_pages, count(cheap_place) AS found_pages,
       count(*) FILTER (place = cheap_place) AS same_place_pages
FROM truth LEFT JOIN cheap USING (view_day, domain_code, page_title) GROUP BY ALL
"""
