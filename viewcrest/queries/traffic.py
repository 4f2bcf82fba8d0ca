"""Traffic queries by time, domain and namespace, and the distribution of views across pages."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.jobs.landing import (
    compact_days,
    get_daily_series_table,
    get_page_sketch_table,
    write_daily_sketches,
)
from viewcrest.plans import popularity, summaries, traffic
from viewcrest.queries.shared_sql import (
    ALLOWED_CTE,
    HOUR_SPINE_CTE,
    COUNTED_CTE,
    PAGE_TOTALS_CTE,
)
from viewcrest.sources.tables import read_table, read_views_and_blacklist
from viewcrest.storage import create_scratch_path


def domain_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly views per domain, with a 24-hour lag and rolling 24-hour sum."""
    return traffic.domain_series(read_table(spark, data_dir, "page_views"))


DOMAIN_HOURLY_TRAFFIC_SQL = f"""
WITH {COUNTED_CTE}, {HOUR_SPINE_CTE},
slots AS (
    SELECT domain_code, unnest((SELECT list(view_hour) FROM clock)) AS view_hour
    FROM (SELECT DISTINCT domain_code FROM counted)
),
series AS (
    SELECT domain_code, view_hour, coalesce(sum(count_views), 0)::BIGINT AS views,
           count(DISTINCT page_title) AS page_count
    FROM slots LEFT JOIN counted USING (domain_code, view_hour) GROUP BY ALL
)
SELECT *, lag(views, 24) OVER (PARTITION BY domain_code ORDER BY view_hour) AS day_before_views,
       sum(views) OVER (PARTITION BY domain_code ORDER BY view_hour ROWS 23 PRECEDING)::BIGINT
           AS last_day_views
FROM series
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily views by language, sister project and access method, with subtotals."""
    return traffic.daily_subtotals(read_table(spark, data_dir, "page_views"))


TRAFFIC_ROLLUP_SQL = f"""
WITH {COUNTED_CTE},
parts AS (
    SELECT *, view_hour::DATE AS view_day, string_split(domain_code, '.') AS pieces,
           pieces[1] AS language, if(pieces[2] = 'm', 'mobile', 'desktop') AS access,
           coalesce(array_to_string(pieces[if(access = 'mobile', 3, 2):], '.'), '') AS project
    FROM counted
)
SELECT view_day, (3 - bit_count(grouping(language, project, access)))::INT AS depth,
       language, project, access,
       sum(count_views)::BIGINT AS views, count(DISTINCT page_title) AS title_count
FROM parts GROUP BY view_day, ROLLUP (language, project, access)
"""


def page_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the long-term table of each page's 24 hourly counts per day."""
    table = get_daily_series_table(spark, create_scratch_path(spark, "daily-series"))
    compact_days(table, read_table(spark, data_dir, "page_views"))
    return table.read()


PAGE_DAILY_SERIES_SQL = f"""
WITH {COUNTED_CTE},
days AS (
    SELECT view_hour::DATE AS view_day, domain_code, page_title, sum(count_views)::BIGINT AS views,
           [{", ".join(f"sum(if(hour(view_hour) = {h}, count_views, 0))" for h in range(24))}]
               ::BIGINT[] AS hourly_views
    FROM counted GROUP BY ALL
)
SELECT view_day, domain_code, page_title, views,
       (list_position(hourly_views, list_max(hourly_views)) - 1)::INT AS peak_hour, hourly_views
FROM days
"""


def page_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a page had at least 50 views and five times its trailing 24-hour mean."""
    return traffic.detect_spikes(*read_views_and_blacklist(spark, data_dir))


PAGE_VIEW_SPIKES_SQL = f"""
WITH {ALLOWED_CTE},
hours AS (
    SELECT domain_code, page_title, view_hour, sum(count_views) AS n,
           coalesce(sum(sum(count_views)) OVER (
               PARTITION BY domain_code, page_title ORDER BY view_hour
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
           ), 0) AS earlier
    FROM allowed GROUP BY domain_code, page_title, view_hour
)
SELECT domain_code, page_title, view_hour, n::BIGINT AS views, earlier / 24 AS baseline
FROM hours
WHERE n >= 50 AND 24 * n >= 5 * earlier
  AND view_hour >= (SELECT min(view_hour) FROM page_views) + INTERVAL 24 HOUR
"""


def namespace_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and blacklisted views by domain and title namespace."""
    return traffic.traffic_by_namespace(*read_views_and_blacklist(spark, data_dir))


NAMESPACE_TRAFFIC_SQL = f"""
WITH {COUNTED_CTE},
pages AS (
    SELECT domain_code, page_title, instr(page_title, ':') AS colon, banned, sum(count_views) AS n
    FROM counted
    LEFT JOIN (SELECT DISTINCT *, true AS banned FROM blacklist) USING (domain_code, page_title)
    GROUP BY ALL
)
SELECT domain_code,
       if(colon = 0 OR substr(page_title, colon + 1, 1) = '_', '', split_part(page_title, ':', 1))
           AS namespace,
       count(*) AS page_count, sum(n)::BIGINT AS views,
       sum(if(banned, n, 0))::BIGINT AS blacklisted_views,
       first(page_title ORDER BY n DESC, page_title) FILTER (banned IS NULL) AS top_unlisted_title
FROM pages GROUP BY ALL
"""


def domain_view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view concentration metrics per domain, including the Gini coefficient."""
    return popularity.view_concentration(*read_views_and_blacklist(spark, data_dir))


DOMAIN_VIEW_CONCENTRATION_SQL = f"""
WITH {PAGE_TOTALS_CTE},
ranked AS (
    SELECT domain_code, views::HUGEINT AS x,
           row_number() OVER (PARTITION BY domain_code ORDER BY views, page_title) AS i,
           sum(views) OVER (PARTITION BY domain_code ORDER BY views DESC, page_title DESC)
               AS reached,
           count(*) OVER (PARTITION BY domain_code) AS n,
           sum(views) OVER (PARTITION BY domain_code) AS whole
    FROM page_totals
)
SELECT domain_code, n AS page_count, whole::BIGINT AS views,
       1 + count(*) FILTER (2 * reached < whole) AS pages_for_half,
       1 + count(*) FILTER (10 * reached < 9 * whole) AS pages_for_90,
       (max(x) FILTER (i = (n + 1) // 2))::BIGINT AS median_views,
       sum((2 * i - n - 1) * x) / (n * whole) AS gini
FROM ranked GROUP BY domain_code, n, whole
"""


def popularity_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to page views against rank for each domain."""
    return popularity.power_law_fit(*read_views_and_blacklist(spark, data_dir))


POPULARITY_POWER_LAW_FIT_SQL = f"""
WITH {PAGE_TOTALS_CTE},
points AS (
    SELECT domain_code, views, ln(views) AS y,
           ln(row_number() OVER (PARTITION BY domain_code ORDER BY views DESC)) AS x
    FROM page_totals
)
SELECT domain_code, count(*) AS page_count, -regr_slope(y, x) AS exponent,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM points GROUP BY domain_code HAVING count(*) >= 10 AND min(views) < max(views)
"""


def domain_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of viewed titles for each pair of domains that share any."""
    return popularity.title_overlap(*read_views_and_blacklist(spark, data_dir))


DOMAIN_TITLE_OVERLAP_SQL = f"""
WITH {PAGE_TOTALS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY domain_code) AS titles FROM page_totals)
SELECT a.domain_code AS domain_a, b.domain_code AS domain_b, count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.page_title = b.page_title AND a.domain_code < b.domain_code
GROUP BY domain_a, domain_b, a.titles, b.titles
"""


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's distinct pages per day and overall from stored daily sketches."""
    table = get_page_sketch_table(spark, create_scratch_path(spark, "page-sketches"))
    write_daily_sketches(table, read_table(spark, data_dir, "page_views"))
    return summaries.distinct_pages(table.read())


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages (at least 1% of domain views) using a fixed number of counters."""
    return summaries.find_heavy_hitter_pages(*read_views_and_blacklist(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of hourly view counts per domain and day."""
    return summaries.count_percentiles(read_table(spark, data_dir, "page_views"))


APPROX_VIEW_QUANTILES_SQL = """
WITH days AS (
    SELECT domain_code, view_hour::DATE AS view_day, list_sort(list(count_views)) AS counts
    FROM page_views WHERE domain_code IS NOT NULL AND count_views IS NOT NULL GROUP BY ALL
)
SELECT domain_code, view_day, percentile, len(counts) AS row_count,
       counts[(len(counts) * percentile + 99) // 100] AS estimated_views
FROM (SELECT *, unnest([50, 90, 99]) AS percentile FROM days)
"""
