"""Common table expressions (CTEs) shared by the DuckDB SQL query definitions."""

RANKING_ORDER = "count_views DESC NULLS LAST, page_title NULLS FIRST"
HOUR_KEY = "strftime(view_hour, '%Y-%m-%d-%H')"

COUNTED_CTE = """counted AS (
    SELECT * FROM page_views
    WHERE domain_code IS NOT NULL AND page_title IS NOT NULL AND count_views > 0
)"""

ALLOWED_CTE = f"""{COUNTED_CTE},
allowed AS (SELECT * FROM counted ANTI JOIN blacklist USING (domain_code, page_title))"""

PAGE_TOTALS_CTE = f"""{ALLOWED_CTE},
page_totals AS (
    SELECT domain_code, page_title, sum(count_views)::BIGINT AS views FROM allowed GROUP BY ALL
)"""

HOUR_SPINE_CTE = """clock AS (
    SELECT unnest(generate_series(min(view_hour), max(view_hour), INTERVAL 1 HOUR)) AS view_hour
    FROM page_views
)"""

LATEST_DELIVERIES_CTE = """newest AS (
    SELECT view_hour, domain_code, page_title, count_views FROM restated_views
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY view_hour)
)"""

PAGE_STATES_CTE = """states AS (
    SELECT domain_code, page_title, edited_at, edit_id, edit_kind = 'add' AS listed
    FROM blacklist_edits
    WHERE edit_kind IN ('add', 'remove') AND domain_code IS NOT NULL AND page_title IS NOT NULL
    UNION
    SELECT domain_code, page_title, NULL, NULL, true FROM blacklist
    WHERE domain_code IS NOT NULL AND page_title IS NOT NULL
)"""

EDITED_BLACKLIST_CTE = f"""{PAGE_STATES_CTE},
edited AS (
    SELECT domain_code, page_title, edit_id AS last_edit_id FROM states
    QUALIFY listed AND 1 = row_number() OVER (
        PARTITION BY domain_code, page_title ORDER BY edited_at DESC NULLS LAST, edit_id DESC)
)"""


def build_report_cte(
    source_table: str, blacklist: str = "blacklist", name: str = "report"
) -> str:
    """Build a CTE called `name` with the hourly report of `source_table` and each row's rank."""
    return f"""{name} AS (
    SELECT view_hour, domain_code, page_title, count_views,
           row_number() OVER (PARTITION BY view_hour, domain_code ORDER BY {RANKING_ORDER})::INT
               AS place
    FROM {source_table} ANTI JOIN {blacklist} USING (domain_code, page_title)
    QUALIFY place <= 25
)"""


def strict_timestamp_sql(expr: str, fmt: str = "%Y-%m-%d-%H") -> str:
    """Build SQL that parses `expr` as a timestamp, or is null unless it matches `fmt` exactly."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    is_exact_match = f"strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0"
    return f"CASE WHEN {is_exact_match} THEN {parsed} END"


REPORT_CTE = build_report_cte("page_views")

RANKS_CTE = f"""{REPORT_CTE},
places AS (
    SELECT view_hour, domain_code, page_title, min(place) AS place FROM report
    WHERE domain_code IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
)"""

DUMP_END_HOUR = strict_timestamp_sql("file_name", "pageviews-%Y%m%d-%H0000.gz")

DUMP_LINES_CTE = f"""lines AS (
    SELECT file_name, {DUMP_END_HOUR} - INTERVAL 1 HOUR AS view_hour,
           replace(line_text, ' ', '') = '' AS blank,
           nullif(split_part(line_text, ' ', 1), '') AS domain_code,
           nullif(split_part(line_text, ' ', 2), '') AS page_title,
           nullif(split_part(line_text, ' ', 3), '') AS count_text,
           CASE WHEN regexp_full_match(count_text, '[+-]?[0-9]+')
                THEN try_cast(count_text AS BIGINT) END AS count_views
    FROM dump_lines WHERE view_hour IS NOT NULL
)"""
