"""The hourly report: the most viewed rows per domain and hour, excluding blacklisted pages.

Rows are ranked without aggregation, so each duplicate row gets its own rank. Null domains form one
group, and null counts sort last. Ties are broken by title in ascending order, which makes the
report independent of input order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, desc_nulls_last

from viewcrest.operators.exclusion import top_n_excluding_blacklisted
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.records import hour_partition_key, has_page_key
from viewcrest.schemas import DOMAIN_HOUR_KEY, PAGE_KEY, PAGE_VIEW_SCHEMA, VIEW_COLUMNS

TOP_N = 25

_REPORT_SQL_TEMPLATE = """\
SELECT view_hour, domain_code, page_title, count_views
FROM (
    SELECT v.view_hour, v.domain_code, v.page_title, v.count_views,
           row_number() OVER (
               PARTITION BY v.domain_code, v.view_hour
               ORDER BY v.count_views DESC NULLS LAST, v.page_title ASC NULLS FIRST
           ) AS place
    FROM {page_views} AS v
    WHERE NOT EXISTS (
        SELECT 1 FROM {blacklist} AS b
        WHERE b.domain_code = v.domain_code AND b.page_title = v.page_title
    )
) AS ranked
WHERE place <= {top_n:d}"""


def ranking_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order for ranking rows within a domain."""
    return [
        desc_nulls_last("count_views"),
        asc_nulls_first("page_title"),
        *map(asc, tie_breakers),
    ]


def file_order() -> list[Column]:
    """Return the sort order within an output file: by domain, then by `ranking_order`."""
    return [asc_nulls_first("domain_code"), *ranking_order()]


def hourly_report(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the report rows for all hours in `records`, with their rank in `place`."""
    page_views = records.select(*VIEW_COLUMNS)
    return top_n_excluding_blacklisted(
        page_views,
        blacklist,
        DOMAIN_HOUR_KEY,
        ranking_order(),
        top_n,
        score="count_views",
    )


def summed_hourly_report(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Build a variant of the report that sums views per page and hour before ranking."""
    hourly_totals = records.groupBy("view_hour", *PAGE_KEY).agg(
        F.sum("count_views").alias("count_views")
    )
    return hourly_report(hourly_totals, blacklist, top_n)


def build_report_sql(
    page_views_table: str = "page_views",
    blacklist: str = "blacklist",
    top_n: int = TOP_N,
) -> str:
    """Return the report as a single standard SQL query over the two named tables."""
    return _REPORT_SQL_TEMPLATE.format(
        page_views=page_views_table, blacklist=blacklist, top_n=top_n
    )


def to_storage_format(report: DataFrame) -> DataFrame:
    """Project report rows to the storage schema: keyed by a `datetime` string, without `place`."""
    return report.select(hour_partition_key(), *PAGE_VIEW_SCHEMA.names)


def best_page_ranks(report: DataFrame) -> DataFrame:
    """Return each page's best `place` for every hour in which it appears in the report."""
    keyed_rows = report.filter(has_page_key())
    return keyed_rows.groupBy("view_hour", *PAGE_KEY).agg(F.min("place").alias("place"))


def all_time_top_counts(records: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each domain's highest hourly counts of all time, without applying the blacklist."""
    page_views = records.select(*VIEW_COLUMNS)
    order = ranking_order("view_hour")
    ranked = top_n_per_group(page_views, ["domain_code"], order, top_n)
    return ranked.select(
        "domain_code", "place", "page_title", "view_hour", "count_views"
    )
