"""Top-N rankings of aggregated views: by day, by site, by title and by growth.

Unlike the hourly report, these sum each page's records and use only records with a non-null page
key and a positive count. Ties are broken by title in ascending order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    struct,
    unix_date,
)

from viewcrest.functions.aggregates import total
from viewcrest.functions.domains import is_mobile, site_of
from viewcrest.functions.hours import day_of
from viewcrest.functions.titles import decode_title
from viewcrest.operators.exclusion import (
    exclude_blacklisted,
    blacklisted_pages,
    top_n_excluding_blacklisted,
)
from viewcrest.operators.joins import join_lookup
from viewcrest.operators.ranges import first_hour
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.records import (
    filter_countable,
    daily_page_totals,
    page_totals,
    allowed_page_totals,
    view_day,
)
from viewcrest.plans.report import TOP_N
from viewcrest.schemas import BY_PAGE, PAGE_KEY
from viewcrest.storage import materialize


def top_n_by_views(totals: DataFrame, *keys: str, top_n: int = TOP_N) -> DataFrame:
    """Return the top N titles by `views` in each group, with their rank in `place`."""
    return top_n_per_group(totals, keys, [desc("views"), asc("page_title")], top_n)


def top_pages_by_day(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the most viewed pages per domain and day, with their number of active hours."""
    keys = ["domain_code", "view_day"]
    order = [desc("views"), asc("page_title")]
    ranked = top_n_excluding_blacklisted(
        daily_page_totals(records), blacklist, keys, order, top_n
    )
    return ranked.select(
        "view_day", "domain_code", "place", "page_title", "views", "active_hours"
    )


def top_titles_by_site(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the most viewed titles per site and hour, combining desktop and mobile views."""
    domain_code = col("domain_code")
    totals = (
        exclude_blacklisted(filter_countable(records), blacklist)
        .groupBy("view_hour", site_of(domain_code).alias("site"), "page_title")
        .agg(
            F.sum("count_views").alias("views"),
            total("count_views", is_mobile(domain_code)).alias("mobile_views"),
        )
    )
    ranked = top_n_by_views(totals, "site", "view_hour", top_n=top_n)
    return ranked.select(
        "view_hour", "site", "place", "page_title", "views", "mobile_views"
    )


def top_titles_across_domains(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each hour's most viewed titles across all domains, with each title's top domain.

    The per-domain breakdown is computed only for the top titles, which costs a second scan but
    avoids a second shuffle of all records.
    """
    keys = ["view_hour", "page_title"]
    views = F.sum("count_views").alias("views")
    totals = (
        exclude_blacklisted(filter_countable(records), blacklist)
        .groupBy(*keys)
        .agg(views)
    )
    top_titles = top_n_by_views(totals, "view_hour", top_n=top_n).select(*keys, "place")
    top_title_records = join_lookup(
        records, materialize(top_titles, "top-titles"), keys, "inner"
    )
    domain_totals = allowed_page_totals(
        top_title_records, blacklist, "view_hour", "place"
    )
    return domain_totals.groupBy("view_hour", "place", "page_title").agg(
        F.sum("views").alias("views"),
        count("*").alias("domain_count"),
        min_by("domain_code", struct(-col("views"), "domain_code")).alias("top_domain"),
    )


def top_normalized_titles(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each domain's most viewed titles, aggregating and blacklisting by decoded title."""
    decoded_title = decode_title(col("page_title"))
    totals = (
        page_totals(records)
        .withColumn("page_title", decoded_title)
        .groupBy(*PAGE_KEY)
        .agg(F.sum("views").alias("views"), count("*").alias("spellings"))
    )
    decoded_blacklist = materialize(
        blacklisted_pages(blacklist).withColumn("page_title", decoded_title), "banned"
    )
    ranked = top_n_by_views(
        exclude_blacklisted(totals, decoded_blacklist, hot_keys=False),
        "domain_code",
        top_n=top_n,
    )
    return ranked.select(
        "domain_code",
        "place",
        col("page_title").alias("decoded_title"),
        "views",
        "spellings",
    )


def top_pages_by_growth(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each domain's pages with the largest day-over-day increase in views."""
    day = col("view_day")
    previous_day_window = (
        Window.partitionBy(*BY_PAGE).orderBy(unix_date(day)).rangeBetween(-1, -1)
    )
    gains = (
        allowed_page_totals(records, blacklist, view_day())
        .withColumn(
            "previous_views", coalesce(F.sum("views").over(previous_day_window), lit(0))
        )
        .withColumn("gain", col("views") - col("previous_views"))
        .filter((col("gain") > 0) & (day > day_of(first_hour(records))))
    )
    order = [desc("gain"), asc("page_title")]
    ranked = top_n_per_group(gains, ["domain_code", "view_day"], order, top_n)
    return ranked.select(
        day, "domain_code", "place", "page_title", "views", "previous_views", "gain"
    )
