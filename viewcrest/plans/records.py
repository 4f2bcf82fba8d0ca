"""Common filters and aggregations over page view records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count_if, expr

from viewcrest.functions.aggregates import total
from viewcrest.functions.hours import HOURS_PER_DAY, day_of, hour_key, hours_interval
from viewcrest.operators.exclusion import exclude_blacklisted
from viewcrest.operators.joins import join_lookup
from viewcrest.schemas import RANKING_KEY, PAGE_KEY, VIEW_COLUMNS
from viewcrest.storage import materialize

# Delay between the start of an hour and the scheduled run that reports on it.
REPORT_DELAY_HOURS = HOURS_PER_DAY


def has_page_key() -> Column:
    """Check whether a record has both a domain and a title."""
    return col("domain_code").isNotNull() & col("page_title").isNotNull()


def is_countable() -> Column:
    """Check whether a record counts as page traffic: it has a page key and a positive count."""
    return has_page_key() & (col("count_views") > 0)


def is_invalid() -> Column:
    """Check whether a record has a null domain or count. A null title alone is allowed."""
    return col("domain_code").isNull() | col("count_views").isNull()


def is_late() -> Column:
    """Check whether a record arrived after the scheduled run for its hour."""
    return col("arrived_at") > col("view_hour") + hours_interval(REPORT_DELAY_HOURS)


def view_day() -> Column:
    """Return the calendar day of a record's `view_hour`."""
    return day_of(col("view_hour")).alias("view_day")


def hour_partition_key() -> Column:
    """Format `view_hour` as the `datetime` partition key of stored reports."""
    return hour_key(col("view_hour")).alias("datetime")


def filter_countable(records: DataFrame) -> DataFrame:
    """Keep the records that have a page key and a positive count."""
    return records.filter(is_countable())


def filter_records_by_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Semi-join records to `pages`, materializing the page keys so they are computed only once."""
    page_keys = materialize(pages.select(*PAGE_KEY).distinct(), "pages")
    return join_lookup(records, page_keys, PAGE_KEY, "left_semi")


def hourly_domain_totals(records: DataFrame) -> DataFrame:
    """Total the countable `views` and `records` per hour and domain, keeping groups with none."""
    return records.groupBy(*RANKING_KEY).agg(
        total("count_views", is_countable()).alias("views"),
        count_if(is_countable()).alias("records"),
    )


def page_totals(records: DataFrame, *period_cols: Column | str) -> DataFrame:
    """Sum `views` per page, either over all time or grouped by `period_cols`."""
    return (
        filter_countable(records)
        .groupBy(*period_cols, *PAGE_KEY)
        .agg(F.sum("count_views").alias("views"))
    )


def daily_page_totals(records: DataFrame) -> DataFrame:
    """Sum `views` and count distinct `active_hours` per page and `view_day`."""
    # A bitmask with one bit per hour of the day counts distinct hours without a second shuffle.
    active_hours = bit_count(bit_or(expr("shiftleft(1, hour(view_hour))")))
    return (
        filter_countable(records)
        .groupBy(view_day(), *PAGE_KEY)
        .agg(
            F.sum("count_views").alias("views"),
            active_hours.cast("long").alias("active_hours"),
        )
    )


def allowed_page_totals(
    records: DataFrame, blacklist: DataFrame, *period_cols: Column | str
) -> DataFrame:
    """Return `page_totals` without blacklisted pages. Aggregating first avoids join skew."""
    return exclude_blacklisted(
        page_totals(records, *period_cols), blacklist, hot_keys=False
    )


def latest_deliveries(restatements: DataFrame) -> DataFrame:
    """Return the records of each restated hour's latest delivery, which supersedes earlier ones."""
    latest = restatements.groupBy("view_hour").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    return join_lookup(restatements, latest, latest.columns, "left_semi").select(
        *VIEW_COLUMNS
    )
