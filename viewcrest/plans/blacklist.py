"""Blacklist history, impact and coverage analyses.

A page's state comes from its latest edit, ordered by timestamp and then ID. A page with no edits is
blacklisted if it is in the initial blacklist. Edits with an unknown kind or no page key are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lag,
    lead,
    lit,
    struct,
    when,
)

from viewcrest.functions.aggregates import total
from viewcrest.functions.hours import hours_interval, start_of_hour
from viewcrest.functions.titles import decode_title
from viewcrest.operators.exclusion import (
    blacklisted_pages,
    keep_blacklisted,
    top_n_excluding_blacklisted,
)
from viewcrest.operators.joins import join_lookup
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.records import has_page_key, allowed_page_totals
from viewcrest.plans.report import TOP_N, ranking_order
from viewcrest.schemas import (
    DOMAIN_HOUR_KEY,
    BY_PAGE,
    COUNT,
    PAGE_KEY,
    TIME,
    VIEW_COLUMNS,
)


def initial_states(blacklist: DataFrame) -> DataFrame:
    """Convert the initial blacklist to page states that any edit overrides."""
    return blacklist.filter(has_page_key()).select(
        *PAGE_KEY,
        lit(None).cast(TIME).alias("edited_at"),
        lit(None).cast(COUNT).alias("edit_id"),
        lit(True).alias("listed"),
    )


def edit_states(edits: DataFrame) -> DataFrame:
    """Convert each valid edit to the page state it produces."""
    edit_kind = col("edit_kind")
    return edits.filter(edit_kind.isin("add", "remove") & has_page_key()).select(
        *PAGE_KEY, "edited_at", "edit_id", (edit_kind == "add").alias("listed")
    )


def deciding_states(states_df: DataFrame, *periods: str) -> DataFrame:
    """Return the latest state of each page, optionally also grouped by the `periods` columns."""
    latest_state = F.max(struct("edited_at", "edit_id", "listed")).alias("last")
    return (
        states_df.groupBy(*PAGE_KEY, *periods)
        .agg(latest_state)
        .select(*PAGE_KEY, *periods, "last.*")
    )


def currently_blacklisted(states_df: DataFrame) -> DataFrame:
    """Return the blacklisted pages and their `last_edit_id`, given each page's latest state."""
    return states_df.filter("listed").select(
        *PAGE_KEY, col("edit_id").alias("last_edit_id")
    )


def apply_blacklist_edits(blacklist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the pages that are blacklisted after applying all `edits`."""
    return currently_blacklisted(
        deciding_states(initial_states(blacklist).unionByName(edit_states(edits)))
    )


def blacklist_periods(blacklist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each page's blacklist validity intervals, based on its state at the start of each hour.

    An interval runs from `listed_from` (inclusive; null if blacklisted initially) to `listed_until`
    (exclusive; null if still blacklisted). Edits are first deduplicated to the latest per page and
    hour, which bounds the window size for heavily edited pages.
    """
    edited_at = col("edited_at")
    edit_hour = start_of_hour(edited_at)
    effective_hour = when(edit_hour == edited_at, edit_hour).otherwise(
        edit_hour + hours_interval(1)
    )
    states_df = initial_states(blacklist).unionByName(edit_states(edits))
    hourly_states_df = deciding_states(
        states_df.withColumn("listed_from", effective_hour), "listed_from"
    )

    window = Window.partitionBy(*BY_PAGE).orderBy(asc_nulls_first("listed_from"))
    transitions_df = hourly_states_df.withColumn(
        "before", lag("listed", default=False).over(window)
    ).filter(col("listed") != col("before"))
    return (
        transitions_df.withColumn("listed_until", lead("listed_from").over(window))
        .filter("listed")
        .select(*PAGE_KEY, "listed_from", "listed_until")
    )


def report_as_of_hour(
    records: DataFrame, blacklist: DataFrame, edits: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Build the report using a point-in-time join to the blacklist as of the start of each hour."""
    hour = col("view_hour")
    has_started = col("listed_from").isNull() | (col("listed_from") <= hour)
    not_expired = col("listed_until").isNull() | (hour < col("listed_until"))
    return top_n_excluding_blacklisted(
        records.select(*VIEW_COLUMNS),
        blacklist_periods(blacklist, edits),
        DOMAIN_HOUR_KEY,
        ranking_order(),
        top_n,
        applies=has_started & not_expired,
        score="count_views",
    )


def entry_impact(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Count the rows, views and top-N rows removed by each blacklisted page.

    Entries that match no traffic have zero for all three metrics.
    """
    views_df = records.select(*VIEW_COLUMNS)
    row_count = count("*")
    entries_df = (
        blacklist.filter(has_page_key())
        .groupBy(*PAGE_KEY)
        .agg(row_count.alias("times_listed"))
    )
    page_totals_df = views_df.groupBy(*PAGE_KEY).agg(
        row_count.alias("rows_removed"), total("count_views").alias("views_removed")
    )
    unfiltered_top_df = top_n_per_group(
        views_df, DOMAIN_HOUR_KEY, ranking_order(), top_n
    )
    top_counts_df = unfiltered_top_df.groupBy(*PAGE_KEY).agg(
        row_count.alias("top_rows_removed")
    )
    return (
        entries_df.join(
            keep_blacklisted(page_totals_df, blacklist, hot_keys=False),
            list(PAGE_KEY),
            "left",
        )
        .join(
            keep_blacklisted(top_counts_df, blacklist, hot_keys=False),
            list(PAGE_KEY),
            "left",
        )
        .fillna(0)
    )


def find_unlisted_title_variants(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find non-blacklisted pages whose decoded title matches a blacklisted one in the same domain."""
    decoded_title = decode_title(col("page_title"))
    entries_df = (
        blacklisted_pages(blacklist)
        .withColumn("decoded_title", decoded_title)
        .groupBy("domain_code", "decoded_title")
        .agg(F.min("page_title").alias("listed_title"))
    )
    pages_df = allowed_page_totals(records, blacklist).withColumn(
        "decoded_title", decoded_title
    )
    matched_df = join_lookup(
        pages_df, entries_df, ["domain_code", "decoded_title"], "inner", hot_keys=False
    )
    return matched_df.select(*PAGE_KEY, "decoded_title", "listed_title", "views")
