"""Incremental tables that are updated by merging batches of newly arrived records.

A record may arrive days after its hour. Each `merge_` function treats `records` as one batch with
the given `batch_id` or, without an id, as one batch per arrival day `before` a date; see
`find_pending_batches`. It returns the merged batch ids. Merges are idempotent: each id is applied
exactly once, even if it is resubmitted or an earlier run was interrupted.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, struct, xxhash64

from viewcrest.functions.hours import to_epoch_hour
from viewcrest.jobs.arrivals import find_pending_batches
from viewcrest.operators.exclusion import blacklisted_pages
from viewcrest.operators.joins import Lookup
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.records import filter_countable, hour_partition_key, has_page_key
from viewcrest.plans.report import TOP_N, file_order, ranking_order
from viewcrest.schemas import (
    INGESTED_VIEW_SCHEMA,
    DOMAIN_HOUR_KEY,
    COUNT,
    RANKING_KEY,
    PAGE_SCHEMA,
    PAGE_KEY,
    TEXT,
    TIME,
    extend_schema,
)
from viewcrest.sinks.layers import LayeredTable
from viewcrest.sinks.table import PartitionedTable
from viewcrest.storage import cached

_PAGE_TOTALS_SCHEMA = extend_schema(
    PAGE_SCHEMA,
    total_views=COUNT,
    row_count=COUNT,
    first_hour=TIME,
    last_hour=TIME,
    peak_views=COUNT,
)


def get_running_report_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the report table that includes each row's arrival time, partitioned by hour."""
    return PartitionedTable(
        spark,
        location,
        extend_schema(INGESTED_VIEW_SCHEMA, datetime=TEXT),
        "datetime",
        derived_from=hour_partition_key(),
        order=["view_hour", *file_order()],
        single_files=True,
    )


def merge_report_rows(
    table: PartitionedTable,
    records: DataFrame,
    batch_id: str | None = None,
    *,
    blacklist: DataFrame,
    before: date | None = None,
    top_n: int = TOP_N,
) -> list[str]:
    """Merge each batch into the stored top N rows of its hours, breaking ties by earliest arrival.

    Rows are never summed, so a row that drops out of the top N cannot re-enter it. It is therefore
    enough to rank the stored top N rows together with the batch's own top N rows.
    """

    def select_top_n(df: DataFrame, keys: Sequence[str] = DOMAIN_HOUR_KEY) -> DataFrame:
        return top_n_per_group(df, keys, ranking_order("arrived_at"), top_n)

    def rerank(candidates_df: DataFrame) -> DataFrame:
        # A ranking has at most 2 * `top_n` rows here, so the task that writes an hour can rank it.
        return select_top_n(
            repartition_by_keys(candidates_df, "datetime"), ["datetime", *RANKING_KEY]
        )

    # Not re-deriving `datetime` lets the write reuse the ranking's shuffle and sort.
    target_table = replace(table, derived_from=None)
    batches = find_pending_batches(records, table.applied_batches(), batch_id, before)
    with cached(blacklisted_pages(blacklist)) as blacklist_df:
        blacklist_lookup = Lookup(blacklist_df, PAGE_KEY)
        for batch, batch_df in batches:
            top_n_df = select_top_n(
                blacklist_lookup.join(batch_df, "left_anti")
            ).withColumn("datetime", hour_partition_key())
            target_table.merge(top_n_df, rerank, batch)
    return [batch.id for batch, _ in batches]


def get_page_totals_table(spark: SparkSession, location: str) -> LayeredTable:
    """Return the table of all-time totals, with one row per page."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAGE_KEY).agg(
            F.sum("total_views").alias("total_views"),
            F.sum("row_count").alias("row_count"),
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.max("peak_views").alias("peak_views"),
        )

    return LayeredTable(spark, location, _PAGE_TOTALS_SCHEMA, aggregate_totals)


def merge_page_totals(
    table: LayeredTable,
    records: DataFrame,
    batch_id: str | None = None,
    *,
    before: date | None = None,
) -> list[str]:
    """Add each batch to the totals of existing pages and insert new pages."""
    initial_totals = {
        "total_views": col("count_views"),
        "row_count": lit(1),
        "first_hour": col("view_hour"),
        "last_hour": col("view_hour"),
        "peak_views": col("count_views"),
    }
    batches = find_pending_batches(records, table.applied_batches(), batch_id, before)
    for batch, batch_df in batches:
        table.merge(filter_countable(batch_df).withColumns(initial_totals), batch)
    return [batch.id for batch, _ in batches]


def get_latest_records_table(spark: SparkSession, location: str) -> LayeredTable:
    """Return the table of latest records per page and hour, breaking ties by highest view count.

    Titles account for most of a record's size. A page's hours are shuffled and stored together, so
    its repeated title compresses to little more than a single copy.
    """
    keys = ["view_hour", *PAGE_KEY]
    sort_key = shiftleft(xxhash64(*PAGE_KEY), 20).bitwiseXOR(
        to_epoch_hour(col(keys[0]))
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        # max(struct) uses a sort aggregate, which is fastest on a high-cardinality numeric key.
        grouped = df.repartition(*PAGE_KEY).groupBy(sort_key, *keys)
        latest_df = grouped.agg(
            F.max(struct("arrived_at", "count_views")).alias("winner"),
            F.sum("versions").alias("versions"),
        )
        return latest_df.select(*keys, "winner.*", "versions")

    return LayeredTable(
        spark,
        location,
        extend_schema(INGESTED_VIEW_SCHEMA, versions=COUNT),
        deduplicate,
    )


def get_null_key_records_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the quarantine table for records without a page key, partitioned by batch id."""
    return PartitionedTable(
        spark, location, extend_schema(INGESTED_VIEW_SCHEMA, batch_id=TEXT), "batch_id"
    )


def merge_latest_records(
    table: LayeredTable,
    records: DataFrame,
    batch_id: str | None = None,
    *,
    quarantine: PartitionedTable,
    before: date | None = None,
) -> list[str]:
    """Upsert each batch by hour and page, and quarantine records without a page key.

    The quarantine is written first, in one pass for all batches, so a batch is never committed
    without its quarantined records.
    """
    batches = find_pending_batches(records, table.applied_batches(), batch_id, before)
    if batches:
        quarantine.replace(batches.together.filter(~has_page_key()))
    for batch, batch_df in batches:
        table.merge(
            batch_df.filter(has_page_key()).withColumn("versions", lit(1)), batch
        )
    return [batch.id for batch, _ in batches]
