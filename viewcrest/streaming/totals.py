"""Streaming aggregates that account for late data: by domain and hour, page, and busy period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from viewcrest.functions.aggregates import total
from viewcrest.operators.exclusion import exclude_blacklisted
from viewcrest.operators.periods import merge_periods
from viewcrest.plans.rankings import top_n_by_views
from viewcrest.plans.records import is_invalid, has_page_key, page_totals, view_day
from viewcrest.plans.report import TOP_N
from viewcrest.schemas import (
    BUCKET,
    COUNT,
    DAY,
    RANKING_KEY,
    PAGE_KEY,
    TEXT,
    TIME,
    record,
)
from viewcrest.sinks.layers import LayeredTable
from viewcrest.sinks.table import BatchMetadata, PartitionedTable, Transform
from viewcrest.streaming.launch import start_stream

BUSY_MIN_VIEWS = 50
BUSY_MAX_GAP_HOURS = 2

# Determines the leaderboard's partition layout, so changing it requires rebuilding the table.
_NUM_DOMAIN_BUCKETS = 16

_METRIC_COLUMNS = ("row_count", "invalid_rows", "views", "max_views")
_DOMAIN_TOTALS_SCHEMA = record(
    view_hour=TIME,
    domain_code=TEXT,
    **dict.fromkeys(_METRIC_COLUMNS, COUNT),
    view_day=DAY,
)
_LEADERBOARD_SCHEMA = record(
    domain_code=TEXT, place=IntegerType(), page_title=TEXT, views=COUNT, bucket=BUCKET
)
_BUSY_PERIOD_SCHEMA = record(
    domain_code=TEXT,
    page_title=TEXT,
    first_hour=TIME,
    last_hour=TIME,
    views=COUNT,
    peak_views=COUNT,
)


def get_domain_totals_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of row, invalid row and view counts per hour and domain, partitioned by day."""
    return PartitionedTable(
        spark,
        location,
        _DOMAIN_TOTALS_SCHEMA,
        "view_day",
        derived_from=view_day(),
        order=RANKING_KEY,
    )


def start_domain_totals(
    records: DataFrame, table: PartitionedTable, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the totals changed by each batch of `records` into `table`."""
    totals_df = records.groupBy(*RANKING_KEY).agg(
        count("*").alias("row_count"),
        count_if(is_invalid()).alias("invalid_rows"),
        total("count_views").alias("views"),
        F.max("count_views").alias("max_views"),
    )

    def get_latest_totals(df: DataFrame) -> DataFrame:
        # row_count only increases, so the version with the highest count is the latest.
        latest_df = df.groupBy(*RANKING_KEY).agg(
            F.max(struct(*_METRIC_COLUMNS)).alias("newest")
        )
        return latest_df.select(*RANKING_KEY, "newest.*")

    return _start_merge_stream(
        totals_df, table, lambda df: df, get_latest_totals, every
    )


def get_leaderboard_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of all-time top pages per domain, partitioned by a hash of the domain."""
    bucket = pmod(F.hash("domain_code"), lit(_NUM_DOMAIN_BUCKETS))
    return PartitionedTable(
        spark,
        location,
        _LEADERBOARD_SCHEMA,
        "bucket",
        derived_from=bucket,
        order=["domain_code", "place"],
    )


def start_leaderboard(
    records: DataFrame,
    blacklist: DataFrame,
    table: PartitionedTable,
    *,
    top_n: int = TOP_N,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that publishes the all-time leaderboard after each batch of `records`.

    The state store holds every page's total. Totals only increase, so an unchanged page cannot move
    up in rank, and it is enough to rank the updated pages against the published leaderboard.
    """

    def select_candidates(updates_df: DataFrame) -> DataFrame:
        allowed_df = exclude_blacklisted(updates_df, blacklist, hot_keys=False)
        return top_n_by_views(allowed_df, "domain_code", top_n=top_n)

    def rank_pages(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*PAGE_KEY).agg(F.max("views").alias("views"))
        return top_n_by_views(latest_df, "domain_code", top_n=top_n)

    return _start_merge_stream(
        page_totals(records), table, select_candidates, rank_pages, every
    )


def get_busy_periods_table(
    spark: SparkSession, location: str, max_gap_hours: int = BUSY_MAX_GAP_HOURS
) -> LayeredTable:
    """Return the table of busy periods per page, merging busy hours up to `max_gap_hours` apart."""

    def merge_busy_periods(periods_df: DataFrame) -> DataFrame:
        total_views = F.sum("views").alias("views")
        peak_views = F.max("peak_views").alias("peak_views")
        return merge_periods(
            periods_df, PAGE_KEY, max_gap_hours, total_views, peak_views
        )

    return LayeredTable(spark, location, _BUSY_PERIOD_SCHEMA, merge_busy_periods)


def start_busy_periods(
    records: DataFrame,
    blacklist: DataFrame,
    table: LayeredTable,
    *,
    min_views: int = BUSY_MIN_VIEWS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks periods in which a page has records with at least `min_views`.

    A session window would require a watermark and therefore drop late records. Instead, the stored
    periods act as the state, so a late record can extend or merge periods of any age.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = batch_df.groupBy(
            *PAGE_KEY, col("view_hour").alias("first_hour")
        ).agg(
            F.sum("count_views").alias("views"),
            F.max("count_views").alias("peak_views"),
        )
        allowed_df = exclude_blacklisted(hourly_df, blacklist, hot_keys=False)
        periods_df = allowed_df.withColumn("last_hour", col("first_hour"))
        table.merge(periods_df, BatchMetadata(f"batch-{batch_id}"))

    busy_df = records.filter(has_page_key() & (col("count_views") >= min_views))
    return start_stream(
        table.spark,
        busy_df.writeStream.foreachBatch(merge_batch),
        table.location,
        every,
    )


def _start_merge_stream(
    stream_df: DataFrame,
    table: PartitionedTable,
    transform_batch: Transform,
    merge_fn: Transform,
    every: str | None,
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even an already applied batch is read in full, which commits its state store updates.
        table.merge(
            transform_batch(batch_df), merge_fn, BatchMetadata(f"batch-{batch_id}")
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(merge_batch)
    return start_stream(table.spark, writer, table.location, every)
