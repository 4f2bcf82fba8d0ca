"""The report as a columnar table, and the jobs that correct and query it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from viewcrest.functions.aggregates import total
from viewcrest.jobs.arguments import format_hour, resolve_requested_hours
from viewcrest.jobs.report_inputs import BlacklistVersionLog, AppliedRestatements
from viewcrest.operators.comparison import row_differences
from viewcrest.operators.exclusion import keep_blacklisted
from viewcrest.operators.joins import join_lookup
from viewcrest.plans.blacklist import apply_blacklist_edits
from viewcrest.plans.records import hour_partition_key, latest_deliveries
from viewcrest.plans.report import TOP_N, to_storage_format, file_order, hourly_report
from viewcrest.schemas import RANKING_KEY, PAGE_KEY, REPORT_SCHEMA
from viewcrest.sinks.table import PartitionedTable
from viewcrest.storage import materialize


def get_report_table(
    spark: SparkSession, location: str, compression: str = "lz4"
) -> PartitionedTable:
    """Return the Parquet report table, with one `datetime=yyyy-MM-dd-HH` partition per hour.

    A single string partition column lets any engine prune partitions with a plain comparison.
    """
    return PartitionedTable(
        spark,
        location,
        REPORT_SCHEMA,
        "datetime",
        order=file_order(),
        compression=compression,
        single_files=True,
    )


def store_report(
    table: PartitionedTable,
    records: DataFrame,
    blacklist: DataFrame,
    top_n: int = TOP_N,
) -> None:
    """Compute the report for every hour in `records` and overwrite those partitions.

    The write is idempotent and leaves other partitions untouched.
    """
    table.recover()
    hours = _get_hour_partitions(table, records) if table.partitions() else []
    AppliedRestatements(table).forget(hours)
    _recompute_hours(table, records, blacklist, hours, top_n)


def overwrite_restated(
    table: PartitionedTable,
    restated: DataFrame,
    blacklist: DataFrame,
    top_n: int = TOP_N,
) -> list[str]:
    """Recompute each restated hour from its latest delivery and return those hours."""
    hours = _get_hour_partitions(table, restated)
    deliveries_df = AppliedRestatements(table).record(
        latest_deliveries(restated), hours
    )
    _recompute_hours(table, deliveries_df, blacklist, hours, top_n)
    return hours


def refresh_after_edits(
    table: PartitionedTable,
    records: DataFrame,
    blacklist: DataFrame,
    edits: DataFrame,
    top_n: int = TOP_N,
) -> list[str]:
    """Update the report to reflect `blacklist` with `edits` applied; return the rewritten hours.

    The edited blacklist is compared with the versions last used for the stored hours, so refreshes,
    restatements and new hours may run in any order. Only rankings with a record for a page whose
    blacklist status changed are recomputed. Restated hours are recomputed from their restatement;
    `records` must cover all other stored hours.
    """
    table.recover()
    version_log = BlacklistVersionLog(table)
    stored_hours = table.partitions()
    if not version_log.in_use():
        version_log.record(blacklist)
    current_blacklist_df = version_log.record(apply_blacklist_edits(blacklist, edits))
    records = AppliedRestatements(table).laid_over(records)
    affected_df = keep_blacklisted(records, version_log.disputed_pages())
    ranking_keys_df = materialize(
        affected_df.select(*RANKING_KEY).distinct(), "stale-lists"
    )
    hours = _get_hour_partitions(table, ranking_keys_df)
    if new_hours := set(hours).difference(stored_hours):
        # An hour without a partition has no stored rankings to reuse, so compute all of them.
        ranking_keys_df = ranking_keys_df.union(
            records.select(*RANKING_KEY).filter(hour_partition_key().isin(new_hours))
        )

    def replace_stale_rankings(stored_df: DataFrame) -> DataFrame:
        stale_keys_df = ranking_keys_df.select(hour_partition_key(), "domain_code")
        unchanged_df = join_lookup(
            stored_df,
            stale_keys_df,
            stale_keys_df.columns,
            "left_anti",
            nulls_match=True,
        )
        rerank_input_df = join_lookup(
            records, ranking_keys_df, RANKING_KEY, "left_semi", nulls_match=True
        )
        return unchanged_df.unionByName(
            to_storage_format(
                hourly_report(rerank_input_df, current_blacklist_df, top_n)
            )
        )

    if hours:
        table.update(hours, replace_stale_rankings)
    version_log.settle()
    return hours


def find_ranked_pages_between(
    table: PartitionedTable, start: str, end: str
) -> DataFrame:
    """Summarize when and how often each page ranked from `start` (inclusive) to `end` (exclusive).

    Partitions outside the range are neither read nor listed.
    """
    report_df = table.read(
        [format_hour(hour) for hour in resolve_requested_hours(start, end)]
    )
    hourly_views_df = report_df.groupBy(*PAGE_KEY, "datetime").agg(
        total("count_views").alias("views")
    )
    return hourly_views_df.groupBy(*PAGE_KEY).agg(
        count("*").alias("hours_listed"),
        F.min("datetime").alias("first_listed"),
        F.max("datetime").alias("last_listed"),
        F.sum("views").alias("listed_views"),
    )


def diff_report_versions(
    production: PartitionedTable, staging: PartitionedTable
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two reports; empty if they match."""
    return row_differences(production.read(), staging.read())


def _recompute_hours(
    table: PartitionedTable,
    records: DataFrame,
    blacklist: DataFrame,
    hours: list[str],
    top_n: int,
) -> None:
    current_blacklist_df = BlacklistVersionLog(table).record(blacklist)
    table.replace(
        to_storage_format(hourly_report(records, current_blacklist_df, top_n)), hours
    )


def _get_hour_partitions(table: PartitionedTable, records: DataFrame) -> list[str]:
    return table.partitions_of(
        records.select("view_hour").distinct().select(hour_partition_key())
    )
