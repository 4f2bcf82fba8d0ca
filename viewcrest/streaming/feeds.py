"""Streaming jobs that deduplicate or route incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from viewcrest.functions.aggregates import total
from viewcrest.operators.exclusion import flag_blacklisted
from viewcrest.operators.joins import join_lookup
from viewcrest.plans.records import hour_partition_key, is_invalid, is_late
from viewcrest.schemas import (
    INGESTED_VIEW_SCHEMA,
    HOURLY_VIEW_SCHEMA,
    TEXT,
    VIEW_COLUMNS,
    extend_schema,
)
from viewcrest.sinks.table import BatchMetadata, PartitionedTable
from viewcrest.storage import cached, escaped, exists
from viewcrest.streaming.launch import start_stream


def get_deduplicated_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of deduplicated records, partitioned by hour."""
    schema = extend_schema(HOURLY_VIEW_SCHEMA, datetime=TEXT)
    return PartitionedTable(
        spark, location, schema, "datetime", derived_from=hour_partition_key()
    )


def start_deduplication(
    records: DataFrame, table: PartitionedTable, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each distinct record to `table` once, ignoring arrival time.

    Duplicates can arrive arbitrarily late, so `dropDuplicates` would keep a second copy of the
    entire feed in state, and would shuffle all copies of a record to one task. Instead, each batch
    is deduplicated map-side and compared with the existing partitions for its hours. Existing rows
    are prefiltered to those whose hash matches a row in the batch.

    Each batch is read once for its hours and hashes, unless the table is empty, and once to append.
    """
    row_hash = xxhash64(*VIEW_COLUMNS).alias("row_hash")

    def deduplicate(incoming_df: DataFrame, lookup_keys_df: DataFrame) -> DataFrame:
        hours = table.partitions_of(lookup_keys_df.select("view_hour").distinct())
        existing_df = table.read(hours).select(*VIEW_COLUMNS, row_hash)
        hash_matches_df = join_lookup(
            existing_df, lookup_keys_df.select("row_hash"), ["row_hash"], "left_semi"
        )
        return _find_new_records(incoming_df, hash_matches_df.drop("row_hash"))

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        incoming_df = batch_df.select(*VIEW_COLUMNS)
        latest_partition = max(table.partitions(), default=None)
        # Records after the latest partition cannot be in the table yet. If the table is empty, the
        # comparison is null and Spark skips the scan entirely.
        candidates_df = incoming_df.filter(
            hour_partition_key() <= lit(latest_partition)
        )
        with cached(candidates_df.select("view_hour", row_hash)) as lookup_keys_df:
            table.append(
                lambda: deduplicate(incoming_df, lookup_keys_df),
                BatchMetadata(f"batch-{batch_id}"),
            )

    writer = records.writeStream.foreachBatch(append_new_records)
    return start_stream(table.spark, writer, table.location, every)


def _find_new_records(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` not in `existing_df`. Unlike EXCEPT, aggregates map-side."""
    new_df = df.withColumn("known", lit(False))
    known_df = existing_df.withColumn("known", lit(True))
    distinct_df = (
        new_df.unionByName(known_df)
        .groupBy(*df.columns)
        .agg(bool_or("known").alias("known"))
    )
    return distinct_df.filter(~col("known")).drop("known")


def with_route(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add a `route` column: invalid, blacklisted, late or accepted, in order of precedence."""
    route = (
        when(is_invalid(), "invalid")
        .when(col("listed"), "blacklisted")
        .when(is_late(), "late")
        .otherwise("accepted")
    )
    return (
        flag_blacklisted(records, blacklist).withColumn("route", route).drop("listed")
    )


def start_routing(
    records: DataFrame, blacklist: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends every record, unchanged, to `output`, partitioned by `route`."""
    routed_df = with_route(records, blacklist)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output)
    )
    return start_stream(records.sparkSession, writer, output, every)


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    """Read the routed records. The file sink's metadata log excludes uncommitted batches."""
    # Spark looks for the log under the literal path, and treats the path as a glob only if no log
    # is found.
    path = output if exists(spark, f"{output}/_spark_metadata") else escaped(output)
    return spark.read.schema(extend_schema(INGESTED_VIEW_SCHEMA, route=TEXT)).parquet(
        path
    )


def aggregate_by_route(routed_df: DataFrame) -> DataFrame:
    """Return the row count and total views per hour and route."""
    return routed_df.groupBy("view_hour", "route").agg(
        count("*").alias("row_count"), total("count_views").alias("views")
    )
