"""Audit the source file log and the output bucket listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from viewcrest.functions.aggregates import total
from viewcrest.functions.hours import hours_interval, seconds_between
from viewcrest.functions.locations import (
    REPORT_PREFIX,
    dump_folder,
    dump_hour,
    split_output_key,
)
from viewcrest.operators.joins import join_lookup
from viewcrest.operators.ranges import hour_spine
from viewcrest.plans.records import hour_partition_key
from viewcrest.storage import SUCCESS_MARKER


def published_dumps(source_files: DataFrame) -> DataFrame:
    """Return the logged dumps with `view_hour` and an `in_place` flag (in the expected folder)."""
    hour = col("view_hour")
    dumps = source_files.withColumn("view_hour", dump_hour(col("file_name")))
    in_expected_folder = col("folder") == dump_folder(hour)
    return dumps.filter(hour.isNotNull()).withColumn("in_place", in_expected_folder)


def source_coverage(source_files: DataFrame) -> DataFrame:
    """Return the dump status, publication count and delay for every hour in the log's range."""
    published_in_place = when(col("in_place"), col("published_at"))
    dumps = published_dumps(source_files)
    hourly_stats = dumps.groupBy("view_hour").agg(
        count_distinct(published_in_place).alias("publications"),
        F.min(published_in_place).alias("first_published"),
    )
    publications = col("publications")
    hour_end = col("view_hour") + hours_interval(1)
    status = (
        when(publications > 0, "ok")
        .when(publications == 0, "misfiled")
        .otherwise("missing")
    )
    all_hours = hour_spine(dumps).join(hourly_stats, "view_hour", "left")
    return all_hours.select(
        "view_hour",
        status.alias("status"),
        coalesce(publications, lit(0)).alias("publications"),
        seconds_between(hour_end, col("first_published")).alias("delay_seconds"),
    )


def list_hour_objects(listing: DataFrame, prefix: str = REPORT_PREFIX) -> DataFrame:
    """Return the objects in hourly folders, with `datetime` and `name` parsed from their keys."""
    hour, name = split_output_key(col("object_key"), prefix)
    parsed = listing.withColumns({"datetime": hour, "name": name})
    return parsed.filter(col("datetime").isNotNull())


def folder_states(listing: DataFrame, prefix: str = REPORT_PREFIX) -> DataFrame:
    """Return the status of each hourly folder. Runs skip existing folders, even broken ones."""
    name, is_data = col("name"), _is_data_file()
    folders = (
        list_hour_objects(listing, prefix)
        .groupBy("bucket_name", "datetime")
        .agg(
            bool_or(name == SUCCESS_MARKER).alias("finished"),
            count_if(is_data).alias("data_files"),
            total("size_bytes", is_data).alias("data_bytes"),
            bool_or(name.startswith("_temporary/")).alias("has_leftovers"),
        )
    )
    status = (
        when(~col("finished"), "unfinished")
        .when(col("data_files") == 0, "no_data")
        .when(col("data_files") > 1, "many_files")
        .otherwise("complete")
        .alias("status")
    )
    return folders.select(
        "bucket_name", "datetime", status, "data_files", "data_bytes", "has_leftovers"
    )


def outdated_folders(
    listing: DataFrame, source_files: DataFrame, prefix: str = REPORT_PREFIX
) -> DataFrame:
    """Return the hourly folders whose newest data file predates their dump's latest publication.

    Runs skip existing folders, so the output stays stale after the source republishes a dump.
    """
    latest_writes = (
        list_hour_objects(listing, prefix)
        .filter(_is_data_file())
        .groupBy("bucket_name", "datetime")
        .agg(F.max("modified_at").alias("written_at"))
    )
    latest_publications = (
        published_dumps(source_files)
        .filter("in_place")
        .groupBy(hour_partition_key())
        .agg(F.max("published_at").alias("published_at"))
    )
    is_stale = col("written_at") < col("published_at")
    return join_lookup(
        latest_writes, latest_publications, ["datetime"], "inner", condition=is_stale
    )


def _is_data_file() -> Column:
    return col("name").endswith(".csv.gz") & ~col("name").contains("/")
