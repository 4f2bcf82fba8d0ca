"""Export all records as sorted, compressed delimited text for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from viewcrest.plans.report import file_order
from viewcrest.schemas import HOURLY_VIEW_SCHEMA
from viewcrest.sinks.delimited import write_delimited
from viewcrest.sources.delimited import CsvOptions, read_delimited
from viewcrest.sources.tables import read_table


def export_records(
    spark: SparkSession,
    data_dir: str,
    location: str,
    file_count: int,
    options: CsvOptions | None = None,
) -> None:
    """Write the stored records to a new directory, globally sorted by domain and descending count."""
    views_df = read_table(spark, data_dir, "page_views").select(
        *HOURLY_VIEW_SCHEMA.names
    )
    write_delimited(
        views_df,
        location,
        file_count,
        order=file_order(),
        options=options,
        repeatable=True,
    )


def read_export(
    spark: SparkSession, location: str, options: CsvOptions | None = None
) -> DataFrame:
    """Read an export. `options` must match those it was written with."""
    return read_delimited(spark, location, HOURLY_VIEW_SCHEMA, options)
