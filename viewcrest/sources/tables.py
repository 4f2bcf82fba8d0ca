"""Readers for the input tables, each stored as a NAME.parquet file or directory in `data_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline, lit
from pyspark.sql.types import StructType

from viewcrest.functions.literals import array_literal
from viewcrest.schemas import TABLE_SCHEMAS
from viewcrest.storage import escaped

# File streams skip files much older than the newest one seen. This effectively disables the cutoff.
MAX_FILE_AGE = "36500d"
MAX_FILES_PER_TRIGGER = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escaped(data_dir)}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_views_and_blacklist(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read `page_views` and `blacklist`, the inputs to most reports."""
    return read_tables(spark, data_dir, "page_views", "blacklist")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    # A file stream accepts a single file only through a glob, hence the braces.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .parquet(f"{escaped(data_dir)}/{{{name}.parquet}}")
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def create_string_df(
    spark: SparkSession, column_name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings, without a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(array_literal(values)).alias(column_name)
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from a few rows of strings and numbers, without a Python worker."""
    structs = array_literal(rows, schema.simpleString())
    return spark.range(0, 1, numPartitions=1).select(inline(structs))
