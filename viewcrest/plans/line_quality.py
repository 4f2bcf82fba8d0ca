"""Data quality metrics: invalid line counts per dump, broken down by reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from viewcrest.functions.aggregates import total
from viewcrest.functions.fields import (
    get_field_text,
    is_blank,
    split_fields,
    cast_fields,
)
from viewcrest.functions.locations import dump_hour
from viewcrest.schemas import PAGE_VIEW_SCHEMA

MAX_INVALID_RATIO = 0.05
INVALID_REASONS = ("no_domain", "no_count", "bad_count")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` and add a `verdict`: blank, valid or the first `INVALID_REASONS` match."""
    line = col("line_text")
    fields = col("_fields")
    domain_code, page_title, count_views = cast_fields(fields, PAGE_VIEW_SCHEMA)
    verdict = (
        when(is_blank(line), "blank")
        .when(domain_code.isNull(), "no_domain")
        .when(
            get_field_text(
                fields, PAGE_VIEW_SCHEMA.names.index("count_views")
            ).isNull(),
            "no_count",
        )
        .when(count_views.isNull(), "bad_count")
        .otherwise("valid")
    )
    tokenized = lines.withColumn("_fields", split_fields(line, PAGE_VIEW_SCHEMA))
    parsed = tokenized.select(
        "*", domain_code, page_title, count_views, verdict.alias("verdict")
    )
    return parsed.drop("_fields")


def file_quality(
    line_counts: DataFrame, max_invalid_ratio: float = MAX_INVALID_RATIO
) -> DataFrame:
    """Aggregate `lines` counts by `file_name` and `verdict` into one row of metrics per dump.

    The invalid ratio is computed over non-blank lines and is null if there are none.
    """
    verdict = col("verdict")
    file_stats = line_counts.groupBy("file_name").agg(
        total("lines", verdict == "blank").alias("blank_lines"),
        total("lines", verdict != "blank").alias("data_lines"),
        *[
            total("lines", verdict == reason).alias(reason)
            for reason in INVALID_REASONS
        ],
        # Use an aggregate so the file name filter is not pushed down and evaluated for every line.
        F.max(dump_hour(col("file_name"))).alias("view_hour"),
    )
    ratio = try_divide(sum(map(col, INVALID_REASONS)), col("data_lines"))
    return file_stats.filter(col("view_hour").isNotNull()).withColumns(
        {
            "invalid_share": ratio,
            "over_limit": coalesce(ratio > max_invalid_ratio, lit(False)),
        }
    )


def invalid_line_ratios(
    lines: DataFrame, max_invalid_ratio: float = MAX_INVALID_RATIO
) -> DataFrame:
    """Compute `file_quality` from raw lines, ignoring files that are not dumps."""
    line_counts = (
        classify_lines(lines)
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("lines"))
    )
    return file_quality(line_counts, max_invalid_ratio).drop("view_hour")
