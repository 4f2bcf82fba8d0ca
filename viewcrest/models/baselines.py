"""Baseline hourly views for regularly viewed pages, estimated by iterative sigma clipping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, count
from pyspark.sql.types import DoubleType, IntegerType

from viewcrest.plans.records import page_totals
from viewcrest.schemas import COUNT, PAGE_KEY, record

MIN_HOURS = 24
MAX_DEVIATIONS = 3

_CLIPPED_SCHEMA = record(hours_kept=COUNT, baseline=DoubleType(), rounds=IntegerType())


def clipped_baselines(
    records: DataFrame, min_hours: int = MIN_HOURS, max_deviations: int = MAX_DEVIATIONS
) -> DataFrame:
    """Compute each page's mean hourly views after removing outliers.

    Each iteration removes all hours more than `max_deviations` standard deviations from the mean,
    until no outliers remain. A page has one value per hour, so the size of its collected array is
    bounded by the input's time range.
    """
    if max_deviations < 1:
        raise ValueError(
            f"A limit of {max_deviations} deviations could discard every hour."
        )

    @arrow_udf(_CLIPPED_SCHEMA)
    def clip(series: pa.Array) -> pa.Array:
        sizes = series.value_lengths().to_numpy().astype(np.int64)
        columns = _sigma_clip(series.flatten().to_numpy(), sizes, max_deviations)
        return pa.StructArray.from_arrays(columns, _CLIPPED_SCHEMA.names)

    return (
        page_totals(records, "view_hour")
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("hours_seen"), collect_list("views").alias("values"))
        .filter(col("hours_seen") >= min_hours)
        .withColumn("clipped", clip("values"))
        .select(*PAGE_KEY, "hours_seen", "clipped.*")
    )


def _sigma_clip(
    values: np.ndarray, sizes: np.ndarray, max_deviations: int
) -> list[np.ndarray]:
    """Clip concatenated series of lengths `sizes`. Return each one's size, mean and iteration count."""
    iterations = np.zeros(len(sizes), np.int32)
    while (is_outlier := _outlier_mask(values, sizes, max_deviations)).any():
        n_outliers = _segment_sums(is_outlier.astype(np.int64), sizes)
        values = values[~is_outlier]
        sizes = sizes - n_outliers
        iterations = iterations + (n_outliers > 0)
    return [sizes, _segment_sums(values, sizes) / sizes, iterations]


def _outlier_mask(
    values: np.ndarray, sizes: np.ndarray, max_deviations: int
) -> np.ndarray:
    """Flag outliers in floating point, rechecking series with a borderline value in exact integers."""
    shifted = values - np.repeat(values[np.cumsum(sizes) - sizes], sizes)
    deviation, threshold = _scaled_deviations(
        shifted.astype(float), sizes, max_deviations
    )
    is_outlier = deviation > threshold
    is_borderline = (
        _segment_sums(np.abs(deviation - threshold) < 1e-9 * threshold, sizes) > 0
    )
    recheck_mask = np.repeat(is_borderline, sizes)
    deviation, threshold = _scaled_deviations(
        shifted[recheck_mask].astype(object), sizes[is_borderline], max_deviations
    )
    is_outlier[recheck_mask] = deviation > threshold
    return is_outlier


def _scaled_deviations(
    values: np.ndarray, sizes: np.ndarray, max_deviations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's squared deviation and outlier threshold, both scaled to avoid division."""
    counts = sizes.astype(values.dtype)
    totals = _segment_sums(values, sizes)
    thresholds = max_deviations**2 * (
        counts * _segment_sums(values * values, sizes) - totals * totals
    )
    deviations = np.repeat(counts, sizes) * values - np.repeat(totals, sizes)
    return deviations * deviations, np.repeat(thresholds, sizes)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)
