"""Split incoming records into batches that have not yet been merged into a table."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from viewcrest.functions.hours import day_of
from viewcrest.schemas import TEXT, TIME
from viewcrest.sinks.table import BatchMetadata

_DAY = timedelta(days=1)


class BatchMismatchError(ValueError):
    """Raised when a batch's input record count differs from the count merged under that ID."""


@dataclass(frozen=True, eq=False)
class Batches:
    """Ordered batches and their records. `together` is their union, with a `batch_id` column."""

    each: list[tuple[BatchMetadata, DataFrame]]
    together: DataFrame

    def __iter__(self) -> Iterator[tuple[BatchMetadata, DataFrame]]:
        return iter(self.each)

    def __len__(self) -> int:
        return len(self.each)


def find_pending_batches(
    records_df: DataFrame,
    applied_counts: Mapping[str, int],
    batch_id: str | None = None,
    before: date | None = None,
) -> Batches:
    """Return the batches of `records_df` that are not in `applied_counts`, in order.

    If `batch_id` is given, all records form one batch. Otherwise each arrival date earlier than
    `before` is a batch with the ID yyyy-MM-dd. Spark's Parquet reader does not push down range
    filters on TIMESTAMP_NTZ, so the pass that counts records per day also collects their source
    files, and each day is read from those files only.

    Records are never skipped silently. If the record count of an applied day or batch has changed,
    `BatchMismatchError` is raised and nothing is merged. Merge records added to an applied day as a
    separate batch with the ID yyyy-MM-dd.SUFFIX; they then count toward that day.
    """
    if batch_id is not None:
        batch = BatchMetadata(batch_id, records_df.count())
        _validate_batch_count(
            batch.id, batch.n_records, applied_counts.get(batch.id, batch.n_records)
        )
        batches = [] if batch.id in applied_counts else [(batch, records_df)]
        pending_df = records_df if batches else records_df.limit(0)
        return Batches(batches, pending_df.withColumn("batch_id", lit(batch.id)))

    merged_counts = Counter()
    for applied_id, n_records in applied_counts.items():
        if day_match := re.fullmatch(r"(\d{4}-\d\d-\d\d)(\..+)?", applied_id):
            merged_counts[date.fromisoformat(day_match[1])] += n_records
    file_name_col = _source_file_name(records_df)
    unmerged_df = records_df.filter(
        _arrived_outside_days(merged_counts) | col("arrived_at").isNull()
    )
    pending_counts, files_by_day = _count_records_per_day(unmerged_df, file_name_col)
    _validate_batch_count("a missing time of arrival", pending_counts[None], 0)
    # An unfiltered count only reads Parquet footers. Recount merged days only if the totals differ.
    if (
        merged_counts
        and records_df.count() != merged_counts.total() + pending_counts.total()
    ):
        input_counts, _ = _count_records_per_day(records_df, file_name_col)
        for day, n_records in input_counts.items():
            _validate_batch_count(day, n_records, (merged_counts + pending_counts)[day])

    def filter_by_arrival_days(days: list[date]) -> DataFrame:
        df = records_df.filter(~_arrived_outside_days(days))
        file_names = {name for day in days for name in files_by_day[day]}
        return df if None in file_names else df.filter(file_name_col.isin(file_names))

    days_to_merge = sorted(
        day for day in pending_counts if before is None or day < before
    )
    return Batches(
        [
            (
                BatchMetadata(str(day), pending_counts[day]),
                filter_by_arrival_days([day]),
            )
            for day in days_to_merge
        ],
        filter_by_arrival_days(days_to_merge).withColumn(
            "batch_id", day_of(col("arrived_at")).cast(TEXT)
        ),
    )


def _validate_batch_count(
    batch_label: object, input_count: int, merged_count: int
) -> None:
    if input_count != merged_count:
        raise BatchMismatchError(
            f"The input has {input_count} records for {batch_label}; {merged_count} were merged."
        )


def _source_file_name(df: DataFrame) -> Column:
    """Return each record's source file name, or null unless `df` is a plain file scan.

    After a transformation such as `distinct`, the file name can change between evaluations.
    """
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.metadataOutput().nonEmpty():
        return df.metadataColumn("_metadata")["file_name"]
    return lit(None).cast(TEXT)


def _count_records_per_day(
    df: DataFrame, file_name_col: Column
) -> tuple[Counter, dict[date, set]]:
    """Return the record count and the source file names for each arrival date."""
    counts_by_day = Counter()
    files_by_day = defaultdict(set)
    file_counts_df = df.groupBy(day_of(col("arrived_at")), file_name_col).count()
    for day, file_name, n_records in file_counts_df.collect():
        counts_by_day[day] += n_records
        files_by_day[day].add(file_name)
    return counts_by_day, files_by_day


def _arrived_outside_days(days: Iterable[date]) -> Column:
    """Match records that arrived outside `days`, using one predicate per contiguous date range."""
    days, arrived_at = set(days), col("arrived_at")
    range_starts = sorted(day for day in days if day - _DAY not in days)
    range_ends = sorted(day + _DAY for day in days if day + _DAY not in days)
    predicates = (
        (arrived_at < lit(str(start)).cast(TIME))
        | (arrived_at >= lit(str(end)).cast(TIME))
        for start, end in zip(range_starts, range_ends)
    )
    return reduce(and_, predicates, arrived_at.isNotNull())
