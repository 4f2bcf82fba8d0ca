"""Exact substring deduplication: remove long repeated spans using a sparse suffix array.

1. Exact duplicate texts are marked as fully repeated, and only one representative is searched.
2. Anchors are selected from each text, about one per 75 bytes (`viewcrest.llm.anchors`). Only their
   hashes are shuffled, and anchors that occur once in the corpus are discarded.
3. The suffixes at the remaining anchors are bucketed by anchor and sorted
   (`viewcrest.llm.suffix_sort`). Their common prefixes, verified against the bytes, identify the
   repeated windows.
4. An anchor with too many suffixes for one task is salted across several buckets. Each bucket sends
   one representative per distinct window to the next pass, keyed by the full window, until no
   bucket needs splitting.

The result is exact, and no task holds more than one text or one bounded bucket at a time.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from viewcrest.llm.anchors import (
    CONTEXT_SCHEMA,
    MATCH_SCHEMA,
    RUN_SCHEMA,
    cut_contexts,
    find_runs,
    match_buckets,
)
from viewcrest.llm.arrays import to_bytes_objects, slice_by_size
from viewcrest.llm.columns import ColumnBatch, ceil_div, map_batches
from viewcrest.llm.copies import (
    RowIdBitmap,
    find_exact_duplicates,
    assign_row_ids,
    drop_exact_duplicates,
)
from viewcrest.operators.joins import join_large
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.storage import Materializer, materialize, workspace

MIN_BYTES = 200
SUFFIXES_PER_BUCKET = 32 * 1024

_END_OF_TEXT = 2**31 - 1


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans and remaining (`kept`) bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also
    occurs at another position, in the same text or another. All occurrences are removed, including
    overlapping ones and those in duplicate rows. Matches never cross text boundaries, so null,
    empty and short texts lose no bytes. `removed` lists the `start` and exclusive `end` of each
    maximal span, which may split a multi-byte character. `bucket_suffixes` bounds memory per task
    and does not affect the result.
    """
    if min_bytes < 1 or bucket_suffixes < 4:
        raise ValueError(
            "A span needs at least one byte, and a bucket at least four suffixes."
        )
    indexed_df = assign_row_ids(docs)
    with workspace(docs.sparkSession, "repeated-spans") as store:
        duplicates = store(
            find_exact_duplicates(indexed_df.filter(col("n_bytes") >= min_bytes)),
            "copies",
        )
        texts = drop_exact_duplicates(indexed_df.select("row", "text"), duplicates)
        full_ranges = duplicates.select(
            "row", lit(0).alias("start"), lit(_END_OF_TEXT).alias("end")
        )
        all_ranges = reduce(
            DataFrame.union,
            _find_repeated_ranges(texts, min_bytes, bucket_suffixes, store),
            full_ranges,
        )
        sorted_ranges = sort_array(collect_list(struct("start", "end"))).alias("ranges")
        ranges_by_row = materialize(
            all_ranges.groupBy("row").agg(sorted_ranges), "repeated-ranges"
        )
    rows = indexed_df.select("row", "document.doc_id", "n_bytes", "text")
    affected_ids = RowIdBitmap(ranges_by_row)
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
        "removed array<struct<start: long, end: long>>, kept binary"
    )
    deduped_df = map_batches(
        _join_texts(affected_ids.keep(rows), ranges_by_row),
        _remove_spans_from_batches,
        schema,
    )
    return deduped_df.union(
        affected_ids.drop(rows).selectExpr(
            "doc_id", "n_bytes", "array()", "binary(text)"
        )
    )


def _join_texts(texts: DataFrame, arrays_by_row: DataFrame) -> DataFrame:
    return join_large(texts, arrays_by_row, ["row"], "inner", hot_keys=False)


def _find_repeated_ranges(
    texts: DataFrame, window: int, limit: int, store: Materializer
) -> Iterator[DataFrame]:
    """Yield the byte ranges of the repeated windows found in each pass."""
    runs = store(
        map_batches(texts, partial(find_runs, window=window), RUN_SCHEMA), "runs"
    )
    yield runs.filter("is_echo").selectExpr(
        "row", "start", f"start + n_windows + {window - 1}"
    )
    runs = runs.filter("NOT is_echo")
    while not runs.isEmpty():
        candidates = store(_bucket_runs(runs, limit, store), "wanted")
        texts_with_runs = _join_texts(RowIdBitmap(candidates).keep(texts), candidates)
        contexts = map_batches(
            texts_with_runs, partial(cut_contexts, window=window), CONTEXT_SCHEMA
        )
        buckets = repartition_by_keys(contexts, "bucket").sortWithinPartitions("bucket")
        matches = store(
            map_batches(buckets, partial(match_buckets, window=window), MATCH_SCHEMA),
            "found",
        )
        yield matches.filter("key IS NULL").drop("key")
        representatives = matches.filter("key IS NOT NULL")
        runs = representatives.selectExpr(
            "row", "key", "start", "1 AS n_windows", "0 AS lead"
        )


def _bucket_runs(runs: DataFrame, limit: int, store: Materializer) -> DataFrame:
    """Assign a `bucket` to each run whose anchor is repeated, and collect the `runs` per `row`."""
    key_counts = runs.groupBy("key").count().filter("count > 1")
    salt_counts = store(
        key_counts.select("key", ceil_div(col("count"), limit).alias("parts")), "parts"
    )
    bucket = xxhash64("key", pmod(xxhash64("row", "start", "parts"), col("parts")))
    is_salted = col("parts") > 1
    run = struct(
        bucket.alias("bucket"), is_salted.alias("is_cut"), "start", "n_windows", "lead"
    )
    repeated_runs = join_large(runs, salt_counts, ["key"], "inner")
    return repeated_runs.groupBy("row").agg(collect_list(run).alias("runs"))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    ):
        texts = to_bytes_objects(chunk["text"])
        removed = [
            _merge_ranges(ranges.values, len(text))
            for ranges, text in zip(chunk["ranges"], texts)
        ]
        yield {
            "doc_id": chunk["doc_id"],
            "n_bytes": chunk["n_bytes"],
            "removed": removed,
            "kept": list(map(_remove_spans, texts, removed)),
        }


def _merge_ranges(ranges: pa.StructArray | None, length: int) -> list[tuple[int, int]]:
    """Merge sorted ranges that overlap or are adjacent, clipping them to `length`."""
    if ranges is None:
        return []
    starts, ends = (field.to_numpy() for field in ranges.flatten())
    max_ends = np.minimum(np.maximum.accumulate(ends), length)
    is_gap = starts[1:] > max_ends[:-1]
    is_first = np.append(True, is_gap)
    is_last = np.append(is_gap, True)
    return list(zip(starts[is_first].tolist(), max_ends[is_last].tolist()))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
