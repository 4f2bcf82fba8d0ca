"""Deterministic writer and reader for sharded WARC archives.

Records are range-partitioned and sorted by URL. Each task streams one range to storage, rolling over
to a new file whenever the next record would push the compressed size over the limit. Range bounds,
record IDs and file names depend only on the content, so the output is byte-identical regardless of
input partitioning, and task retries are idempotent.

A file is committed under its final name only once it is complete, and the manifest is written last.
Readers only read files listed in the manifest, so they never see a partial archive.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from viewcrest.llm.arrays import SLICE_SIZE, to_bytes_objects, slice_by_size
from viewcrest.llm.columns import (
    ColumnBatch,
    map_batches,
    sanitize_text,
    with_computed_columns,
)
from viewcrest.llm.copies import number_duplicates
from viewcrest.llm.files import committed_file, open_file
from viewcrest.llm.warc_records import (
    build_warcinfo_member,
    build_page_member,
    parse_pages,
)
from viewcrest.operators.joins import Lookup, join_large
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.storage import SUCCESS_MARKER, escaped, exists, qualify_path, workspace

MAX_FILE_BYTES = 1_000_000_000
MIN_REVISIT_BYTES = 100
EPOCH = "1970-01-01T00:00:00Z"

_MANIFEST_SCHEMA = (
    "file string, n_records long, n_bytes long, sha256 string, first_url string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, response_id string, "
    "payload binary, file string"
)

# A range's uncompressed size is capped at this multiple of the file size limit. Smaller inputs are
# still split into about `_DEFAULT_NUM_RANGES` ranges to keep the write parallel.
_FILES_PER_RANGE = 8
_DEFAULT_NUM_RANGES = 64
_SAMPLES_PER_RANGE = 16
_HEADER_BYTES = 500


def write_warc(
    pages: DataFrame,
    location: str,
    max_file_bytes: int = MAX_FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = EPOCH,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    `page_id` (nulls last) becomes the response record and the others become revisit records, even
    if the rows are exact duplicates. Null `html` is written as an empty payload and a missing URL as
    `about:blank`. Spaces, control characters and non-ASCII characters in URLs are percent-encoded.
    Other columns are ignored.

    Only a single-record file can exceed `max_file_bytes`. Empty input produces an empty manifest. A
    complete archive is never overwritten, but an interrupted run is safe to retry.
    """
    spark = pages.sparkSession
    location = qualify_path(pages.sparkSession, location)
    if _is_archive_complete(spark, location):
        raise FileExistsError(f"{location} already holds an archive.")
    records = _prepare_records(pages)
    with workspace(spark, "warc") as store:
        metadata = store(records.drop("payload"), "catalog")
        originals = Lookup(
            store(_find_original_records(metadata, min_revisit_bytes), "originals"),
            ["digest"],
        )
        bounds = _range_bounds(_with_original(metadata, originals), max_file_bytes)
        sorted_records = _partition_and_sort_by_range(
            _with_original(records, originals), bounds
        )
        write = partial(
            _write_ranges, location=location, limit=max_file_bytes, date=date
        )
        files = store(map_batches(sorted_records, write, _MANIFEST_SCHEMA), "files")
        manifest = files.repartition(1).sortWithinPartitions("file")
        manifest.write.json(f"{location}/manifest", mode="append")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return `n_records`, `n_bytes`, `sha256` and `first_url` for each `file` of a complete archive."""
    if not _is_archive_complete(spark, location):
        raise FileNotFoundError(f"{location} holds no finished archive.")
    # Deduplicate: a run interrupted just before its success marker leaves the same rows as its retry.
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .json(f"{escaped(location)}/manifest")
        .distinct()
    )


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive's page records, validating them against their digests and the manifest.

    A revisit record has an empty `payload`, and its `response_id` is the `record_id` of the response
    that holds the payload. For a response record, `response_id` equals `record_id`.
    """
    read = partial(_read_files, location=qualify_path(spark, location))
    return map_batches(
        repartition_by_keys(read_manifest(spark, location), "file"),
        read,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, adding the response's page ID as `refers_to`."""
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    response_values = responses.select(
        "response_id", col("page_id").alias("refers_to"), *columns
    )
    revisits = records.filter(is_revisit).drop(*columns)
    resolved = join_large(revisits, response_values, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _is_archive_complete(spark: SparkSession, location: str) -> bool:
    return exists(spark, f"{location}/manifest/{SUCCESS_MARKER}")


def _prepare_records(pages: DataFrame) -> DataFrame:
    normalized = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    row_hash = xxhash64(to_json(struct("page_id", "url")), "payload")
    record_id = sha2(to_json(struct("page_id", "url", "digest", "copy")), 256).substr(
        1, 32
    )
    return (
        number_duplicates(normalized.withColumn("identity", row_hash), "identity")
        .withColumns(
            {"digest": sha2("payload", 256), "n_bytes": octet_length("payload")}
        )
        .withColumn("record_id", record_id)
        .drop("identity", "copy")
    )


def _sort_key() -> Column:
    return concat_ws("\0", coalesce("url", lit("")), "record_id").cast("binary")


def _find_original_records(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the `original` record for each payload `digest` that will be deduplicated."""
    precedence = struct(
        isnull("page_id").alias("unnamed"), "page_id", "record_id", "url"
    )
    by_digest = metadata.filter(col("n_bytes") >= min_revisit_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min(precedence).alias("original"), F.count("*").alias("n")
    )
    return digest_counts.filter(col("n") > 1).drop("n")


def _with_original(records: DataFrame, originals: Lookup) -> DataFrame:
    """Add the `original` record that each revisit refers to. It is null for responses."""
    original = when(col("original.record_id") != col("record_id"), col("original"))
    return originals.join(records, "left").withColumn("original", original)


def _range_bounds(metadata: DataFrame, max_file_bytes: int) -> np.ndarray:
    """Return the sort keys that split the records into ranges of roughly equal size.

    The bounds come from a hash-based, size-weighted sample of about 16 keys per range.
    """
    record_bytes = when(isnull("original"), col("n_bytes")).otherwise(0) + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(record_bytes)).first()[0] or 0
    range_bytes = min(
        max(total_bytes // _DEFAULT_NUM_RANGES, SLICE_SIZE),
        _FILES_PER_RANGE * max_file_bytes,
    )
    bytes_per_sample = max(range_bytes // _SAMPLES_PER_RANGE, 1)
    sample = metadata.filter(
        pmod(xxhash64("record_id"), lit(bytes_per_sample)) < record_bytes
    )
    keys = np.sort(
        to_bytes_objects(sample.select(_sort_key()).toArrow()[0].combine_chunks())
    )
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _partition_and_sort_by_range(records: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Return one sorted partition per `range`, dropping revisit payloads before the shuffle."""

    def assign_ranges(keys: pa.Array) -> ColumnBatch:
        return {"range": np.searchsorted(bounds, to_bytes_objects(keys))}

    payload = when(isnull("original"), col("payload"))
    with_range = with_computed_columns(
        records.withColumn("payload", payload), assign_ranges, _sort_key(), "range int"
    )
    partitioned = with_range.repartitionById(len(bounds) + 1, "range")
    return partitioned.sortWithinPartitions("range", _sort_key())


def _write_ranges(
    batches: Iterator[pa.RecordBatch], location: str, limit: int, date: str
) -> Iterator[ColumnBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["payload"])
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for range_id, range_pages in groupby(pages, itemgetter("range")):
        members = ((page["url"], build_page_member(page, date)) for page in range_pages)
        yield from _write_rolling_files(
            members, location, f"part-{range_id:06d}", limit, date
        )


def _write_rolling_files(
    members: Iterator[tuple[str, bytes]],
    location: str,
    prefix: str,
    limit: int,
    date: str,
) -> Iterator[ColumnBatch]:
    """Write one range's gzip members, rolling over at `limit` bytes. Yield a manifest row per file."""
    url, member = next(members)
    for file_index in count():
        file_name = f"{prefix}-{file_index:05d}.warc.gz"
        first_url = url
        n_records = 0
        warcinfo = build_warcinfo_member(file_name, date)
        n_bytes = len(warcinfo)
        digest = hashlib.sha256(warcinfo)
        with committed_file(f"{location}/{file_name}") as stream:
            stream.write(warcinfo)
            while member and (not n_records or n_bytes + len(member) <= limit):
                stream.write(member)
                digest.update(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                url, member = next(members, (None, None))
        yield {
            "file": [file_name],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
            "sha256": [digest.hexdigest()],
            "first_url": [first_url],
        }
        if not member:
            return


def _read_files(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[ColumnBatch]:
    buffer, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for page in _read_file(location, entry["file"], entry["n_records"]):
            buffer.append(page)
            buffered_bytes += len(page["payload"]) + _HEADER_BYTES
            if buffered_bytes >= SLICE_SIZE:
                yield _rows_to_fields(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _rows_to_fields(buffer)


def _read_file(location: str, file_name: str, expected_count: int) -> Iterator[dict]:
    n_records = 0
    with open_file(f"{location}/{file_name}") as raw:
        for n_records, page in enumerate(
            parse_pages(io.BufferedReader(gzip.open(raw))), 1
        ):
            yield {**page, "file": file_name}
    if n_records != expected_count:
        raise ValueError(
            f"{file_name} has {n_records} records, but the manifest lists {expected_count}."
        )


def _rows_to_fields(rows: list[dict]) -> ColumnBatch:
    return {name: [row[name] for row in rows] for name in rows[0]}
