"""Reader for text files served over HTTP(S). Each file is streamed by a single task."""

import gzip
from collections.abc import Iterator, Sequence
from functools import partial
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

WEB_SCHEMES = ("http", "https")
TIMEOUT_SECONDS = 120

_BATCH_BYTES = 8 * 1024 * 1024


def is_url(location: str) -> bool:
    """Return whether `location` must be downloaded rather than read via Spark's file systems."""
    return urlsplit(location).scheme in WEB_SCHEMES


def download_lines(
    spark: SparkSession,
    urls: Sequence[str],
    *,
    connections: int = 1,
    skip_absent: bool = False,
) -> DataFrame:
    """Download `urls` as rows of `file_no` (the index in `urls`), `line_no` and `line_text`.

    Files ending in .gz are decompressed, and an empty file yields one blank line. At most
    `connections` downloads run concurrently. An interrupted download fails its task, which Spark
    then retries. With `skip_absent`, a missing file yields no rows instead of raising an error.
    """
    numbers = spark.range(len(urls), numPartitions=max(1, min(connections, len(urls))))
    fetch_batches = partial(
        _fetch_record_batches, urls=list(urls), skip_absent=skip_absent
    )
    lines_df = numbers.mapInArrow(
        fetch_batches, "file_no long, line_no long, line_text binary"
    )
    return lines_df.withColumn("line_text", col("line_text").cast("string"))


def fetch_lines(url: str, skip_absent: bool = False) -> Iterator[list[bytes]]:
    """Yield the lines of one file in batches of a few megabytes."""
    try:
        response = urlopen(url, timeout=TIMEOUT_SECONDS)
    except OSError as error:
        if skip_absent and _is_not_found_error(error):
            return
        raise
    with response:
        stream = gzip.GzipFile(fileobj=response) if url.endswith(".gz") else response
        lines = stream.readlines(_BATCH_BYTES) or [b"\n"]
        while lines:
            yield b"".join(lines).splitlines()
            lines = stream.readlines(_BATCH_BYTES)
        if getattr(response, "length", None):
            raise ConnectionError(f"{url} ended {response.length} bytes early.")


def _fetch_record_batches(
    numbers: Iterator[pa.RecordBatch], urls: list[str], skip_absent: bool
) -> Iterator[pa.RecordBatch]:
    for file_no in (
        url_index for batch in numbers for url_index in batch["id"].to_pylist()
    ):
        line_offset = 0
        for lines in fetch_lines(urls[file_no], skip_absent):
            yield pa.record_batch(
                {
                    "file_no": np.full(len(lines), file_no),
                    "line_no": np.arange(line_offset, line_offset + len(lines)),
                    "line_text": pa.array(lines, pa.binary()),
                }
            )
            line_offset += len(lines)


def _is_not_found_error(error: OSError) -> bool:
    if isinstance(error, HTTPError):
        return error.code == HTTPStatus.NOT_FOUND
    return isinstance(getattr(error, "reason", None), FileNotFoundError)
