"""Per-document token counts for flat token files that have no index.

Each file is a raw array of token IDs in which a separator terminates each document. Files are split
into fixed-size blocks, and each block is scanned for separators independently. A prefix scan over
small per-block summaries then gives each block the number of preceding documents and the offset of
the previous separator. Files of any size are therefore read in parallel, and a document may span
any number of blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    size,
    when,
)

from viewcrest.llm.columns import ColumnBatch, ceil_div, map_batches
from viewcrest.llm.files import open_file
from viewcrest.operators.joins import join_lookup
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.operators.ranges import expand_range
from viewcrest.storage import escaped, materialize, qualify_path

BLOCK_TOKENS = 4 * 1024 * 1024

_BLOCK_SCHEMA = "file string, start long, stop long, is_last boolean, ends array<long>"


def count_tokens(
    spark: SparkSession,
    location: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in a token file, or in all files under a directory.

    The columns are `file`, `doc_index` (zero-based per file), `start` (offset in tokens), `n_tokens`
    (excluding the separator) and `terminated`. Consecutive separators delimit an empty document.
    Tokens after a file's last separator form a document with `terminated` set to false, and an empty
    file produces no rows. `dtype` is the NumPy dtype of a token ID. A file that is truncated in the
    middle of a token raises an error.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"Ids of type {dtype} cannot hold the separator {separator}.")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(escaped(qualify_path(spark, location))).select("path", "length")
    n_blocks = ceil_div(col("length"), block_tokens * token_dtype.itemsize)
    blocks = repartition_by_keys(
        expand_range(files, lit(0).cast("long"), n_blocks, "block"), "path", "block"
    )
    scan = partial(
        _scan_blocks, separator=separator, kind=token_dtype, block_tokens=block_tokens
    )
    summaries = {"n_ends": size("ends"), "last_end": array_max("ends")}
    return _blocks_to_documents(
        materialize(
            map_batches(blocks, scan, _BLOCK_SCHEMA).withColumns(summaries), "blocks"
        )
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, kind: np.dtype, block_tokens: int
) -> Iterator[ColumnBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        n_tokens, trailing_bytes = divmod(block["length"], kind.itemsize)
        if trailing_bytes:
            raise ValueError(f"{block['path']} ends in the middle of a token.")
        start = block["block"] * block_tokens
        stop = min(start + block_tokens, n_tokens)
        with open_file(block["path"]) as file:
            content = file.read_at(
                (stop - start) * kind.itemsize, start * kind.itemsize
            )
        end_offsets = start + np.flatnonzero(
            np.frombuffer(content, kind, stop - start) == separator
        )
        yield {
            "file": [block["path"]],
            "start": [start],
            "stop": [stop],
            "is_last": [stop == n_tokens],
            "ends": [end_offsets],
        }


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    """Convert each block's separator offsets into one row per document."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        "file",
        "start",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    has_trailing_tokens = col("is_last") & (
        greatest("last_end", "end_before") < col("stop") - 1
    )
    end_offsets = when(
        has_trailing_tokens, array_append("ends", col("stop"))
    ).otherwise(col("ends"))
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    spans = posexplode(
        arrays_zip(previous_ends.alias("after"), col("ends").alias("end"))
    )
    return (
        join_lookup(blocks, prefix_stats, ["file", "start"], "inner", hot_keys=False)
        .withColumn("ends", end_offsets)
        .select("file", "stop", "n_before", spans.alias("place", "span"))
        .selectExpr(
            "file",
            "n_before + place AS doc_index",
            "span.after + 1 AS start",
            "span.end - span.after - 1 AS n_tokens",
            "span.end < stop AS terminated",
        )
    )
