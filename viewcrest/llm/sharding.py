"""Partition a corpus into size-bounded shards by extendible hashing, with no UDFs.

Every document has a hash address, and a bucket holds the addresses that share a bit prefix. Only
buckets over the byte limit are split on the next bit (Fagin et al., "Extendible Hashing", TODS
1979), so when the corpus grows, only documents in overflowing shards are reassigned.

A bucket id is a 1 bit followed by its prefix: bucket 1 is the root, and bucket `n` splits into `2n`
and `2n + 1`. The leading bits of an address come from the key, so rows with the same key are
co-located unless they are too large for one shard. The remaining bits come from the text and a
duplicate index, so even identical rows can be split across shards.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from viewcrest.llm.columns import pack_document, sanitize_text
from viewcrest.llm.copies import number_duplicates
from viewcrest.operators.joins import join_lookup
from viewcrest.storage import (
    Materializer,
    escaped,
    materialize,
    qualify_path,
    workspace,
)

MAX_SHARD_BYTES = 16 * 1024 * 1024

_KEY_BITS = 32
_ADDRESS_BITS = 62
_BITS_PER_PASS = 12
_DEPTHS_PER_LEVEL = 3


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their `shard`, and each shard's `depth`, `n_documents`, `n_bytes`.

    A document's size is the UTF-8 byte length of its text. No shard exceeds `max_bytes`, except
    that a single document over the limit gets its own shard. Null is treated as a regular key. The
    result is independent of input order and partitioning, except that rows with the same key and
    text may swap shards.
    """
    if max_bytes < 1:
        raise ValueError(f"A shard must hold at least one byte, not {max_bytes}.")
    hashed_df = _with_bucket_address(docs, key)
    with workspace(docs.sparkSession, "sharding") as store:
        doc_sizes = store(hashed_df.select("address", "n_bytes"), "weights")
        shards = materialize(
            _split_oversized_buckets(doc_sizes, max_bytes, store), "shards"
        )
    assigned_df = _lookup_shards(hashed_df, shards)
    result_df = assigned_df.select(
        col("document").dropFields("shard").alias("document"), "shard"
    )
    return result_df.select("document.*", "shard"), shards


def write_shards(
    docs: DataFrame,
    location: str,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
) -> DataFrame:
    """Write one Parquet file per shard, sorted by key, and return the written documents.

    Files are written to `documents/shard=N` under `location`, and existing data is never
    overwritten. The sibling `shards` table is written last.
    """
    spark = docs.sparkSession
    location = qualify_path(docs.sparkSession, location)
    assigned_df, shards = assign_shards(docs, max_bytes, key)
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", key)
    sorted_df.write.parquet(
        f"{location}/documents", partitionBy="shard", compression="zstd"
    )
    shards.write.parquet(f"{location}/shards")
    return spark.read.schema(assigned_df.schema).parquet(
        f"{escaped(location)}/documents"
    )


def _with_bucket_address(docs: DataFrame, key: str) -> DataFrame:
    """Return each `document` with its `n_bytes` and `address` (its bucket id at maximum depth)."""
    hashed_df = docs.select(
        pack_document(),
        octet_length(sanitize_text()).alias("n_bytes"),
        xxhash64(key).alias("key_hash"),
        xxhash64(key, "text").alias("identity"),
    )
    suffix_bits = _ADDRESS_BITS - _KEY_BITS
    key_prefix = shiftrightunsigned("key_hash", 64 - _KEY_BITS)
    row_suffix = shiftrightunsigned(xxhash64("identity", "copy"), 64 - suffix_bits)
    address = shiftleft(key_prefix, suffix_bits) + row_suffix + (1 << _ADDRESS_BITS)
    return number_duplicates(hashed_df, "identity").select(
        "document", "n_bytes", address.alias("address")
    )


def _bucket_at_depth(address_col: str, depth: int | str) -> Column:
    return expr(f"shiftright({address_col}, {_ADDRESS_BITS} - {depth})").alias("bucket")


def _split_oversized_buckets(
    doc_sizes: DataFrame, max_bytes: int, store: Materializer
) -> DataFrame:
    """Split oversized buckets and return the leaf buckets. Each pass resolves several depths."""
    shards = []
    for min_depth in range(0, _ADDRESS_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, _ADDRESS_BITS)
        buckets = store(
            _compute_bucket_sizes(doc_sizes, min_depth, max_depth, max_bytes), "buckets"
        )
        shards.append(buckets.filter("parent_splits AND NOT splits"))
        oversized = buckets.filter(f"splits AND depth = {max_depth}").select("bucket")
        if oversized.isEmpty():
            break
        bucketed_df = doc_sizes.select("*", _bucket_at_depth("address", max_depth))
        unassigned_df = join_lookup(bucketed_df, oversized, ["bucket"], "left_semi")
        doc_sizes = store(unassigned_df.drop("bucket"), "weights")
    return reduce(DataFrame.union, shards).select(
        col("bucket").alias("shard"), "depth", "n_documents", "n_bytes"
    )


def _compute_bucket_sizes(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return non-empty buckets in the depth range, flagging whether each and its parent split."""
    agg_funcs = {"n_documents": F.sum, "n_bytes": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    doc_stats = doc_sizes.selectExpr(
        "1L AS n_documents", "n_bytes", "address AS low", "address AS high"
    )
    deepest_buckets = doc_stats.groupBy(_bucket_at_depth("low", max_depth)).agg(
        *agg_exprs
    )
    exploded_df = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = exploded_df.groupBy("depth", _bucket_at_depth("low", "depth")).agg(
        *agg_exprs
    )

    def should_split(get_stat) -> Column:
        return (get_stat("n_bytes") > max_bytes) & (get_stat("low") < get_stat("high"))

    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_splits = should_split(
        lambda name: agg_funcs[name](name).over(sibling_window)
    )
    return buckets.withColumns(
        {
            "splits": should_split(col),
            "parent_splits": (col("depth") == 0) | parent_splits,
        }
    )


def _lookup_shards(hashed_df: DataFrame, shards: DataFrame) -> DataFrame:
    """Look up each address's shard in a directory with one slot per prefix at the global depth.

    A hot key makes a few shards much deeper than the rest. The directory then uses several levels,
    so that no shard occupies more than four slots, and each address matches on exactly one level.
    """
    levels = []
    for depth in sorted(
        (row[0] for row in shards.select("depth").distinct().collect())
    )[::-1]:
        if not levels or depth <= levels[-1] - _DEPTHS_PER_LEVEL:
            levels.append(depth)
    levels = lit(levels or [0])
    shard_level = array_min(F.filter(levels, lambda level: level >= col("depth")))
    directory = shards.select(
        "shard", (shard_level - col("depth")).alias("spare")
    ).selectExpr(
        "explode(sequence(shiftleft(shard, spare), shiftleft(shard + 1, spare) - 1)) AS bucket",
        "shard",
    )
    probes = hashed_df.withColumn("level", explode(levels))
    probes = probes.select("document", _bucket_at_depth("address", "level"))
    return join_lookup(probes, directory, ["bucket"], "inner")
