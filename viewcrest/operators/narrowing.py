"""Map-side pruning of rows that cannot reach the top N, whichever blacklist entries apply.

Two bounded-size tables are broadcast: a Bloom filter of potentially blacklisted pages, and the
minimum qualifying score per group. If either exceeds its capacity, fewer rows are pruned.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from viewcrest.schemas import PAGE_KEY

FILTER_WORDS = 2**19
MAX_FLOORS = 2**18

_BITS_PER_PAGE = 3


def prefilter_top_n_candidates(
    df: DataFrame, blacklist: DataFrame, keys: Sequence[str], score: str, n: int
) -> DataFrame:
    """Keep every row that could rank in its group's top `n`, whichever `blacklist` entries apply.

    A row is dropped only if `n` non-blacklisted rows in its group have a higher `score`; nulls rank
    lowest. Tie-breaking is left to the caller. `df` is scanned twice but never shuffled.
    """
    thresholds_df = _score_thresholds(_flag_safe(df, blacklist), keys, score, n)
    key_conditions = [col(key).eqNullSafe(col(f"_floor_{key}")) for key in keys]
    below_threshold = isnull(score) | (col(score) < col("_floor"))
    return df.join(
        broadcast(thresholds_df), [*key_conditions, below_threshold], "left_anti"
    )


def _score_thresholds(
    flagged_df: DataFrame, keys: Sequence[str], score: str, n: int
) -> DataFrame:
    """Return each group's nth highest `_safe` score, for the groups with the most rows to prune."""
    score_counts_df = flagged_df.groupBy(*keys, score).agg(
        count_if("_safe").alias("_safe"), count("*").alias("_rows")
    )
    score_window = Window.partitionBy(*keys).orderBy(desc_nulls_last(score))
    return (
        score_counts_df.withColumn("_safe", F.sum("_safe").over(score_window))
        .filter(col("_safe") >= n)
        .groupBy(*keys)
        .agg(F.max(score).alias("_floor"), F.sum("_rows").alias("_rows"))
        .filter(isnotnull("_floor"))
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_FLOORS)
        .select(*(col(key).alias(f"_floor_{key}") for key in keys), "_floor")
    )


def _flag_safe(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add a `_safe` column that is false for blacklisted pages and Bloom filter false positives."""
    bloom_filter_df = (
        _with_bloom_bits(blacklist)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_taken"))
    )
    joined_df = _with_bloom_bits(df).join(broadcast(bloom_filter_df), "_word", "left")
    bits = col("_bits")
    return joined_df.withColumn(
        "_safe", ~bits.eqNullSafe(bits.bitwiseAND(col("_taken")))
    )


def _with_bloom_bits(df: DataFrame) -> DataFrame:
    """Add each page's 64-bit Bloom filter word index (`_word`) and its bitmask (`_bits`)."""
    page_hash = col("_code")
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(page_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_PAGE)
    )
    bitmasks = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return df.withColumn("_code", xxhash64(*PAGE_KEY)).withColumns(
        {
            "_word": pmod(shiftright(page_hash, 6 * _BITS_PER_PAGE), FILTER_WORDS),
            "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), bitmasks),
        }
    )
