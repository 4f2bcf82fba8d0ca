"""Compute exact pairwise intersection sizes for very large sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from viewcrest.operators.joins import join_lookup
from viewcrest.storage import materialize

# Encode a membership pattern's set IDs as one bitmask per block of 64 sets.
_BITMASKS_SQL = """
inline(transform(array_distinct(transform(numbers, n -> n DIV 64)), b -> named_struct(
    'block', b,
    'mask', aggregate(filter(numbers, n -> n DIV 64 = b), 0L, (m, n) -> m | 1L << int(n % 64))
)))"""


def set_overlaps(
    memberships_df: DataFrame, set_col: str, element_col: str
) -> DataFrame:
    """Return the intersection size (`shared`) and Jaccard index of each pair of overlapping sets.

    `memberships_df` has one row per set and element. Elements that belong to the same sets are
    counted together as one membership pattern. To avoid exploding patterns into pairs, their sets
    are encoded as bitmasks, whose bits are summed map-side into each set's row of the overlap matrix.
    """
    unique_id = monotonically_increasing_id()
    patterns_df = materialize(
        memberships_df.groupBy(element_col)
        .agg(sort_array(collect_list(set_col)).alias("sets"))
        .groupBy("sets")
        .agg(count("*").alias("elements"))
        .withColumn("pattern", unique_id),
        "set-patterns",
    ).select("pattern", "elements", explode("sets").alias("name"))
    set_sizes_df = patterns_df.groupBy("name").agg(F.sum("elements").alias("size"))
    sets_df = materialize(set_sizes_df.withColumn("number", unique_id), "sets")

    bit_sums_sql = ", ".join(
        f"sum(getbit(mask, {bit}) * elements)" for bit in range(64)
    )
    overlaps_df = (
        join_lookup(patterns_df, sets_df.drop("size"), ["name"], "inner")
        .groupBy("pattern", "elements")
        .agg(collect_list("number").alias("numbers"))
        .selectExpr("*", _BITMASKS_SQL)
        .select(explode("numbers").alias("one"), "block", "mask", "elements")
        .groupBy("one", "block")
        .agg(expr(f"array({bit_sums_sql})").alias("row"))
        .select("one", "block", posexplode("row").alias("bit", "shared"))
        .filter(col("shared") > 0)
        .withColumn("other", 64 * col("block") + col("bit"))
    )
    jaccard = col("shared") / (col("first_size") + col("second_size") - col("shared"))
    return (
        overlaps_df.join(sets_df.toDF("first", "first_size", "one"), "one")
        .join(sets_df.toDF("second", "second_size", "other"), "other")
        .filter(col("first") < col("second"))
        .select("first", "second", "shared", jaccard.alias("jaccard"))
    )
