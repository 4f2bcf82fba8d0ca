"""Row ID assignment and exact deduplication, without shuffling a whole group to a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    unhex,
)

from viewcrest.llm.columns import pack_document, sanitize_text
from viewcrest.operators.joins import Lookup, join_lookup
from viewcrest.storage import materialize


def assign_row_ids(docs_df: DataFrame) -> DataFrame:
    """Pack each row into `document` and add a unique `row` ID, `text`, `n_bytes` and `digest`.

    The table is materialized to shared storage, so the IDs are stable across passes and retries.
    """
    row_id = monotonically_increasing_id().alias("row")
    digest = unhex(sha2(sanitize_text(), 256)).alias("digest")
    n_bytes = octet_length(sanitize_text()).cast("long").alias("n_bytes")
    indexed_df = materialize(
        docs_df.select(row_id, n_bytes, digest, pack_document()), "documents"
    )
    return indexed_df.withColumn("text", sanitize_text("document.text"))


def find_exact_duplicates(indexed_df: DataFrame) -> DataFrame:
    """Return each `row` with a duplicated `digest`, and its group's lowest row ID as `original`."""
    digest_groups_df = indexed_df.groupBy("digest").agg(
        F.min("row").alias("original"), count("*").alias("n")
    )
    duplicate_digests_df = digest_groups_df.filter(col("n") > 1).drop("n")
    return join_lookup(
        indexed_df.select("row", "digest"), duplicate_digests_df, ["digest"], "inner"
    ).drop("digest")


def drop_exact_duplicates(indexed_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Keep one row for each distinct text."""
    ids_to_drop_df = duplicates_df.filter(col("row") != col("original")).select("row")
    return RowIdBitmap(ids_to_drop_df).drop(indexed_df)


class RowIdBitmap:
    """A set of `row` IDs for filtering a wide table without an unnecessary shuffle.

    Row IDs are dense, so the set is stored as 64-bit masks. This lets it hold up to 64 times as
    many IDs as a plain list while still passing the broadcast size check.
    """

    def __init__(self, row_ids_df: DataFrame):
        mask = expr("bit_or(1L << int(row % 64)) AS _mask")
        self._masks = Lookup(
            row_ids_df.groupBy(expr("row DIV 64 AS _word")).agg(mask), ["_word"]
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set."""
        return self._with_bit(df, 1)

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in the set."""
        return self._with_bit(df, 0)

    def _with_bit(self, df: DataFrame, bit: int) -> DataFrame:
        keyed_df = df.selectExpr("*", "row DIV 64 AS _word")
        joined_df = self._masks.join(keyed_df, "left", hot_keys=False)
        return joined_df.filter(f"getbit(nvl(_mask, 0), int(row % 64)) = {bit}").drop(
            "_word", "_mask"
        )


def join_on_row_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `row`, which is assumed to be unique in `lookup_df` and never skewed."""
    return Lookup(lookup_df, ["row"]).join(df, how, hot_keys=False)


def number_duplicates(df: DataFrame, key_col: str) -> DataFrame:
    """Add a `copy` column that numbers the rows from 0 within each value of `key_col`.

    Only rows with duplicate keys are shuffled. Each partition's rows are numbered separately and
    offset by the count in earlier partitions, so a hot key is never gathered in a single task.
    """
    duplicate_keys_df = materialize(
        df.groupBy(key_col).count().filter("count > 1").select(key_col), "repeated"
    )
    lookup = Lookup(duplicate_keys_df, [key_col])
    duplicates_df = lookup.join(df, "left_semi").withColumn(
        "_slice", spark_partition_id()
    )
    duplicates_df = materialize(duplicates_df, "repeats")
    group_cols = [key_col, "_slice"]
    running_count = F.sum("count").over(Window.partitionBy(key_col).orderBy("_slice"))
    offsets_df = (
        duplicates_df.groupBy(group_cols)
        .count()
        .select(*group_cols, (running_count - col("count")).alias("copy"))
    )
    local_index = row_number().over(Window.partitionBy(group_cols).orderBy(key_col)) - 1
    numbered_df = join_lookup(
        duplicates_df, offsets_df, group_cols, "inner", hot_keys=False
    )
    numbered_df = numbered_df.withColumn("copy", col("copy") + local_index).drop(
        "_slice"
    )
    return (
        lookup.join(df, "left_anti").withColumn("copy", lit(0)).unionByName(numbered_df)
    )
