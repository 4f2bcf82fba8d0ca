"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

1. Each distinct text is indexed under every (coordinate, value) pair of its signature.
2. Prefix filtering: two signatures that agree in T coordinates still share a posting list after
   each skips its T - 1 longest lists (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms
   for Approximate String Searches", ICDE 2008). Only the remaining prefix is merged, so the long
   lists caused by boilerplate are rarely read.
3. A posting list's leader is the smallest row ID that shares a list with any of its members. Lists
   with the same leader form a neighbourhood. A task merges these lists, counts each candidate's
   collisions including those in the skipped lists, and verifies candidates with at least T against
   the full shingle sets. It emits a spanning forest rather than all pairs.
4. A neighbourhood too large for one task is first split into overlapping random tiles, which
   connect most of it at linear cost. Members outside its largest component are then tiled against
   all other members, so no edge between components is missed. The cost of this step is the number
   of such members times the size of the neighbourhood.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewcrest.llm.columns import ceil_div, compute_columns, map_batches
from viewcrest.llm.copies import (
    RowIdBitmap,
    find_exact_duplicates,
    join_on_row_id,
    assign_row_ids,
    drop_exact_duplicates,
)
from viewcrest.llm.minhash import SimilarityConfig, link_tiles, sign
from viewcrest.operators.components import connected_components
from viewcrest.operators.joins import join_large, join_lookup
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.storage import Materializer, materialize, workspace

TILE_BYTES = 1024 * 1024


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A text shorter than the
    shingle width forms a single shingle; a text without words matches nothing. `component_id` is
    the smallest `doc_id` in the row's connected component of near-duplicates, or null if all IDs
    are null. Rows with that ID are flagged as `kept`. `tile_bytes` bounds task memory and does not
    affect the result.
    """
    components_df = _assign_equivalence_classes(
        assign_row_ids(docs), similarity, tile_bytes
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return components_df.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep exactly one row per component, with the smallest `doc_id`, even if IDs are not unique."""
    indexed_df = assign_row_ids(docs)
    duplicates_df = (
        _assign_equivalence_classes(indexed_df, similarity, tile_bytes)
        .filter("row != keeper")
        .select("row")
    )
    return RowIdBitmap(duplicates_df).drop(indexed_df).select("document.*")


def _assign_equivalence_classes(
    indexed_df: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return each `row` with its `component_id` and its component's canonical row ID, `keeper`."""
    with workspace(indexed_df.sparkSession, "near-duplicates") as store:
        signature_schema = "n_shingles long, signature array<long>"
        signature_cols = compute_columns(
            partial(sign, similarity=similarity), col("text"), signature_schema
        )
        signatures_df = store(
            indexed_df.select("row", "document.doc_id", "digest", signature_cols),
            "signatures",
        )
        exact_duplicates_df = store(
            find_exact_duplicates(signatures_df.filter("n_shingles > 0")), "copies"
        )
        distinct_df = drop_exact_duplicates(
            signatures_df.select("row", "signature"), exact_duplicates_df
        )
        prefixes_df = store(
            _prefix_postings(distinct_df, similarity.min_matches, store), "prefixes"
        )
        members_df = store(_candidate_neighbourhoods(prefixes_df), "members")
        texts_df = store(
            RowIdBitmap(members_df).keep(indexed_df.select("row", "text")), "texts"
        )
        members_df = store(
            _with_tile_weights(members_df, texts_df, similarity, tile_bytes), "members"
        )

        def find_edges(tiled_df: DataFrame) -> DataFrame:
            joined_df = join_large(
                tiled_df.select("row", "tile", "label", "keys"),
                texts_df,
                ["row"],
                "inner",
            )
            sorted_df = repartition_by_keys(joined_df, "tile").sortWithinPartitions(
                "tile", "row"
            )
            link_partition = partial(link_tiles, similarity=similarity)
            return store(
                map_batches(sorted_df, link_partition, "label long, other long"),
                "links",
            )

        roots_df = connected_components(
            find_edges(_random_tiles(members_df, tile_bytes)).union(exact_duplicates_df)
        )
        oversized_df = members_df.filter(col("total") > tile_bytes)
        extra_edges_df = find_edges(
            _outsider_tiles(oversized_df, roots_df, tile_bytes, store)
        )
        if not extra_edges_df.isEmpty():
            roots_df = connected_components(roots_df.union(extra_edges_df))
        return materialize(_with_component_ids(signatures_df, roots_df), "classes")


def _prefix_postings(
    signatures_df: DataFrame, min_matches: int, store: Materializer
) -> DataFrame:
    """Return the (`row`, `key`) postings left after each row skips its longest posting lists."""
    postings_df = signatures_df.select("row", explode("signature").alias("key"))
    key_counts_df = store(
        postings_df.groupBy("key").count().filter("count > 1"), "lengths"
    )
    shared_postings_df = join_large(postings_df, key_counts_df, ["key"], "inner")
    longest_first = sort_array(collect_list(struct("count", "key")), asc=False)
    row_keys_df = shared_postings_df.groupBy("row").agg(
        longest_first["key"].alias("keys")
    )
    return row_keys_df.select(
        "row", explode(F.slice("keys", min_matches, size("keys"))).alias("key")
    )


def _candidate_neighbourhoods(prefixes_df: DataFrame) -> DataFrame:
    """Group postings by their list's `leader` and by `row`, collecting the posting list `keys`."""

    def assign_leaders(postings_df: DataFrame, id_col: str) -> DataFrame:
        leaders_df = postings_df.groupBy("key").agg(
            F.min(id_col).alias("leader"), count("*").alias("n")
        )
        return join_large(
            prefixes_df, leaders_df.filter("n > 1").drop("n"), ["key"], "inner"
        )

    keys = collect_list("key").alias("keys")
    min_neighbours_df = (
        assign_leaders(prefixes_df, "row")
        .groupBy("row")
        .agg(F.min("leader").alias("met"), keys)
    )
    assigned_df = assign_leaders(
        min_neighbours_df.select("met", explode("keys").alias("key")), "met"
    )
    return assigned_df.groupBy("leader", "row").agg(keys)


def _with_tile_weights(
    members_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    tile_bytes: int,
) -> DataFrame:
    """Add each member's `weight`, a capped size in bytes, and its neighbourhood's `total` weight."""
    n_bytes = octet_length("text") + 8 * similarity.coordinates
    weight = least(n_bytes, lit(max(tile_bytes // 4, 1))).alias("weight")
    weighted_df = join_on_row_id(members_df, texts_df.select("row", weight))
    totals_df = weighted_df.groupBy("leader").agg(F.sum("weight").alias("total"))
    return join_lookup(weighted_df, totals_df, ["leader"], "inner")


def _hash_block_id(n_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("leader", "row", lit(salt)), n_blocks)


def _random_tiles(members_df: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign one `tile` per neighbourhood, or up to two random tiles per member if oversized."""
    total = col("total")
    n_blocks = when(total > tile_bytes, ceil_div(2 * total, tile_bytes)).otherwise(1)
    block_id = explode(
        array_distinct(array(_hash_block_id(n_blocks, 1), _hash_block_id(n_blocks, 2)))
    )
    tiled_df = members_df.withColumn("block", block_id)
    return tiled_df.withColumns(
        {"tile": xxhash64("leader", "block"), "label": col("row")}
    )


def _outsider_tiles(
    members_df: DataFrame, roots_df: DataFrame, tile_bytes: int, store: Materializer
) -> DataFrame:
    """Build tiles pairing each member outside a neighbourhood's largest component with all others."""
    labelled_df = join_on_row_id(members_df, roots_df.toDF("row", "label"), "left")
    labelled_df = store(
        labelled_df.withColumn("label", coalesce("label", "row")), "labelled"
    )
    component_weights_df = labelled_df.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    cores_df = component_weights_df.groupBy("leader").agg(
        F.max(struct("weight", "label")).alias("core")
    )

    n_outer_blocks = ceil_div(col("total") - col("core.weight"), tile_bytes)
    n_core_blocks = ceil_div(col("core.weight"), tile_bytes)
    in_core = col("label") == col("core.label")
    block_id = when(in_core, n_outer_blocks + _hash_block_id(n_core_blocks)).otherwise(
        _hash_block_id(n_outer_blocks)
    )
    n_partners = when(in_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks)
    return (
        join_lookup(labelled_df, store(cores_df, "cores"), ["leader"], "inner")
        .filter(n_outer_blocks > 0)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("tile", xxhash64("leader", sort_array(array(block_id, "partner"))))
    )


def _with_component_ids(signatures_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = join_on_row_id(
        signatures_df.drop("signature"), roots_df.toDF("row", "root"), "left"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "row")
    canonical_df = (
        joined_df.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    with_roots_df = joined_df.withColumn("root", coalesce("root", "row"))
    return join_lookup(with_roots_df, canonical_df, ["root"], "left").select(
        "row",
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("first.row", "row").alias("keeper"),
    )
