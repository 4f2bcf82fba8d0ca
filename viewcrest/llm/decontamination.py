"""Detect documents that contain exact or approximate copies of benchmark items.

The benchmark is indexed in blocks of bounded size, and the corpus is scanned against each block
without a shuffle. Every window of every text is considered; see `viewcrest.llm.edit_search` for the
search algorithm.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from viewcrest.llm.arrays import hash_strings, split_words
from viewcrest.llm.columns import (
    ColumnBatch,
    compute_columns,
    pack_document,
    sanitize_text,
)
from viewcrest.llm.edit_search import MAX_PASSAGE_WORDS, PassageIndex
from viewcrest.operators.joins import join_lookup
from viewcrest.storage import materialize, workspace

BLOCK_BYTES = 2 * 1024 * 1024

# Matches word separators, and captures characters of scripts that are tokenized per character.
_WORD_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM ]"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and target recall for contamination detection.

    Words are lowercased runs of letters and digits. A text contains an item if inserting, deleting
    or substituting at most `edit_percent` percent of the item's words yields a span of the text.
    Items longer than 64 words are split evenly into passages, and a match on any passage counts.
    Items shorter than `min_words` words are ignored because they can occur by chance.

    Exact copies are always detected. Copies with the maximum allowed number of edits, at random
    positions, are detected with probability `recall`. There are no false positives.
    """

    edit_percent: int = 20
    min_words: int = 8
    recall: float = 0.99

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50 and self.min_words > 0 and 0 < self.recall < 1
        ):
            raise ValueError(
                "Allow under 50% of edits, ask for a word, and for a recall under 1."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a `matches` column: a sorted array of each matched `item_id` and its minimum `edits`.

    `benchmark` must have `item_id` and `text` columns. Rows that share an ID, including null, are
    treated as one item. Null and empty texts never match, in either input.
    """
    matched_df = _match_benchmark(docs, benchmark, config, block_bytes)
    result_df = matched_df.select(
        col("document").dropFields("matches").alias("document"), "matches"
    )
    return result_df.select("document.*", "matches")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents for which `find_contamination` reports no matches."""
    matched_df = _match_benchmark(docs, benchmark, config, block_bytes)
    return matched_df.filter(size("matches") == 0).select("document.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig, block_bytes: int
) -> DataFrame:
    items_df = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    n_blocks = ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    matches_type = f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, edits: int>>"

    def build_search_column(block_id: int) -> Column:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        searcher = _BenchmarkSearcher(block_df.toArrow(), config)
        return compute_columns(
            searcher, sanitize_text("document.text"), f"found {matches_type}"
        )

    matched_df = docs.select(
        pack_document(), array().cast(matches_type).alias("matches")
    )
    if n_blocks > 1:
        matched_df = _search_blocks_sequentially(
            docs, map(build_search_column, range(1, n_blocks))
        )
    searched_df = matched_df.select("*", build_search_column(0))
    matched_df = searched_df.select(
        "document", sort_array(concat("matches", "found")).alias("matches")
    )

    def is_best_match(match: Column, index: Column) -> Column:
        return (index == 0) | ~match["item_id"].eqNullSafe(
            get("matches", index - 1)["item_id"]
        )

    # Deduplicate by item ID: an item's rows may span several blocks, each reporting its own match.
    return matched_df.withColumn("matches", F.filter("matches", is_best_match))


def _search_blocks_sequentially(
    docs: DataFrame, search_cols: Iterable[Column]
) -> DataFrame:
    """Return each `document` with its `matches`, using one pass per block to bound task memory.

    Each pass materializes only its hits, keyed by text digest. The corpus is therefore written once
    regardless of the number of passes, and duplicate texts produce a single row of hits.
    """
    digest = unhex(sha2(sanitize_text("document.text"), 256)).alias("digest")
    texts_df = docs.select("text").select(pack_document())

    def find_hits(search_col: Column) -> DataFrame:
        return (
            texts_df.select("*", search_col)
            .filter("size(found) > 0")
            .select(digest, "found")
            .distinct()
        )

    with workspace(docs.sparkSession, "contamination") as store:
        hits_df = reduce(
            DataFrame.union,
            (store(find_hits(search_col), "hits") for search_col in search_cols),
        )
        hits_by_digest_df = hits_df.groupBy("digest").agg(
            flatten(collect_list("found")).alias("found")
        )
        joined_df = join_lookup(
            docs.select(pack_document()).select("*", digest),
            hits_by_digest_df,
            ["digest"],
            "left",
        )
        matches = coalesce("found", array()).alias("matches")
        return materialize(joined_df.select("document", matches), "matches")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalised word hashes and the offsets of each text in it."""
    raw_words = split_words(texts)
    trimmed = pc.ascii_trim(pc.utf8_lower(raw_words.vocabulary), punctuation)
    needs_split = pc.invert(pc.ascii_is_alnum(trimmed))
    spaced = pc.replace_substring_regex(
        trimmed.filter(needs_split), _WORD_BOUNDARY_PATTERN, r" \1 "
    )
    normalised = split_words(pc.replace_with_mask(trimmed, needs_split, spaced))
    vocab_hashes = pa.LargeListArray.from_arrays(
        normalised.bounds, hash_strings(normalised.vocabulary)[normalised.codes]
    )
    word_hashes = vocab_hashes.take(raw_words.codes)
    return (
        word_hashes.values.to_numpy(),
        word_hashes.offsets.to_numpy()[raw_words.bounds],
    )


class _BenchmarkSearcher:
    """Search batches of texts for the benchmark items in one block."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        words, offsets = _hash_words(items["text"].combine_chunks())
        self.item_ids, passages = [], []
        for item_id, item_words in zip(
            items["item_id"].to_pylist(), np.split(words, offsets[1:-1])
        ):
            if len(item_words) >= config.min_words:
                item_passages = np.array_split(
                    item_words, ceil(len(item_words) / MAX_PASSAGE_WORDS)
                )
                self.item_ids += [item_id] * len(item_passages)
                passages += item_passages
        self.index = PassageIndex(passages, config.edit_percent, config.recall)

    def __call__(self, texts: pa.Array) -> ColumnBatch:
        matches_by_text = [{} for _ in range(len(texts))]
        for text_idx, passage_id, edits in self.index.search(*_hash_words(texts)):
            item_id = self.item_ids[passage_id]
            matches_by_text[text_idx][item_id] = min(
                edits, matches_by_text[text_idx].get(item_id, edits)
            )
        return {"found": [list(matches.items()) for matches in matches_by_text]}
