"""Tests for benchmark contamination detection against a brute-force edit distance search."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan
from viewcrest.llm.decontamination import drop_contaminated, find_contamination
from viewcrest.llm.edit_search import Walks, least_edits
from viewcrest.storage import glob_paths, shared_folder

ITEM_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (length, random_text(f"item {length}", length)) for length in (8, 15, 30, 64)
]
SYMBOL_SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=70)


@settings(max_examples=200, deadline=None, database=None)
@given(SYMBOL_SEQUENCES, SYMBOL_SEQUENCES)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert least_edits(pattern, text) == plain.min_edit_distance(pattern, text)


def test_walk_keys_collide_for_shifted_but_not_unrelated_sequences():
    words = np.random.default_rng(0).integers(1, 2**64, 200, np.uint64)
    keys = Walks.draw(60, 1, 2000).keys(
        np.stack([words[:60], words[1:61], words[100:160]])
    )
    assert (keys[0] == keys[1]).mean() > 0.6 and not (keys[0] == keys[2]).mean() > 0.05


@pytest.mark.parametrize("block_bytes", [400, 10_000])
def test_high_recall_and_no_false_positives_against_brute_force(spark, block_bytes):
    rows, rng = [], Random(0)
    for i in range(400):
        length, item = BENCHMARK_ITEMS[i % 4]
        edited_item = apply_random_edits(
            item, length // 5 + (i > 320) * rng.randrange(6), i
        )
        padding = [random_text(f"{i} {side}", rng.randrange(20)) for side in range(2)]
        rows.append((i, f"{padding[0]} {edited_item} {padding[1]}"))
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    benchmark = create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    result = find_contamination(docs, benchmark, block_bytes=block_bytes)
    actual = {(row.doc_id, *match) for row in result.collect() for match in row.matches}
    expected = {
        (doc_id, *match)
        for doc_id, text in rows
        for match in plain.matches(text, BENCHMARK_ITEMS)
    }
    assert 320 < len(expected) < 400
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_item = random_text("long item", 5000)
    unspaced_item = "これは試験のために作った文章です"
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[1],
        (1, None),
        (2, ""),
        (3, "one"),
        (4, long_item),
        (None, unspaced_item),
    ]
    words = BENCHMARK_ITEMS[2][1].split()
    clean_rows = [
        *edge_case_documents(),
        (20, " ".join(words[:15])),
        (21, " ".join(words[15:])),
    ]
    contaminated_rows = [
        (
            30,
            f"“{BENCHMARK_ITEMS[1][1].replace(' ', ', ').replace('k', 'K')}”",
            [(15, 0)],
        ),
        (
            31,
            f"{BENCHMARK_ITEMS[0][1]} {random_text(0, 30_000)} {BENCHMARK_ITEMS[3][1]}",
            [(8, 0), (64, 0)],
        ),
        (32, long_item[9000:10_500], [(4, 0)]),
        (None, f"前の文{unspaced_item}後の文", [(None, 0)]),
    ]
    docs = with_colliding_columns(
        spark, clean_rows + [row[:2] for row in contaminated_rows], DOCUMENT_SCHEMA
    ).coalesce(1)
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    actual = [row.matches for row in find_contamination(docs, benchmark).collect()]
    assert actual == [[]] * len(clean_rows) + [row[2] for row in contaminated_rows]
    assert_rows_equal(
        drop_contaminated(docs, benchmark), docs.collect()[: len(clean_rows)]
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_item_spanning_multiple_blocks_is_reported_once(spark):
    text = BENCHMARK_ITEMS[2][1]
    variants = create_df(
        spark,
        [(1, apply_random_edits(text, n_edits, 0)) for n_edits in range(5)],
        ITEM_SCHEMA,
    )
    result = find_contamination(
        create_df(spark, [(1, text)], DOCUMENT_SCHEMA), variants, block_bytes=500
    )
    assert result.first().matches == [(1, 0)]


def test_multiple_blocks_materialize_corpus_once_and_preserve_rows(spark, either_join):
    def count_materialized_tables() -> int:
        return len(glob_paths(spark, shared_folder(spark), "viewcrest/*"))

    leaked_text = " ".join(text for _, text in BENCHMARK_ITEMS)
    all_matches = [(length, 0) for length, _ in BENCHMARK_ITEMS]
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, None),
        (3, ""),
        (4, random_text("clean", 80)),
    ]
    docs = with_colliding_columns(spark, rows, DOCUMENT_SCHEMA)
    n_tables_before = count_materialized_tables()
    actual = find_contamination(
        docs, create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA), block_bytes=200
    ).collect()
    assert count_materialized_tables() == n_tables_before + 1
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        row.matches == (all_matches if row.text == leaked_text else [])
        for row in actual
    )
