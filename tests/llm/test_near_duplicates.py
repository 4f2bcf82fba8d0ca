"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, create_df
from viewcrest.llm.minhash import SimilarityConfig, link_tiles, sign
from viewcrest.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def first_words(seed, n_words):
    return " ".join(random_text(seed, 200).split()[:n_words])


def test_clusters_edge_cases_transitive_chains_and_threshold_pairs(spark):
    rows = edge_case_documents()
    for seed in range(20):
        # A 104-word text has 100 shingles, and the shorter text shares 75 or 74 of them.
        rows.append((100 + seed, first_words(seed, 104)))
        rows.append((200 + seed, first_words(seed, 79 - seed % 2)))
    rows += [
        (1000 - length, first_words("chain", length)) for length in range(40, 200, 10)
    ]
    expected = plain.reference_near_duplicate_clusters(rows)
    assert (200, 75, 100, False) in expected and (201, 74, 201, True) in expected
    assert_rows_equal(
        cluster_near_duplicates(with_colliding_columns(spark, rows, DOCUMENT_SCHEMA)),
        expected,
    )


def test_candidate_groups_larger_than_a_tile_lose_no_edges(spark):
    rows = [
        (i, apply_random_edits(random_text("hot", 80), 1 + i % 5, i))
        for i in range(150)
    ]
    rows += [(200 + i, apply_random_edits(rows[4 + 5 * i][1], 1, 0)) for i in range(25)]
    rows += [
        (300 + i, f"{random_text('banner', 60)} {random_text(i, 4 + i % 20)}")
        for i in range(60)
    ]
    rows += [(400 + i, random_text("copied", 50)) for i in range(120)]
    expected = plain.reference_near_duplicate_clusters(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(4)
    assert_rows_equal(cluster_near_duplicates(docs, tile_bytes=12_000), expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = with_colliding_columns(spark, edge_case_documents(), DOCUMENT_SCHEMA)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, {row for row in docs.collect() if row.doc_id != 5}
    )


def test_minhash_collision_rate_approximates_jaccard_similarity():
    texts = [first_words(seed, n_words) for seed in range(300) for n_words in (104, 79)]
    signatures = np.array(
        sign(pa.array(texts), SimilarityConfig())["signature"].to_pylist()
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96, abs=1)
    assert collisions.std() == pytest.approx((128 * 0.75 * 0.25) ** 0.5, rel=0.15)
    assert collisions.min() >= SimilarityConfig().min_matches > 64


def test_tile_of_near_duplicates_yields_one_edge_per_duplicate():
    texts = pa.array([f"{random_text('hot', 100)} {i}" for i in range(500)])
    signatures = sign(texts, SimilarityConfig())["signature"]
    batch = pa.record_batch(
        {"tile": [0] * 500, "label": range(500), "keys": signatures, "text": texts}
    )
    [edges] = link_tiles(iter([batch[:100], batch[100:]]), SimilarityConfig())
    assert list(edges["label"]) == list(range(1, 500)) and not edges["other"].any()


@pytest.mark.parametrize(
    "settings", [{"percent": 0}, {"coordinates": 4}, {"shingle_words": 0}]
)
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)
