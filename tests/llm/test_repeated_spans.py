"""Test repeated span removal against a brute-force window count, and suffix sorting against `sorted`."""

from os.path import commonprefix
from random import Random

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
from viewcrest.llm.anchors import find_runs
from viewcrest.llm.repeated_spans import remove_repeated_spans
from viewcrest.llm.suffix_sort import hash_base, sort_suffixes


def assert_matches_reference(spark, rows, window, **options):
    docs_df = with_colliding_columns(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    result = remove_repeated_spans(docs_df, window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    ]
    deduplicated = plain.without_repeats([text for _, text in rows], window)
    expected = [
        (i, len((text or "").encode()), *rest)
        for (i, text), rest in zip(rows, deduplicated)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_edge_cases_overlaps_and_spans_at_window_size(spark):
    digits = "".join(Random(0).choices("0123456789", k=1000))
    texts = [
        f"{delimiter}{digits[:200]}{delimiter}{digits[300:499]}{delimiter}"
        for delimiter in "ab"
    ]
    texts += [
        digits[500:650],
        digits[650:800],
        digits[500:800],
        "z" * 200,
        "y" * 201,
        "é" * 20_000,
    ]
    texts += [f"{random_text('inner', 50)} between {random_text('inner', 50)}"]
    texts += [random_text("long", 40_000)[30_000:36_000]]
    periodic = [
        f"{random_text(n, 9)}{(random_text(-n, 20)[:n] * 250)[: 196 + 3 * n]}."
        for n in range(1, 70)
    ]
    texts += [*periodic, *(text[-205:] for text in periodic[::5])]
    texts += [
        apply_random_edits(random_text("near", 300), 4, seed) for seed in range(10)
    ]
    assert_matches_reference(
        spark, [*edge_case_documents(), *enumerate(texts, 100)], 200
    )


def test_splits_skewed_anchors_without_missing_repeats(spark):
    texts = [
        f"{random_text(n // 2, 25)} {random_text('line', 15)} {random_text(n // 3, 25)} {n}"
        for n in range(60)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 200, bucket_suffixes=8)


@pytest.mark.usefixtures("no_broadcast")
def test_handles_short_windows_over_binary_alphabet(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_reference(spark, list(enumerate(texts)), 13, bucket_suffixes=16)


def test_periodic_text_produces_few_runs():
    batch = pa.record_batch(
        {"row": [1, 2], "text": ["x" * 1_000_000, "word " * 200_000]}
    )
    assert sum(len(runs["key"]) for runs in find_runs(iter([batch]), 200)) < 500


def test_sorts_each_bucket_when_first_hash_base_collides():
    suffixes = np.random.default_rng(0).integers(1, 3, (300, 11)).astype(np.uint16)
    bounds = np.array([0, 1, 3, 10, 300])
    rows = suffixes.tolist()
    # With base 1 the hash is just a sum, so all anagrams collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(suffixes, bounds, [np.uint64(1)])
    order, lcp = sort_suffixes(suffixes, bounds, [np.uint64(1), hash_base(0)])
    for start, end in zip(bounds, bounds[1:]):
        expected = sorted(rows[start:end])
        assert suffixes[order[start:end]].tolist() == expected
        prefix_lengths = [
            len(commonprefix(pair)) for pair in zip(expected, expected[1:])
        ]
        assert lcp[start:end].tolist() == [-1, *prefix_lengths]
