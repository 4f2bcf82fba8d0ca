"""Tests for the shared array utilities."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from viewcrest.llm.arrays import (
    hash_strings,
    slice_by_size,
    split_words,
    rebatch_by_key,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85é", max_size=8), min_size=2))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    vocabulary, codes, offsets = split_words(pa.array(texts)[1:])
    actual = [
        vocabulary.take(text_codes).to_pylist()
        for text_codes in np.split(codes, offsets[1:-1])
    ]
    assert actual == list(map(plain.words, texts[1:]))


def test_hashes_are_distinct_and_batch_independent():
    # These two strings collide under every polynomial hash modulo 2**64.
    thue_morse = [
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    ]
    strings = [
        "".join(word) for n in range(10) for word in product("ab\0", repeat=n)
    ] + thue_morse
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert list(hash_strings(pa.array(strings)[5:9])) == list(hashes[5:9])


def test_slice_by_size_exceeds_limit_by_at_most_one_value():
    values = pa.array(["abcd", None, "abcd", "abcd", "a" * 50, "", "ab"])
    assert slice_by_size(values, 10) == [slice(0, 4), slice(4, 5), slice(5, 7)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), min_size=1).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_does_not_split_or_drop_groups(keys, batch_size):
    rows = pa.record_batch({"key": keys, "text": ["a"] * len(keys)})
    batches = [
        rows[start : start + batch_size] for start in range(0, len(keys), batch_size)
    ]
    key_batches = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", "text")
    ]
    assert sum(key_batches, []) == keys and sum(
        len(set(batch)) for batch in key_batches
    ) == len(set(keys))
