"""Helpers for processing Arrow and NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of text bytes or list items processed at a time. This bounds a task's memory usage.
SLICE_SIZE = 2 * 1024 * 1024

# The standard Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on runs of ASCII whitespace (0x09 to 0x0D and 0x20)."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal values in a non-empty array, followed by its length."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_objects(strings: pa.Array) -> np.ndarray:
    """Convert strings to Python `bytes` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by mixing a sum of its bytes with random per-position weights."""
    data, offsets = to_byte_buffer(strings)
    sizes = np.diff(offsets)
    weights = np.random.PCG64(0).random_raw(sizes.max(initial=0))[
        concat_ranges(0, sizes)
    ]
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights * data + weights, out=prefix_sums[1:])
    return mix_hashes(mix_hashes(np.diff(prefix_sums[offsets])))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit hashes to break up linear relationships."""
    products = hashes * HASH_MULTIPLIER
    return products ^ products >> np.uint64(32)


def slice_by_size(values: pa.Array, target_size: int = SLICE_SIZE) -> list[slice]:
    """Return slices of about `target_size` string bytes or list items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    return (
        [slice(*bounds) for bounds in pairwise(find_run_offsets(starts // target_size))]
        if len(values)
        else []
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, content_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key_col` by the size of `content_col`, never splitting a group."""
    pending = []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch[content_col])
    ):
        keys = rows[key_col].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or pending and pending[-1][key_col][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, rows[:last_group_start]])
            pending = []
        pending.append(rows[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
