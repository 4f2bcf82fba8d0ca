"""Suffix sorting by merge sort, comparing polynomial hashes of prefixes.

Barring collisions, two suffixes share a prefix of a given length if and only if their prefix hashes
match at that length. A binary search over lengths therefore finds their longest common prefix (LCP)
in logarithmic time, and the next byte determines their order. The result is verified against the
bytes, and the sort is retried with another base if a hash collision produced the wrong order.
"""

from collections.abc import Callable, Iterable
from itertools import count

import numpy as np


def hash_base(seed: int) -> np.uint64:
    """Return a random odd base for polynomial hashes modulo 2**64."""
    return np.uint64(np.random.PCG64(seed).random_raw() | 1)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """Return `base**1` through `base**n`, modulo 2**64."""
    return np.cumprod(np.full(n, base, np.uint64))


def sort_suffixes(
    suffixes: np.ndarray,
    bucket_offsets: np.ndarray,
    bases: Iterable[np.uint64] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the buckets of rows delimited by `bucket_offsets`.

    Each suffix is a row of positive symbols, padded with zeros. The suffix array lists each
    bucket's row indices in sorted order. The LCP array holds the number of leading symbols each row
    shares with the previous one, or -1 at the start of a bucket.
    """
    for base in bases or map(hash_base, count()):
        order = _merge_sort(bucket_offsets, _make_hash_comparator(suffixes, base))
        prev_rows = suffixes[order[:-1]]
        next_rows = suffixes[order[1:]]
        pair_indices = np.arange(len(next_rows))
        first_mismatch = (prev_rows != next_rows).argmax(axis=1)
        prev_symbols = prev_rows[pair_indices, first_mismatch]
        next_symbols = next_rows[pair_indices, first_mismatch]
        lcp = np.append(
            -1,
            np.where(prev_symbols == next_symbols, suffixes.shape[1], first_mismatch),
        )
        lcp[bucket_offsets[:-1]] = -1
        if not np.any((prev_symbols > next_symbols) & (lcp[1:] >= 0)):
            return order, lcp
    raise ArithmeticError("Hashes collided under every base.")


def _make_hash_comparator(suffixes: np.ndarray, base: np.uint64) -> Callable:
    """Return a vectorized less-than comparator for pairs of row indices."""
    width = suffixes.shape[1]
    hashes = suffixes * powers(base, width)
    hashes, symbols = np.cumsum(hashes, axis=1, out=hashes).ravel(), suffixes.ravel()

    def less_than(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = left * width, right * width
        is_less = hashes[left + width - 1] != hashes[right + width - 1]
        left, right = left[is_less], right[is_less]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((width - 1).bit_length())):
            last_index = np.minimum(lcp + (1 << bit), width) - 1
            lcp += (hashes[left + last_index] == hashes[right + last_index]) << bit
        is_less[is_less.copy()] = symbols[left + lcp] < symbols[right + lcp]
        return is_less

    return less_than


def _merge_sort(bucket_offsets: np.ndarray, less_than: Callable) -> np.ndarray:
    """Sort all buckets at once. Each merge binary-searches the left run for every right-run row."""
    sizes = np.diff(bucket_offsets)
    order = np.arange(bucket_offsets[-1])
    index_in_bucket = order - np.repeat(bucket_offsets[:-1], sizes)
    for level in range(int(sizes.max() - 1).bit_length()):
        run_length = 1 << level
        is_right = index_in_bucket & run_length != 0
        right_rows = order[is_right]
        index_in_run = index_in_bucket[is_right] % run_length
        high = np.flatnonzero(is_right) - index_in_run
        low = high - run_length
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_less = less_than(right_rows[active], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        # The running maximum keeps this a permutation even if comparisons are inconsistent.
        targets = np.maximum.accumulate(low) + index_in_run
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[is_free], order[targets] = order[~is_right], right_rows
    return order
