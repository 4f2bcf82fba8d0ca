"""An index for approximate passage search under word-level edit distance.

At each step, a CGK walk emits the word at its pointer, then either advances or stays according to a
random bit derived from the step and the word. Two walks misaligned by an edit tend to realign, so a
small edit distance maps to a small Hamming distance (Chakraborty, Goldenberg and Koucky, STOC
2016). A hash key samples a few steps of a walk. Enough independent walks are used that a copy with
the maximum allowed edits collides with its passage at the target recall (Zhang and Zhang,
"EmbedJoin", KDD 2017). Each collision is verified by computing the exact edit distance. Words are
compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, pairwise
from math import ceil

import numpy as np

from viewcrest.llm.arrays import HASH_MULTIPLIER, concat_ranges, find_run_offsets

# Sets of passage lengths are stored as 64-bit masks, one bit per length.
MAX_PASSAGE_WORDS = 64

# (Sampled steps per key, walks per window), ordered from most to least selective.
_WALK_CONFIGS = ((4, 16), (3, 32), (2, 32), (2, 64))
_SLOTS_PER_BIGRAM = 8


@dataclass(frozen=True, eq=False)
class Walks:
    """A set of independent CGK walks. Each array has one row per step and one column per walk."""

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, n_samples: int, n_walks: int) -> "Walks":
        """Generate walks for windows of `length` words, which take `2 * length` steps on average."""
        rng = np.random.default_rng([length, n_samples, n_walks])
        shape = (2 * length, n_walks)
        coins, weights = rng.integers(
            2**64, size=(2, *shape), dtype=np.uint64
        ) | np.uint64(1)
        return cls(coins, weights * (rng.random(shape).argsort(axis=0) < n_samples))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one hash key per window and walk. Each row of `windows` holds word hashes."""
        n_windows, length = windows.shape
        # Zero never advances the pointer, so a walk that has consumed its window emits zero padding.
        words = np.column_stack([windows, np.zeros(n_windows, np.uint64)]).ravel()
        pointers = np.repeat(
            np.arange(n_windows)[:, None] * (length + 1), self.coins.shape[1], axis=1
        )
        keys = np.zeros(pointers.shape, np.uint64) + self.coins[0]
        for coins, weights in zip(self.coins, self.weights):
            current_words = words.take(pointers)
            keys += current_words * weights
            pointers += (current_words * coins).view(np.int64) < 0
        return keys


def calibrate_walks(length: int, n_edits: int, recall: float) -> Walks:
    """Return the most selective walks that reach the target `recall` on randomly edited copies."""
    rng = np.random.default_rng([length, n_edits])
    n_trials = ceil(4 / (1 - recall))
    texts = rng.integers(1, 2**64, (n_trials, length + 2 * n_edits), np.uint64)
    edited_texts = texts.tolist()
    for words, edits in zip(
        edited_texts, rng.integers(3 * length, size=(n_trials, n_edits)).tolist()
    ):
        for position, edit_type in (divmod(edit, 3) for edit in edits):
            n_deleted, n_inserted = ((1, 1), (1, 0), (0, 1))[edit_type]
            words[position : position + n_deleted] = [words.pop()] * n_inserted
    edited_texts = np.array([words[:length] for words in edited_texts], np.uint64)
    for walk_config in chain(
        _WALK_CONFIGS, ((1, 64 << doublings) for doublings in count())
    ):
        walks = Walks.draw(length, *walk_config)
        if (walks.keys(texts[:, :length]) == walks.keys(edited_texts)).any(
            axis=1
        ).mean() >= recall:
            return walks


def least_edits(passage: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between `passage` and any span of `text`.

    Uses Myers' bit-vector algorithm.
    """
    position_masks = {}
    for position, word in enumerate(passage):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    min_distance = distance = len(passage)
    full_mask = (1 << distance) - 1
    high_bit = distance - 1
    vert_pos, vert_neg = full_mask, 0
    for word in text:
        match_mask = position_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class _PassageHashTable:
    """A hash table over all passages of a given length."""

    def __init__(
        self, passage_ids: np.ndarray, passages: np.ndarray, n_edits: int, recall: float
    ):
        self.n_edits = n_edits
        self.walks = calibrate_walks(passages.shape[1], n_edits, recall)
        keys = self.walks.keys(passages)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.numbers = passage_ids[order // keys.shape[1]]

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices and passage IDs of all pairs that share a hash key."""
        # Repetitive text produces many identical windows, so hash each distinct window only once.
        window_bytes = windows.view(f"V{windows[0].nbytes}").ravel()
        _, unique_indices, inverse = np.unique(
            window_bytes, return_index=True, return_inverse=True
        )
        keys = self.walks.keys(windows[unique_indices])[inverse]
        low, high = (
            np.searchsorted(self.keys, keys.ravel(), side) for side in ("left", "right")
        )
        window_indices = np.repeat(np.arange(keys.size) // keys.shape[1], high - low)
        return window_indices, self.numbers[concat_ranges(low, high - low)]


class PassageIndex:
    """A search index over passages of 1 to `MAX_PASSAGE_WORDS` word hashes."""

    def __init__(self, passages: list[np.ndarray], edit_percent: int, recall: float):
        self.passages, self.tables = passages, {}
        lengths = np.array(list(map(len, passages)), int)
        self.slot_bits = max(int(lengths.sum()) * _SLOTS_PER_BIGRAM, 2**16).bit_length()
        self.lengths_of_bigram = np.zeros(1 << self.slot_bits, np.uint64)
        for length in np.unique(lengths).tolist():
            passage_ids = np.flatnonzero(lengths == length)
            words = np.stack([passages[passage_id] for passage_id in passage_ids])
            self.tables[length] = _PassageHashTable(
                passage_ids, words, length * edit_percent // 100, recall
            )
            self.lengths_of_bigram[self._bigram_slots(words)] |= np.uint64(
                1 << length - 1
            )

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage ID, edit distance) per match. `offsets` delimits the texts."""
        padded_words = np.pad(words, (0, MAX_PASSAGE_WORDS))
        for length, starts in self._possible_windows(padded_words):
            table = self.tables[length]
            window_indices, passage_ids = table.collisions(
                padded_words[starts[:, None] + np.arange(length)]
            )
            for passage_id, text_idx, first, last in _merge_candidate_windows(
                passage_ids, starts[window_indices], offsets, length
            ):
                start = max(first - table.n_edits, offsets[text_idx])
                end = min(last + length + table.n_edits, offsets[text_idx + 1])
                distance = least_edits(
                    self.passages[passage_id].tolist(), words[start:end].tolist()
                )
                if distance <= table.n_edits:
                    yield text_idx, passage_id, distance

    def _bigram_slots(self, words: np.ndarray) -> np.ndarray:
        slots = (words[..., :-1] * HASH_MULTIPLIER + words[..., 1:]) >> np.uint64(
            64 - self.slot_bits
        )
        return slots.view(np.int64)

    def _possible_windows(
        self, padded_words: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (length, start positions) batches of windows that pass the bigram count filter.

        An edit changes at most two bigrams. A window that shares too few bigrams with the passages
        of its length therefore cannot match, and pruning it does not reduce recall.
        """
        n_words = len(padded_words) - MAX_PASSAGE_WORDS
        length_masks = self.lengths_of_bigram[self._bigram_slots(padded_words)]
        # The uint8 prefix sums overflow, but their differences over short windows remain correct.
        prefix_sums = np.cumsum(np.append(False, length_masks != 0), dtype=np.uint8)
        for length, table in self.tables.items():
            min_bigrams = max(length - 1 - 2 * table.n_edits, 0)
            candidates = np.flatnonzero(
                prefix_sums[length - 1 :][:n_words] - prefix_sums[:n_words]
                >= min_bigrams
            )
            for starts in np.split(candidates, range(2048, len(candidates), 2048)):
                bigram_hits = length_masks[
                    starts[:, None] + np.arange(length - 1)
                ] & np.uint64(1 << length - 1)
                starts = starts[np.count_nonzero(bigram_hits, axis=1) >= min_bigrams]
                if starts.size:
                    yield length, starts


def _merge_candidate_windows(
    passage_ids: np.ndarray, starts: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Merge overlapping windows into (passage ID, text index, first start, last start) tuples."""
    if not passage_ids.size:
        return
    order = np.lexsort([starts, passage_ids])
    passage_ids = passage_ids[order]
    starts = starts[order]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_new_group = (
        (np.diff(passage_ids) != 0)
        | (np.diff(text_indices) != 0)
        | (np.diff(starts) > length)
    )
    for low, high in pairwise(
        find_run_offsets(np.cumsum(np.append(False, is_new_group)))
    ):
        yield passage_ids[low], text_indices[low], starts[low], starts[high - 1]
