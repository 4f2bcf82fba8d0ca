"""MinHash signatures over word shingles, and an inverted-index self-join within each tile."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewcrest.llm.arrays import (
    sizes_to_offsets,
    hash_strings,
    concat_ranges,
    find_run_offsets,
    mix_hashes,
    split_words,
    rebatch_by_key,
)
from viewcrest.llm.columns import ColumnBatch

_COORDINATE_BITS = 8
_SEED = 20240229


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent. The false negative rate is at most `miss_rate` for
    pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent."
            )
        if not 0 < self.coordinates <= 2**_COORDINATE_BITS or self.min_matches < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot reach this miss rate."
            )

    @property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates for a pair to be verified."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


class Shingles:
    """The word shingles of a batch of ASCII-lowercased texts.

    A text shorter than `width` words is padded to one shingle. A text without words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        self.vocabulary, codes, word_offsets = split_words(pc.ascii_lower(texts))
        n_words = np.diff(word_offsets)
        n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        padded_codes = np.insert(
            codes, np.repeat(word_offsets[1:], n_padding), len(self.vocabulary)
        )
        self.counts = np.maximum(n_words + n_padding - width + 1, 0)
        self.bounds = sizes_to_offsets(self.counts)
        starts = concat_ranges(sizes_to_offsets(n_words + n_padding)[:-1], self.counts)
        self.words = [padded_codes[position:][starts] for position in range(width)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is deterministic across tasks."""
        word_hashes = np.append(hash_strings(self.vocabulary), np.uint64(1))
        hashes = np.zeros(self.bounds[-1], np.uint64)
        for codes in self.words:
            hashes = mix_hashes(hashes ^ word_hashes[codes])
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the shingles as small, collision-free integer IDs."""
        shingle_ids = self.words[0]
        for codes in self.words[1:]:
            pairs = shingle_ids.astype(np.int64) * (len(self.vocabulary) + 1) + codes
            shingle_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        return shingle_ids

    def sets(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the sorted, distinct `values` of each text, given one value per shingle."""
        sorted_groups = (
            np.sort(values[start:end]) for start, end in pairwise(self.bounds)
        )
        return [
            np.concatenate([group[:1], group[1:][group[1:] != group[:-1]]])
            for group in sorted_groups
        ]

    def signatures(self, hashes: np.ndarray, n_coordinates: int) -> np.ndarray:
        """Return one signature per text with shingles. Keys pack a min-hash and its coordinate."""
        multipliers = np.random.PCG64(_SEED).random_raw(n_coordinates) | np.uint64(1)
        starts = self.bounds[:-1][self.counts > 0]
        min_hashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        return min_hashes.view(
            np.int64
        ) >> _COORDINATE_BITS << _COORDINATE_BITS | np.arange(n_coordinates)


def sign(texts: pa.Array, similarity: SimilarityConfig) -> ColumnBatch:
    """Compute `n_shingles` and the MinHash `signature`, which is empty for texts without words."""
    shingles = Shingles(texts, similarity.shingle_words)
    hashes = shingles.hashes()
    keys = shingles.signatures(hashes, similarity.coordinates).ravel()
    offsets = sizes_to_offsets(shingles.counts > 0) * similarity.coordinates
    return {
        "n_shingles": list(map(len, shingles.sets(hashes))),
        "signature": pa.ListArray.from_arrays(offsets, keys),
    }


def link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[ColumnBatch]:
    """Yield edges between labels that connect all near-duplicates within each `tile`.

    Each row has a `text`, the `keys` to index it under, and a `label` shared with the rows already
    known to be in its component. At most one edge is emitted per row.
    """
    for batch in rebatch_by_key(batches, "tile", "text"):
        index_join = _InvertedIndexJoin(batch, similarity)
        for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy()).tolist()):
            index_join.link(start, end)
        input_labels = batch["label"].to_numpy()
        is_changed = input_labels != index_join.labels
        yield {
            "label": input_labels[is_changed],
            "other": index_join.labels[is_changed],
        }


class _InvertedIndexJoin:
    """Merge the labels of rows that share a posting list and are verified near-duplicates."""

    def __init__(self, batch: pa.RecordBatch, similarity: SimilarityConfig):
        shingles = Shingles(batch["text"], similarity.shingle_words)
        self.percent = similarity.percent
        self.min_matches = similarity.min_matches
        self.signatures = shingles.signatures(shingles.hashes(), similarity.coordinates)
        self.sets = shingles.sets(shingles.numbers())
        self.sizes = np.array(list(map(len, self.sets)))
        self.marked = np.zeros(shingles.bounds[-1], bool)
        self.keys = batch["keys"].to_numpy(zero_copy_only=False)
        self.labels = batch["label"].to_numpy().copy()

    def link(self, start: int, end: int) -> None:
        """Self-join a range of rows. Each row probes its posting lists, then is added to them."""
        posting_lists = defaultdict(int)
        for offset in range(end - start):
            candidate_mask = 0
            for key in self.keys[start + offset].tolist():
                candidate_mask |= posting_lists[key]
                posting_lists[key] |= 1 << offset
            if candidate_mask:
                bitmap = np.frombuffer(
                    candidate_mask.to_bytes(offset // 8 + 1, "little"), np.uint8
                )
                candidates = start + np.flatnonzero(
                    np.unpackbits(bitmap, bitorder="little")
                )
                self._merge(start + offset, candidates, self.labels[start:end])

    def _merge(self, row: int, candidates: np.ndarray, tile_labels: np.ndarray) -> None:
        """Verify and merge candidates in growing batches, skipping any already linked to `row`."""
        batch_size = 8
        while (
            candidates := candidates[self.labels[candidates] != self.labels[row]]
        ).size:
            for duplicate in self._near_copies(row, candidates[:batch_size]):
                min_label, max_label = sorted(
                    (self.labels[row], self.labels[duplicate])
                )
                if min_label != max_label:
                    tile_labels[tile_labels == max_label] = min_label
            candidates = candidates[batch_size:]
            batch_size = batch_size * 4

    def _near_copies(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by signature collision count, then by exact Jaccard similarity."""
        collisions = np.count_nonzero(
            self.signatures[candidates] == self.signatures[row], axis=1
        )
        candidates = candidates[collisions >= self.min_matches]
        if not candidates.size:
            return candidates
        self.marked[self.sets[row]] = True
        is_shared = self.marked[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marked[self.sets[row]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self.sizes[candidates] + self.sizes[row] - intersection_sizes
        return candidates[100 * intersection_sizes >= self.percent * union_sizes]
