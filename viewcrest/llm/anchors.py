"""Minimizer-based suffix sampling, and the search for all repeated windows within that sample.

A window's anchor is its minimizer: the leftmost of its short substrings with the smallest hash
(Roberts et al., Bioinformatics 2004). Equal windows have the same anchor at the same offset, and a
run of consecutive windows shares one anchor. A run is described by its text's `row`, the anchor's
hash `key`, the `start` of its first window, its `n_windows`, and the `lead` (the offset from
`start` to the anchor). Its `context` is the bytes spanned by all its windows.

Periodic text would produce one run per period. Consecutive identical runs after the first are
merged into one run flagged `is_echo`: its windows are known duplicates and need no sorting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from viewcrest.llm.arrays import (
    to_bytes_objects,
    to_byte_buffer,
    find_run_offsets,
    slice_by_size,
    rebatch_by_key,
)
from viewcrest.llm.columns import ColumnBatch
from viewcrest.llm.suffix_sort import hash_base, powers, sort_suffixes

RUN_SCHEMA = "row long, key long, start int, n_windows int, lead int, is_echo boolean"
CONTEXT_SCHEMA = (
    "row long, bucket long, is_cut boolean, start int, lead int, context binary"
)
MATCH_SCHEMA = "row long, start int, end int, key long"

_CHUNK_WINDOWS = 32 * 1024


def find_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[ColumnBatch]:
    """Yield anchor runs that cover every window of each `text` exactly once."""
    finder = _AnchorRunFinder(window)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    ):
        data, offsets = to_byte_buffer(rows["text"])
        chunk_starts = range(0, len(data) - window + 1, _CHUNK_WINDOWS)
        if chunks := [
            finder.runs(data, offsets, chunk_start) for chunk_start in chunk_starts
        ]:
            runs = {
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in chunks[0]
            }
            yield {**runs, "row": rows["row"].take(runs["text"])}


class _AnchorRunFinder:
    """Finds anchor runs by hashing quarter-window substrings, in chunks that fit the CPU cache."""

    def __init__(self, window: int):
        self.window = window
        self.anchor = max(window // 4, 1)
        base = hash_base(0)
        self.rising = powers(base, _CHUNK_WINDOWS + window)
        self.falling = powers(np.uint64(pow(int(base), -1, 2**64)), len(self.rising))
        self.places = np.arange(len(self.rising))
        self.place_mask = (1 << len(self.rising).bit_length()) - 1

    def runs(
        self, data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> ColumnBatch:
        """Return the runs in the chunk of windows beginning at `chunk_start`."""
        chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + self.window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self.falling[: len(chunk)], out=prefix_sums[1:])
        sums = prefix_sums[self.anchor :] - prefix_sums[: -self.anchor]
        hashes = (sums * self.rising[self.anchor : len(prefix_sums)]).view(np.int64)

        minimizers = hashes & ~self.place_mask | self.places[: len(hashes)]
        span = 1
        while step := min(span, self.window - self.anchor + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step

        text_edges = np.concatenate([offsets, offsets - self.window + 1]) - chunk_start
        run_offsets = np.union1d(
            find_run_offsets(minimizers),
            text_edges[(text_edges > 0) & (text_edges < len(minimizers))],
        )
        text_ids = np.searchsorted(offsets, chunk_start + run_offsets[:-1], "right") - 1
        in_bounds = (
            chunk_start + run_offsets[:-1] + self.window <= offsets[text_ids + 1]
        )
        text_ids = text_ids[in_bounds]
        starts = run_offsets[:-1][in_bounds]
        n_windows = np.diff(run_offsets)[in_bounds]
        anchors = minimizers[starts] & self.place_mask
        keys, leads = hashes[anchors], anchors - starts

        is_repeat = self._equals_previous(chunk, text_ids, keys, starts, n_windows)
        repeat_starts, repeat_ends = (
            np.flatnonzero(np.diff(np.pad(is_repeat, 1))).reshape(-1, 2).T
        )
        n_windows[repeat_starts] *= repeat_ends - repeat_starts + 1
        starts[repeat_starts], keep_mask = starts[repeat_starts - 1], ~is_repeat
        keep_mask[repeat_starts] = True
        runs = dict(
            text=text_ids, key=keys, n_windows=n_windows, lead=leads, is_echo=is_repeat
        )
        runs["start"] = chunk_start + starts - offsets[text_ids]
        return {name: values[keep_mask] for name, values in runs.items()}

    def _equals_previous(
        self,
        chunk: np.ndarray,
        text_ids: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the runs whose context equals that of the previous run in their text."""
        is_equal = np.zeros(len(keys), bool)
        width = 2 * self.window
        candidates = 1 + np.flatnonzero(
            (np.diff(keys) | np.diff(text_ids) | np.diff(n_windows)) == 0
        )
        if candidates.size:
            contexts = sliding_window_view(np.pad(chunk, (0, width)), width)
            mismatches = (
                contexts[starts[candidates]] != contexts[starts[candidates - 1]]
            )
            in_context = (
                np.arange(width) < n_windows[candidates, None] + self.window - 1
            )
            is_equal[candidates] = ~(mismatches & in_context).any(axis=1)
        return is_equal


def cut_contexts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[ColumnBatch]:
    """Explode the `runs` of each `text` into one row per run, with the run's `context`."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    ):
        texts, flat_runs = to_bytes_objects(rows["text"]), rows["runs"].flatten()
        parent_indices = np.repeat(
            np.arange(len(rows)), rows["runs"].value_lengths().to_numpy()
        )
        for chunk_start in range(0, len(flat_runs), _CHUNK_WINDOWS):
            run_slice = slice(chunk_start, chunk_start + _CHUNK_WINDOWS)
            runs = {
                field.name: flat_runs[run_slice].field(field.name)
                for field in flat_runs.type
            }
            starts = runs["start"].to_numpy()
            ends = starts + runs["n_windows"].to_numpy() + window - 1
            spans = zip(
                texts[parent_indices[run_slice]], starts.tolist(), ends.tolist()
            )
            contexts = [text[start:end] for text, start, end in spans]
            yield {
                **runs,
                "row": rows["row"].take(parent_indices[run_slice]),
                "context": contexts,
            }


def match_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[ColumnBatch]:
    """Find the windows that are repeated within each `bucket` of contexts.

    An output row with a null `key` is a byte range covered by repeated windows. A bucket flagged
    `is_cut` was split and holds only some of its anchor's runs, so it also emits each distinct
    window once, with the window's hash as `key`, for comparison with the other splits.
    """
    for rows in rebatch_by_key(batches, "bucket", "context"):
        data, offsets = to_byte_buffer(rows["context"])
        row_ids, starts, leads = (
            rows[name].to_numpy() for name in ("row", "start", "lead")
        )
        is_split = rows["is_cut"].to_numpy(zero_copy_only=False)
        bucket_offsets = find_run_offsets(rows["bucket"].to_numpy())
        anchors = starts + leads
        first_match = np.full(len(rows), -1)
        last_match = np.full(len(rows), -1)
        for lead, runs, group_ids in _group_equal_windows(
            data, offsets, leads, bucket_offsets, window
        ):
            order = np.argsort(group_ids)
            runs = runs[order]
            group_offsets = find_run_offsets(group_ids[order])
            group_sizes = np.diff(group_offsets)
            repeated = runs[np.repeat(group_sizes > 1, group_sizes)]
            first_match[repeated] = anchors[repeated] - lead
            last_match[repeated] = np.maximum(
                last_match[repeated], first_match[repeated]
            )
            representatives = runs[group_offsets[:-1]][
                is_split[runs[group_offsets[:-1]]]
            ]
            if representatives.size:
                keys = _hash_windows(
                    data,
                    offsets[representatives] + leads[representatives] - lead,
                    window,
                )
                start = anchors[representatives] - lead
                yield dict(
                    row=row_ids[representatives],
                    start=start,
                    end=start + window,
                    key=keys,
                )
        # All windows of a run overlap at its anchor, so they cover one contiguous range.
        has_match = first_match >= 0
        null_keys = pa.nulls(np.count_nonzero(has_match), pa.int64())
        yield dict(
            row=row_ids[has_match],
            start=first_match[has_match],
            end=last_match[has_match] + window,
            key=null_keys,
        )


def _group_equal_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    leads: np.ndarray,
    bucket_offsets: np.ndarray,
    window: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each lead in ascending order, the runs with a window at that lead, and their group IDs.

    Equal windows share a group ID. Both the suffixes starting at the anchors and the reversed
    prefixes ending there are sorted. Two windows are equal if and only if they fall in the same
    longest-common-prefix (LCP) interval in both orders.
    """
    anchors = offsets[:-1] + leads
    padded = np.pad(data.astype(np.uint16) + 1, window)
    suffix_lengths = offsets[1:] - anchors

    def rank_suffixes(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        width = max(lengths.max(), 1)
        suffixes = sliding_window_view(symbols, width)[window + starts]
        order, lcp = sort_suffixes(
            suffixes * (np.arange(width) < lengths[:, None]), bucket_offsets
        )
        return np.argsort(order), lcp

    forward_ranks, forward_lcp = rank_suffixes(padded, anchors, suffix_lengths)
    backward_ranks, backward_lcp = rank_suffixes(
        padded[::-1].copy(), len(data) - anchors, leads
    )
    for lead in range(leads.max() + 1):
        runs = np.flatnonzero((leads >= lead) & (suffix_lengths >= window - lead))
        if runs.size:
            forward_groups = np.cumsum(forward_lcp < window - lead)[forward_ranks[runs]]
            backward_groups = np.cumsum(backward_lcp < lead)[backward_ranks[runs]]
            yield lead, runs, forward_groups * (len(leads) + 1) + backward_groups


def _hash_windows(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    windows = sliding_window_view(data, window)[starts]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, windows), np.uint64).view(np.int64)
