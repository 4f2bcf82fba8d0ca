"""Exchange clustering: assign classes to maximise the likelihood of a class bigram model.

The items to cluster, called *units*, have integer IDs. Unit 0 marks a text boundary and is the only
member of class 0. The corpus bigram counts are shuffled once, into blocks that each hold all left
and right neighbours of a few units. In each step, tasks compute the exact gain of moving a sample
of their units to every class, and the best moves are applied simultaneously (Uszkoreit and Brants,
"Distributed Word Clustering for Large Scale Class-Based Language Modeling in Machine Translation",
ACL 2008).

Only class assignments and class bigram counts are collected to the driver. A block stores at most
one count per unit, side and neighbour, regardless of how frequent its units are.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from viewcrest.llm.arrays import to_bytes_objects, find_run_offsets
from viewcrest.llm.columns import ColumnBatch, map_batches
from viewcrest.operators.partitioning import repartition_by_keys

BLOCK_SCHEMA = "block long, cells binary"

_UNITS_PER_BLOCK = 32

# How much a task buffers before aggregating, which bounds its memory usage.
_TOKENS_PER_COUNT = 1_000_000
_CELLS_PER_MERGE = 500_000

# A cell is a bit-packed key: the unit ID, one bit for the side, and the neighbour ID.
_UNIT_BITS = 24
_UNIT_MASK = (1 << _UNIT_BITS) - 1
_UNIT_SHIFT = _UNIT_BITS + 1


def count_bigrams(streams: Iterable[np.ndarray]) -> Iterator[ColumnBatch]:
    """Yield partial blocks of bigram counts. Streams must start and end with the boundary unit."""
    buffer = []
    for units in streams:
        buffer.append(units[1:].astype(np.int32))
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT:
            yield from _build_partial_blocks(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield from _build_partial_blocks(np.concatenate(buffer))


def merge_blocks(partial_blocks: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per block."""
    sorted_df = repartition_by_keys(partial_blocks, "block").sortWithinPartitions(
        "block"
    )
    return map_batches(sorted_df, _merge_block_batches, BLOCK_SCHEMA)


def cluster_units(
    blocks: DataFrame, n_units: int, n_classes: int, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each unit, from 1 to `n_classes`, and the class bigram counts.

    Simultaneous moves can conflict. A step that does not improve the likelihood is therefore
    discarded, and subsequent steps sample half as many units.
    """
    if n_units > _UNIT_MASK:
        raise ValueError(f"At most {_UNIT_MASK} units can be clustered, not {n_units}.")
    classes = np.append(0, np.arange(n_units - 1) % n_classes + 1).astype(np.int32)
    bigrams = _count_class_bigrams(blocks, classes, n_classes + 1)
    sample_fraction = 0.5
    for step in range(n_steps):
        may_move = np.append(
            False, np.random.default_rng(step).random(n_units - 1) < sample_fraction
        )
        propose_moves = partial(
            _find_best_moves, classes=classes, bigrams=bigrams, may_move=may_move
        )
        moves = map_batches(blocks, propose_moves, "unit long, target int").toArrow()
        if not moves.num_rows:
            break
        new_classes = classes.copy()
        new_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        new_bigrams = _count_class_bigrams(blocks, new_classes, n_classes + 1)
        if log_likelihood(new_bigrams) > log_likelihood(bigrams):
            classes, bigrams = new_classes, new_bigrams
        else:
            sample_fraction /= 2
    return classes, bigrams


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def score_moves(
    bigrams: np.ndarray,
    unit_classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the `log_likelihood` after moving each unit to each class, up to a per-unit constant.

    `unit_classes` holds each unit's current class, and `self_loops` how often it follows itself.
    `successors` and `predecessors` count, by class, the other units that follow and precede it.
    """
    units = np.arange(len(unit_classes))
    remaining = np.repeat(bigrams[None], len(unit_classes), axis=0)
    remaining[units, unit_classes, :] -= successors
    remaining[units, :, unit_classes] -= predecessors
    remaining[units, unit_classes, unit_classes] -= self_loops
    baseline = _x_log_x(remaining)
    diagonal = remaining.diagonal(axis1=1, axis2=2)
    scores = (_x_log_x(remaining + successors[:, None, :]) - baseline).sum(axis=2)
    scores += (_x_log_x(remaining + predecessors[:, :, None]) - baseline).sum(axis=1)
    scores += _x_log_x(
        diagonal + successors + predecessors + self_loops[:, None]
    ) + _x_log_x(diagonal)
    scores -= _x_log_x(diagonal + successors) + _x_log_x(diagonal + predecessors)

    unit_counts = successors.sum(axis=1) + self_loops
    class_totals = np.repeat(bigrams.sum(axis=1)[None], len(unit_classes), axis=0)
    class_totals[units, unit_classes] -= unit_counts
    return scores - 2 * (
        _x_log_x(class_totals + unit_counts[:, None]) - _x_log_x(class_totals)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted cells and compress them with their counts to a few bytes each."""
    return zstandard.compress(
        np.stack([np.diff(cells, prepend=0), counts]).tobytes(), 1
    )


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(
        2, -1
    )
    return np.cumsum(deltas), counts


def _iter_unpacked_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block_id, packed in zip(
            batch["block"].to_pylist(), to_bytes_objects(batch["cells"])
        ):
            yield block_id, *_unpack_counts(packed)


def _build_partial_blocks(units: np.ndarray) -> Iterator[ColumnBatch]:
    """Count right, then left neighbours. The final boundary unit wraps around to the start."""
    for side, shift in enumerate((-1, 1)):
        cells = units.astype(np.int64) << _UNIT_SHIFT
        cells |= np.roll(units, shift) | side << _UNIT_BITS
        cells.sort()
        run_offsets = find_run_offsets(cells)
        cells, counts = cells[run_offsets[:-1]], np.diff(run_offsets)
        block_ids = cells // (_UNITS_PER_BLOCK << _UNIT_SHIFT)
        block_offsets = find_run_offsets(block_ids)
        packed = [
            _pack_counts(cells[start:end], counts[start:end])
            for start, end in pairwise(block_offsets)
        ]
        yield {"block": block_ids[block_offsets[:-1]], "cells": packed}


def _merge_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for block_id, partials in groupby(_iter_unpacked_blocks(batches), itemgetter(0)):
        buffer, n_pending = [], 0
        for _, cells, counts in partials:
            buffer.append((cells, counts))
            if (n_pending := n_pending + len(cells)) >= _CELLS_PER_MERGE:
                buffer, n_pending = [_sum_cell_counts(buffer)], 0
        yield {"block": [block_id], "cells": [_pack_counts(*_sum_cell_counts(buffer))]}


def _sum_cell_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(cells, kind="stable")
    starts = find_run_offsets(cells[order])[:-1]
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def _count_class_bigrams(
    blocks: DataFrame, classes: np.ndarray, size: int
) -> np.ndarray:
    """Return the class bigram count matrix, summing one partial matrix per non-empty partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        totals = np.zeros(2 * size * size)
        for _, cells, counts in _iter_unpacked_blocks(batches):
            class_pairs = (
                classes[cells >> _UNIT_SHIFT] * size + classes[cells & _UNIT_MASK]
            )
            totals += np.bincount(
                2 * class_pairs + (cells >> _UNIT_BITS & 1), counts, len(totals)
            )
        if totals.any():
            yield {"counts": [totals[::2]]}

    partials = map_batches(blocks, count_partition, "counts array<double>").toArrow()[
        "counts"
    ]
    return (
        partials.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, size, size)
        .sum(axis=0)
    )


def _find_best_moves(
    batches: Iterator[pa.RecordBatch],
    classes: np.ndarray,
    bigrams: np.ndarray,
    may_move: np.ndarray,
) -> Iterator[ColumnBatch]:
    size = len(bigrams)
    shape = (_UNITS_PER_BLOCK, 2, size + 1)
    for block_id, cells, counts in _iter_unpacked_blocks(batches):
        # Aggregate neighbour counts by class, with an extra column for self-loops.
        first_unit = block_id * _UNITS_PER_BLOCK
        neighbours = cells & _UNIT_MASK
        columns = np.where(
            neighbours == cells >> _UNIT_SHIFT, size, classes[neighbours]
        )
        flat_indices = ((cells >> _UNIT_BITS) - 2 * first_unit) * (size + 1) + columns
        context_counts = np.bincount(flat_indices, counts, np.prod(shape)).reshape(
            shape
        )

        units = first_unit + np.flatnonzero(context_counts.any(axis=(1, 2)))
        units = units[may_move[units]]
        successors, predecessors = context_counts[units - first_unit].transpose(1, 0, 2)
        scores = score_moves(
            bigrams,
            classes[units],
            successors[:, :-1],
            predecessors[:, :-1],
            successors[:, -1],
        )
        scores[:, 0] = -np.inf
        gains = scores.max(axis=1) - scores[np.arange(len(units)), classes[units]]
        yield {
            "unit": units[gains > 1e-6],
            "target": scores.argmax(axis=1)[gains > 1e-6],
        }
