"""Build an exact connectivity graph of series whose first differences are strongly correlated."""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, least, lit, pmod, sequence

from viewcrest.schemas import record

# Limits on the number of series and the number of values per block.
BLOCK_SERIES = 2048
BLOCK_VALUES = 4_000_000

_ROUNDING_MARGIN = 1e-9


def diff_correlation_edges(
    series_df: DataFrame, length: int, threshold: float
) -> DataFrame:
    """Return edges connecting all series whose first differences have correlation >= `threshold`.

    `series_df` has a `node` and its `points`, a sparse array of (position, integer value); missing
    positions below `length` are 0. The correlation matrix is computed as a blocked matrix product,
    with one bounded-size tile per task. Each tile emits only a spanning forest of its edges, so n
    correlated series produce about n rows instead of n squared, with the same connected components.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    block_size = max(1, min(BLOCK_SERIES, BLOCK_VALUES // max(1, length)))
    num_blocks = max(1, ceil(series_df.count() / block_size))
    tiled_df = (
        series_df.withColumn("block", pmod(F.hash("node"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn(
            "tile",
            least("block", "partner") * num_blocks + greatest("block", "partner"),
        )
    )

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, length, threshold)

    node_type = series_df.schema["node"].dataType
    grouped_by_tile = tiled_df.repartition(
        num_blocks * (num_blocks + 1) // 2, "tile"
    ).groupBy("tile")
    return grouped_by_tile.applyInArrow(
        compute_tile_edges, record(node=node_type, other=node_type)
    )


def _correlate_tile(tile: pa.Table, length: int, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    steps = np.diff(_to_dense(tile["points"].combine_chunks(), length))
    has_variance = (steps != steps[:, :1]).any(axis=1)
    block_ids = tile["block"].to_numpy()
    left_idx = np.flatnonzero(has_variance & (block_ids == block_ids.min()))
    right_idx = np.flatnonzero(has_variance & (block_ids == block_ids.max()))

    roots = np.arange(len(tile))
    if len(left_idx) and len(right_idx):
        correlation = _standardize(steps[left_idx]) @ _standardize(steps[right_idx]).T
        adjacency = correlation >= threshold
        for row, column in np.argwhere(
            np.abs(correlation - threshold) < _ROUNDING_MARGIN
        ):
            adjacency[row, column] = _meets_threshold_exact(
                steps[left_idx[row]], steps[right_idx[column]], threshold
            )
        rows, columns = np.nonzero(adjacency)
        roots = _union_roots(roots, left_idx[rows], right_idx[columns])
    nodes = tile["node"]
    non_root_idx = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {"node": nodes.take(non_root_idx), "other": nodes.take(roots[non_root_idx])}
    )


def _to_dense(points: pa.ListArray, length: int) -> np.ndarray:
    positions, values = points.flatten().flatten()
    dense = np.zeros((len(points), length), dtype=np.int64)
    dense[pc.list_parent_indices(points).to_numpy(), positions.to_numpy()] = (
        values.to_numpy()
    )
    return dense


def _standardize(steps: np.ndarray) -> np.ndarray:
    centred = steps - steps.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _meets_threshold_exact(
    first: np.ndarray, second: np.ndarray, threshold: float
) -> bool:
    """Use exact arithmetic to check a correlation too close to the threshold for floating point."""

    def comoment(x: np.ndarray, y: np.ndarray) -> int:
        return len(x) * x.dot(y) - x.sum() * y.sum()

    x, y = first.astype(object), second.astype(object)
    min_squared_comoment = (
        Fraction(str(threshold)) ** 2 * comoment(x, x) * comoment(y, y)
    )
    return comoment(x, y) ** 2 >= min_squared_comoment


def _union_roots(roots: np.ndarray, node: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges (`node`, `other`), merging into the smaller root."""
    while (roots_differ := roots[node] != roots[other]).any():
        node = node[roots_differ]
        other = other[roots_differ]
        endpoint_roots = roots[node], roots[other]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
