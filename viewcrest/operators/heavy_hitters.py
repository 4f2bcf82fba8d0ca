"""Find the heavy hitters in each group in a single pass with a fixed number of counters.

This is the weighted, mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable
Summaries", PODS 2012).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcrest.storage import materialize

_ROWS_PER_STEP = 500_000


def heavy_hitter_summary(
    df: DataFrame, group_col: str, item_col: str, weight_col: str, counters: int
) -> DataFrame:
    """Estimate the total weight of each group's heavy hitters. Weights must be positive.

    Each estimate (0 for an absent item) undercounts the true sum by at most the group's total weight
    divided by (`counters` + 1). The residual weight is returned under a null item, so group totals
    stay exact. Each task retains and shuffles at most `counters` items per group.
    """
    weighted_df = df.select(group_col, item_col, weight_col).toDF(
        "group", "item", "weight"
    )
    summaries_df = weighted_df.mapInArrow(
        partial(_summarize_batches, counters=counters), weighted_df.schema
    )
    # Summaries depend on row order. Materialize them so output from task retries cannot be mixed in.
    materialized_df = materialize(summaries_df, "weight-summaries")
    return (
        materialized_df.groupBy("group", "item")
        .agg(F.sum("weight"))
        .toDF(group_col, item_col, weight_col)
    )


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    pending_rows = 0
    for batch in batches:
        buffer.append(batch)
        pending_rows += len(batch)
        if pending_rows >= _ROWS_PER_STEP:
            buffer = _prune_counters(
                pa.Table.from_batches(buffer), counters
            ).to_batches()
            pending_rows = 0
    if pending_rows:
        buffer = _prune_counters(pa.Table.from_batches(buffer), counters).to_batches()
    yield from buffer


def _prune_counters(table: pa.Table, counters: int) -> pa.Table:
    """Decrement each item by its group's (`counters` + 1)th largest weight, keeping positive ones."""
    item_totals = table.group_by(["group", "item"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    encoded_groups = (
        item_totals["group"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    group_ids = encoded_groups.indices.to_numpy()
    weights = item_totals["weight_sum"].to_numpy()
    candidate_weights = np.where(item_totals["item"].is_valid().to_numpy(), weights, 0)

    sorted_weights = candidate_weights[np.lexsort((-candidate_weights, group_ids))]
    group_sizes = np.bincount(group_ids)
    over_capacity = group_sizes > counters
    decrements = np.zeros(len(group_sizes), dtype=np.int64)
    decrements[over_capacity] = sorted_weights[
        (np.cumsum(group_sizes) - group_sizes)[over_capacity] + counters
    ]

    estimates = np.maximum(candidate_weights - decrements[group_ids], 0)
    residual_weights = np.zeros_like(decrements)
    np.add.at(residual_weights, group_ids, weights - estimates)
    retained_items = pa.table(
        [item_totals["group"], item_totals["item"], estimates], table.column_names
    ).filter(estimates > 0)
    null_items = pa.nulls(len(group_sizes), table["item"].type)
    residual_rows = pa.table(
        [encoded_groups.dictionary, null_items, residual_weights], table.column_names
    )
    return pa.concat_tables([retained_items, residual_rows])
