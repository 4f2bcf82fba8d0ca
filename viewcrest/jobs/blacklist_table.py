"""Maintain the blacklist table by upserting edits.

The table keeps the latest edit for each page, including removals as tombstones. This prevents a
late-arriving old edit from overwriting a newer one, so merges are idempotent and order-independent.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from viewcrest.plans.blacklist import (
    deciding_states,
    edit_states,
    initial_states,
    currently_blacklisted,
)
from viewcrest.schemas import COUNT, PAGE_SCHEMA, TIME, extend_schema
from viewcrest.sinks.layers import LayeredTable

_PAGE_STATE_SCHEMA = extend_schema(
    PAGE_SCHEMA, edited_at=TIME, edit_id=COUNT, listed=BooleanType()
)


def get_blacklist_table(spark: SparkSession, location: str) -> LayeredTable:
    """Return the table that holds the state of every page ever blacklisted or edited."""
    return LayeredTable(spark, location, _PAGE_STATE_SCHEMA, deciding_states)


def seed_blacklist(table: LayeredTable, blacklist: DataFrame) -> None:
    """Seed the table with the pages that were blacklisted before any edits."""
    table.merge(initial_states(blacklist))


def merge_edits(table: LayeredTable, edits_df: DataFrame) -> None:
    """Merge one batch of the edit log into the table."""
    table.merge(edit_states(edits_df))


def read_current_blacklist(table: LayeredTable) -> DataFrame:
    """Return the currently blacklisted pages, each with its `last_edit_id`, if any."""
    return currently_blacklisted(table.read())


def split_edits_into_batches(
    edits_df: DataFrame, max_batches: int
) -> Iterator[DataFrame]:
    """Split the edit log into at most `max_batches` consecutive `edit_id` ranges."""
    min_id, max_id = edits_df.agg(F.min("edit_id"), F.max("edit_id")).first()
    if min_id is None:
        return
    range_size = (max_id - min_id) // max_batches + 1
    for start_id in range(min_id, max_id + 1, range_size):
        yield edits_df.filter(
            col("edit_id").between(start_id, min(start_id + range_size - 1, max_id))
        )
