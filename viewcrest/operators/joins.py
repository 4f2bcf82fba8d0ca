"""Join a very large table with a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from viewcrest.operators.sizes import fits_broadcast


class Lookup:
    """A lookup table joined on `keys`, with its size estimated once and reused across joins.

    A table that passes the size check is broadcast, which avoids shuffling the other side. Otherwise
    both sides are shuffled, and adaptive query execution (AQE) splits hot keys across tasks.
    Both strategies preserve predicate pushdown to the other side's scan.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, may_be_small: bool = True
    ):
        self.table, self.keys = table, keys
        self.is_small = may_be_small and fits_broadcast(table)

    def join(
        self,
        df: DataFrame,
        how: str,
        *,
        condition: Column | None = None,
        nulls_match: bool = False,
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join `df`, as the left side, on the join keys and an optional extra `condition`.

        `how` is one of inner, left, left_semi or left_anti. Pass `hot_keys=False` if the keys are
        not skewed, to avoid reshuffling a side that is already partitioned by them.
        """
        key_aliases = {key: f"_lookup_{key}" for key in self.keys}
        right_df = self.table.withColumnsRenamed(key_aliases)
        key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
        predicates = [
            left.eqNullSafe(right) if nulls_match else left == right
            for left, right in key_pairs
        ]
        if hot_keys and not self.is_small:
            # AQE splits a skewed join only if no upstream or downstream operator shares its
            # partitioning. This redundant hash equality gives the join a distinct partitioning.
            left_hash, right_hash = (
                xxhash64(*(key.cast("string") for key in side))
                for side in zip(*key_pairs)
            )
            predicates.insert(0, left_hash == right_hash)
        if condition is not None:
            predicates.append(condition)
        right_df = right_df.hint("broadcast" if self.is_small else "merge")
        return df.join(right_df, reduce(and_, predicates), how).drop(
            *key_aliases.values()
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, **options
) -> DataFrame:
    """Run one `Lookup.join`, deduplicating semi and anti join lookups before the size check."""
    right_df = lookup_df.distinct() if how in ("left_semi", "left_anti") else lookup_df
    return Lookup(right_df, keys).join(df, how, **options)


def join_large(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str, **options
) -> DataFrame:
    """Run `Lookup.join` as a sort-merge join, for two tables that both scale with the input."""
    return Lookup(right_df, keys, may_be_small=False).join(left_df, how, **options)
