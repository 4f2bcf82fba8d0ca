"""Filter and flag rows using a page blacklist.

Strings are matched exactly, null keys never match, and duplicate blacklist rows have no effect.
Pass `hot_keys=False` when the input is already aggregated by page; see `Lookup.join`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from viewcrest.operators.joins import Lookup, join_lookup
from viewcrest.operators.narrowing import prefilter_top_n_candidates
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.schemas import PAGE_KEY


def blacklisted_pages(blacklist: DataFrame) -> DataFrame:
    """Return the distinct non-null page keys in the blacklist."""
    return blacklist.select(*PAGE_KEY).dropna().distinct()


def exclude_blacklisted(
    df: DataFrame,
    blacklist: DataFrame,
    *,
    applies: Column | None = None,
    hot_keys: bool = True,
    before_shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the rows whose page is not blacklisted, unchanged and including duplicates.

    `applies` is an extra join condition for entries that blacklist a page only at certain times.
    `before_shuffle` is an optional prefilter, applied only if the join requires a shuffle.
    """
    entries_df = blacklist.select(*PAGE_KEY) if applies is None else blacklist
    blacklist_lookup = Lookup(entries_df.distinct(), PAGE_KEY)
    if before_shuffle and not blacklist_lookup.is_small:
        df = before_shuffle(df)
    return blacklist_lookup.join(df, "left_anti", condition=applies, hot_keys=hot_keys)


def keep_blacklisted(
    df: DataFrame, blacklist: DataFrame, *, hot_keys: bool = True
) -> DataFrame:
    """Return the rows that `exclude_blacklisted` drops."""
    return join_lookup(
        df, blacklist.select(*PAGE_KEY), PAGE_KEY, "left_semi", hot_keys=hot_keys
    )


def flag_blacklisted(
    df: DataFrame, blacklist: DataFrame, *, hot_keys: bool = True
) -> DataFrame:
    """Add a boolean `listed` column indicating whether each row's page is blacklisted."""
    flags_df = blacklisted_pages(blacklist).withColumn("listed", lit(True))
    joined_df = join_lookup(df, flags_df, PAGE_KEY, "left", hot_keys=hot_keys)
    return joined_df.withColumn("listed", col("listed").isNotNull())


def top_n_excluding_blacklisted(
    df: DataFrame,
    blacklist: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    *,
    applies: Column | None = None,
    score: str | None = None,
) -> DataFrame:
    """Apply `exclude_blacklisted`, then return the top `n` rows per group.

    If `order_by` starts with a descending, nulls-last column, pass its name as `score`. A blacklist
    too large to broadcast is then joined only with the output of `prefilter_top_n_candidates`.
    """

    def prefilter(input_df: DataFrame) -> DataFrame:
        return (
            prefilter_top_n_candidates(input_df, blacklist, keys, score, n)
            if score
            else input_df
        )

    allowed_df = exclude_blacklisted(
        df, blacklist, applies=applies, before_shuffle=prefilter
    )
    return top_n_per_group(allowed_df, keys, order_by, n)
