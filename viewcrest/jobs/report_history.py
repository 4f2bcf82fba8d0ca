"""A versioned report that is revised daily and supports point-in-time queries.

Late records, restatements and blacklist edits can all change hours that were reported long ago.
Each revision appends one `valid_from=DAY` partition with the ranks inserted, updated or deleted on
that day. Partitions are never rewritten, so the history of earlier days is immutable.

A ranking's current top N rows summarize all of its earlier input. That input is reread only on days
with blacklist edits, and reranked only for edited pages and the rankings that contain one.
Each run prunes its input once to the top N candidates, and every daily revision reads only those.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lead, lit, max_by, struct

from viewcrest.functions.hours import day_of
from viewcrest.jobs.arrivals import BatchMismatchError, find_pending_batches
from viewcrest.operators.exclusion import blacklisted_pages
from viewcrest.operators.joins import Lookup
from viewcrest.operators.narrowing import prefilter_top_n_candidates
from viewcrest.plans.blacklist import edit_states, apply_blacklist_edits, initial_states
from viewcrest.plans.report import TOP_N, hourly_report
from viewcrest.schemas import (
    DOMAIN_HOUR_KEY,
    DAY,
    FLAG,
    HOURLY_VIEW_SCHEMA,
    RANKING_KEY,
    PAGE_KEY,
    RANK,
    TIME,
    VIEW_COLUMNS,
    extend_schema,
)
from viewcrest.sinks.table import PartitionedTable
from viewcrest.storage import Materializer, workspace

_BY_PLACE = (*DOMAIN_HOUR_KEY, "place")
_HOLDER = ("page_title", "count_views")


@dataclass(frozen=True)
class ReportSources:
    """All `records`, `restated` hours and blacklist `edits` to date, plus the initial `blacklist`."""

    records: DataFrame
    restated: DataFrame
    blacklist: DataFrame
    edits: DataFrame

    def stamps(self) -> DataFrame:
        """Return the arrival timestamp of each record, restated record and edit, as `arrived_at`."""
        correction_times_df = self.restated.select("delivered_at").union(
            self.edits.select("edited_at")
        )
        return self.records.select("arrived_at").union(correction_times_df)

    def known_on(self, day: date) -> "ReportSources":
        """Return the sources filtered to rows that arrived on or before `day`."""
        cutoff = _midnight(day + timedelta(days=1))
        return ReportSources(
            self.records.filter(col("arrived_at") < cutoff),
            self.restated.filter(col("delivered_at") < cutoff),
            self.blacklist,
            self.edits.filter(col("edited_at") < cutoff),
        )


def get_revisions_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the rank change log, partitioned by day. Rows with `filled` false are tombstones."""
    schema = extend_schema(HOURLY_VIEW_SCHEMA, place=RANK, filled=FLAG, valid_from=DAY)
    return PartitionedTable(
        spark, location, schema, "valid_from", order=[*RANKING_KEY, "place"]
    )


def revise_report(
    table: PartitionedTable,
    sources: ReportSources,
    *,
    before: date | None = None,
    top_n: int = TOP_N,
) -> list[str]:
    """Apply, in order, each day `before` a date that has input but no revision; return those days.

    Each day is applied exactly once, even if an earlier run was interrupted. New input for a day
    that was already passed is rejected, because it would alter the history. All runs on a table
    must use the same `top_n` and the same initial blacklist.
    """
    applied_batches = table.applied_batches()
    batches = [
        batch
        for batch, _ in find_pending_batches(
            sources.stamps(), applied_batches, before=before
        )
    ]
    if not batches:
        return []
    if batches[0].id < max(applied_batches, default=""):
        raise BatchMismatchError(
            f"There is new input for {batches[0].id}, before {max(applied_batches)}."
        )
    with workspace(table.spark, "revisions") as materialize:
        report_df = materialize(read_report_as_of(table), "report")
        first_day = date.fromisoformat(batches[0].id)
        last_day = date.fromisoformat(batches[-1].id)
        pruned_sources = _prune_sources(
            sources.known_on(last_day), report_df, first_day, top_n, materialize
        )
        for batch in batches:
            revised_df = materialize(
                _apply_daily_revision(
                    report_df, pruned_sources, date.fromisoformat(batch.id), top_n
                ),
                "report",
            )
            table.replace(_diff_reports(report_df, revised_df, batch.id), batch=batch)
            report_df = revised_df
    return [batch.id for batch in batches]


def read_report_as_of(table: PartitionedTable, day: date | None = None) -> DataFrame:
    """Return the report as of the end of `day` (default: latest), with each row's rank as `place`."""
    changes_df = (
        table.read() if day is None else table.read().filter(col("valid_from") <= day)
    )
    latest_change = max_by(struct(*_HOLDER, "filled"), "valid_from").alias("last")
    ranks_df = (
        changes_df.groupBy(*_BY_PLACE).agg(latest_change).select(*_BY_PLACE, "last.*")
    )
    return ranks_df.filter("filled").select(*VIEW_COLUMNS, "place")


def build_rank_history(table: PartitionedTable) -> DataFrame:
    """Return the page at each rank from `valid_from` to `valid_to` (exclusive; null if current)."""
    next_change = lead("valid_from").over(
        Window.partitionBy(*_BY_PLACE).orderBy("valid_from")
    )
    history_df = table.read().withColumn("valid_to", next_change).filter("filled")
    return history_df.select(*RANKING_KEY, "place", "valid_from", "valid_to", *_HOLDER)


def _midnight(day: date) -> Column:
    return lit(str(day)).cast(TIME)


def _prune_sources(
    sources: ReportSources,
    report_df: DataFrame,
    first_day: date,
    top_n: int,
    materialize: Materializer,
) -> ReportSources:
    """Filter `sources` to the rows that can affect revisions of `report_df` from `first_day` on.

    A row can never reach the top N if it is outranked by `top_n` rows of never-blacklisted pages
    from the same arrival day or delivery, because those rows are in effect whenever it is.
    Blacklist entries and edits are needed only for the remaining pages.
    """
    records_df = sources.records
    states_df = edit_states(sources.edits)
    start = _midnight(first_day)
    if states_df.filter(col("edited_at") >= start).isEmpty():
        records_df = records_df.filter(col("arrived_at") >= start)
    ever_blacklisted_df = (
        initial_states(sources.blacklist).unionByName(states_df).filter("listed")
    )

    def select_candidates(df: DataFrame, batch_key: Column) -> DataFrame:
        batched_df = df.withColumn("batch", batch_key)
        keys = [*DOMAIN_HOUR_KEY, "batch"]
        candidates_df = prefilter_top_n_candidates(
            batched_df, ever_blacklisted_df, keys, "count_views", top_n
        )
        return materialize(candidates_df.drop("batch"), "contenders")

    records_df = select_candidates(records_df, day_of(col("arrived_at")))
    restated_df = select_candidates(sources.restated, col("delivered_at"))
    page_keys_df = records_df.select(*PAGE_KEY).union(restated_df.select(*PAGE_KEY))
    page_lookup = Lookup(
        materialize(
            blacklisted_pages(page_keys_df.union(report_df.select(*PAGE_KEY))), "pages"
        ),
        PAGE_KEY,
    )
    blacklist_df = materialize(
        page_lookup.join(sources.blacklist, "left_semi"), "blacklist"
    )
    edits_df = materialize(page_lookup.join(sources.edits, "left_semi"), "edits")
    return ReportSources(records_df, restated_df, blacklist_df, edits_df)


def _apply_daily_revision(
    report_df: DataFrame, sources: ReportSources, day: date, top_n: int
) -> DataFrame:
    """Return the report as of the end of `day`, given the previous report `report_df`."""
    snapshot = sources.known_on(day)
    start = _midnight(day)
    latest_delivery_df = snapshot.restated.groupBy("view_hour").agg(
        F.max("delivered_at").alias("newest")
    )
    delivery_lookup = Lookup(latest_delivery_df, ["view_hour"])
    restated_df = snapshot.restated.withColumn("arrived_at", col("delivered_at"))
    combined_df = snapshot.records.unionByName(restated_df, allowMissingColumns=True)
    valid_df = delivery_lookup.join(combined_df, "left").filter(
        col("delivered_at").eqNullSafe(col("newest"))
    )
    ranked_df = delivery_lookup.join(report_df, "left").filter(
        isnull("newest") | (col("newest") < start)
    )

    is_new = col("arrived_at") >= start
    new_candidates_df = valid_df.filter(is_new).select(*VIEW_COLUMNS)
    edits_df = edit_states(snapshot.edits).filter(col("edited_at") >= start)
    prior_candidates_df = (
        ranked_df
        if edits_df.isEmpty()
        else _find_rerank_candidates(ranked_df, valid_df.filter(~is_new), edits_df)
    )
    blacklist_df = apply_blacklist_edits(snapshot.blacklist, snapshot.edits)
    return hourly_report(
        new_candidates_df.union(prior_candidates_df.select(*VIEW_COLUMNS)),
        blacklist_df,
        top_n,
    )


def _find_rerank_candidates(
    ranked_df: DataFrame, prior_df: DataFrame, edits_df: DataFrame
) -> DataFrame:
    """Return the rows of `prior_df` that may reach the top N after the blacklist edits `edits_df`.

    A ranking that may lose one of its current rows (`ranked_df`) needs all of its input. Any other
    ranking needs only its current rows and the rows of the edited pages.
    """
    edited_lookup = Lookup(
        blacklisted_pages(edits_df).withColumn("edited", lit(True)), PAGE_KEY
    )
    affected_keys_df = (
        edited_lookup.join(ranked_df, "left_semi").select(*RANKING_KEY).distinct()
    )
    affected_lookup = Lookup(
        affected_keys_df.withColumn("shaken", lit(True)), RANKING_KEY
    )
    flagged_df = affected_lookup.join(
        edited_lookup.join(prior_df, "left"), "left", nulls_match=True
    )
    unaffected_df = affected_lookup.join(
        ranked_df, "left_anti", nulls_match=True
    ).select(*VIEW_COLUMNS)
    return unaffected_df.union(
        flagged_df.filter("edited OR shaken").select(*VIEW_COLUMNS)
    )


def _diff_reports(old: DataFrame, new: DataFrame, day: str) -> DataFrame:
    """Return the ranks that differ between two reports, as revision rows for `day`."""

    def nest_values(report_df: DataFrame, alias: str) -> DataFrame:
        return report_df.select(*_BY_PLACE, struct(*_HOLDER).alias(alias))

    combined_df = nest_values(old, "old").unionByName(
        nest_values(new, "new"), allowMissingColumns=True
    )
    ranks_df = combined_df.groupBy(*_BY_PLACE).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return ranks_df.filter(~col("old").eqNullSafe(col("new"))).select(
        *_BY_PLACE,
        "new.*",
        isnotnull("new").alias("filled"),
        lit(day).cast(DAY).alias("valid_from"),
    )
