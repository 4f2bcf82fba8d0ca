"""Top-N rankings over a sliding window of hours.

Each hour in which a page is viewed contributes to up to `span_hours` windows, so computing all
window totals would produce several times the input. The input is therefore first pruned to the
pages that can reach the top N, following Cao and Wang, "Efficient Top-K Query Calculation in
Distributed Networks" (PODC 2004). The result is exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    sequence,
    struct,
)

from viewcrest.functions.hours import HOURS_PER_DAY, to_epoch_hour, from_epoch_hour
from viewcrest.operators.joins import join_lookup
from viewcrest.operators.ranges import first_hour, last_hour
from viewcrest.plans.rankings import top_n_by_views
from viewcrest.plans.records import (
    page_totals,
    filter_records_by_pages,
    allowed_page_totals,
)
from viewcrest.plans.report import TOP_N
from viewcrest.schemas import BY_PAGE, PAGE_KEY
from viewcrest.storage import materialize

_WINDOW_KEY = ("hour", "domain_code")
_PERIOD_KEY = ("domain_code", "period")


@dataclass(frozen=True, eq=False)
class _SlidingWindows:
    """Sliding windows of `length` hours, one ending at each epoch hour from `first` to `last`.

    Time is bucketed into tumbling periods of the same length, so a window overlaps one or two.
    """

    length: int
    first: Column
    last: Column

    def period_of(self, hour: Column) -> Column:
        return floor(hour / self.length)

    def periods_overlapped(self, end_hour: Column) -> Column:
        return sequence(
            self.period_of(end_hour - self.length + 1), self.period_of(end_hour)
        )

    def count_overlapping(self, period: Column) -> Column:
        start_hour = period * self.length
        return (
            least(start_hour + 2 * (self.length - 1), self.last)
            - greatest(start_hour, self.first)
            + 1
        )


def sliding_top_pages(
    records: DataFrame,
    blacklist: DataFrame,
    span_hours: int = HOURS_PER_DAY,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return each domain's most viewed pages in the `span_hours` window ending at every hour."""
    windows = _SlidingWindows(
        span_hours,
        to_epoch_hour(first_hour(records)),
        to_epoch_hour(last_hour(records)),
    )
    totals = _candidate_window_totals(records, blacklist, windows, top_n)
    window_end = from_epoch_hour(col("hour")).alias("last_hour")
    ranked = top_n_by_views(totals, *_WINDOW_KEY, top_n=top_n)
    return ranked.select(window_end, "domain_code", "place", "page_title", "views")


def _window_totals(hourly_totals: DataFrame, windows: _SlidingWindows) -> DataFrame:
    """Sum `views` per page and window, keyed by the window's last epoch `hour`.

    A page's total changes only when one of its hours enters or leaves the window, so it is a
    running sum over those events, forward-filled for the hours between them.
    """
    hour = to_epoch_hour(col("view_hour"))
    views = col("views")
    enter_event = struct(hour.alias("hour"), views.alias("change"))
    exit_event = struct((hour + windows.length).alias("hour"), (-views).alias("change"))
    events = hourly_totals.select(*PAGE_KEY, inline(array(enter_event, exit_event)))
    page_window = Window.partitionBy(*BY_PAGE).orderBy("hour")
    intervals = events.select(
        *PAGE_KEY,
        "hour",
        F.sum("change").over(page_window).alias("views"),
        (lead("hour").over(page_window) - 1).alias("through"),
    ).withColumn("through", least("through", windows.last))
    return intervals.filter((views > 0) & (col("hour") <= col("through"))).select(
        *PAGE_KEY, "views", explode(sequence("hour", "through")).alias("hour")
    )


def _candidate_window_totals(
    records: DataFrame, blacklist: DataFrame, windows: _SlidingWindows, top_n: int
) -> DataFrame:
    """Return the `_window_totals` of non-blacklisted pages that could reach the top N.

    A first pass ranks only each period's top pages, giving a lower bound (`bar`) on the views
    needed to reach a window's top N.
    """
    period = windows.period_of(to_epoch_hour(col("view_hour"))).alias("period")
    period_totals = materialize(
        allowed_page_totals(records, blacklist, period), "period-totals"
    )

    def compute_window_totals(pages: DataFrame) -> DataFrame:
        return _window_totals(
            page_totals(filter_records_by_pages(records, pages), "view_hour"), windows
        )

    seed_pages = top_n_by_views(period_totals, *_PERIOD_KEY, top_n=top_n)
    seed_ranking = top_n_by_views(
        compute_window_totals(seed_pages), *_WINDOW_KEY, top_n=top_n
    )
    cutoff_rows = seed_ranking.filter(col("place") == top_n)
    thresholds = materialize(
        cutoff_rows.select(*_WINDOW_KEY, col("views").alias("bar")), "bars"
    )
    totals = compute_window_totals(
        _filter_candidate_periods(period_totals, thresholds, windows)
    )
    below_threshold = col("views") < col("bar")
    return join_lookup(
        totals, thresholds, _WINDOW_KEY, "left_anti", condition=below_threshold
    )


def _filter_candidate_periods(
    period_totals: DataFrame, thresholds: DataFrame, windows: _SlidingWindows
) -> DataFrame:
    """Keep period totals of at least half the minimum threshold among the overlapping windows.

    A page that meets a window's threshold must have at least half that many views in one of the
    window's periods. A window with fewer than N pages in the first pass has no threshold, so its
    periods are not pruned.
    """
    min_thresholds = (
        thresholds.withColumn(
            "period", explode(windows.periods_overlapped(col("hour")))
        )
        .groupBy(*_PERIOD_KEY)
        .agg(F.min("bar").alias("bar"), count("*").alias("spans"))
        .filter(col("spans") == windows.count_overlapping(col("period")))
    )
    below_half_threshold = col("views") < col("bar") - col("views")
    return join_lookup(
        period_totals,
        min_thresholds,
        _PERIOD_KEY,
        "left_anti",
        condition=below_half_threshold,
    )
