"""Retention model: the probability that a page remains in its domain's top-N list the next hour."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lead, lit, log1p, when

from viewcrest.functions.hours import (
    HOURS_PER_DAY,
    day_of,
    to_epoch_hour,
    hours_interval,
)
from viewcrest.models.classifier import fit_classifier, probability
from viewcrest.operators.ranges import last_hour
from viewcrest.plans.records import has_page_key
from viewcrest.plans.report import TOP_N, hourly_report
from viewcrest.schemas import DOMAIN_HOUR_KEY, BY_PAGE, PAGE_KEY
from viewcrest.storage import materialize

FEATURES = (
    "level",
    "depth",
    "list_is_full",
    "lead_over_last",
    "level_if_unrivalled",
    "listed_hour_before",
    "listed_lately",
    "listed_past_day",
    "listed_then_yesterday",
)


def backtest_retention(
    records: DataFrame, blacklist: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Train on all but the last day, and return the last day's `probability` and `stays` label.

    A row is used only if the next hour has records, since its label is otherwise unknown.
    """
    hour = col("view_hour")
    next_hour = col("view_hour") + hours_interval(1)
    observed_hours = records.select(hour).distinct()
    labeled_hours = observed_hours.select((hour - hours_interval(1)).alias("view_hour"))
    features = build_retention_features(hourly_report(records, blacklist, top_n), top_n)
    labeled = features.join(labeled_hours, "view_hour", "left_semi")
    examples = materialize(
        labeled.withColumn("last_day", day_of(last_hour(observed_hours))), "listings"
    )

    training_set = examples.filter(day_of(next_hour) < col("last_day")).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("stays").alias("label"),
        lit(1).alias("weight"),
    )
    model = fit_classifier(training_set, len(FEATURES))
    terms = [col(name) * weight for name, weight in zip(FEATURES, model.coefficients)]
    prediction = probability(sum(terms, lit(model.intercept))).alias("probability")
    return examples.filter(day_of(hour) == col("last_day")).select(
        hour, *PAGE_KEY, "stays", prediction
    )


def build_retention_features(report: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Build the point-in-time `FEATURES` and the `stays` label for each ranked page and hour."""
    ranking_window = Window.partitionBy(*DOMAIN_HOUR_KEY)
    rankings = (
        report.withColumn("level", log1p(greatest("count_views", lit(0))))
        .withColumn("length", F.max("place").over(ranking_window))
        .withColumn("floor", F.min("level").over(ranking_window))
        .filter(has_page_key())
        .groupBy("view_hour", *PAGE_KEY, "length", "floor")
        .agg(F.min("place").alias("place"), F.max("level").alias("level"))
        .withColumn("hour", to_epoch_hour(col("view_hour")))
    )
    page_window = Window.partitionBy(*BY_PAGE).orderBy("hour")

    def fraction_ranked(max_lag: int, min_lag: int) -> Column:
        return count("*").over(page_window.rangeBetween(-max_lag, -min_lag)) / (
            max_lag - min_lag + 1
        )

    is_full = col("length") == top_n
    log_views = col("level")
    features = rankings.withColumns(
        {
            "depth": col("place") / top_n,
            "list_is_full": is_full.cast("double"),
            "lead_over_last": when(is_full, log_views - col("floor")).otherwise(0.0),
            "level_if_unrivalled": when(is_full, 0.0).otherwise(log_views),
            "listed_hour_before": fraction_ranked(1, 1),
            "listed_lately": fraction_ranked(4, 1),
            "listed_past_day": fraction_ranked(HOURS_PER_DAY, 1),
            "listed_then_yesterday": fraction_ranked(HOURS_PER_DAY, HOURS_PER_DAY - 2),
            "stays": lead("hour").over(page_window).eqNullSafe(col("hour") + 1),
        }
    )
    return features.select("view_hour", *PAGE_KEY, *FEATURES, "stays")
