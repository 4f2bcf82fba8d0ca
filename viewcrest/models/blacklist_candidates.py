"""Scoring of viewed pages by their similarity to blacklisted pages."""

from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    log2,
    pmod,
    transform,
    var_pop,
)

from viewcrest.functions.aggregates import array_sum
from viewcrest.functions.domains import is_mobile, language_of, project_of
from viewcrest.functions.literals import array_literal
from viewcrest.functions.titles import namespace_of
from viewcrest.models.classifier import LinearModel, fit_classifier, probability
from viewcrest.operators.exclusion import flag_blacklisted
from viewcrest.plans.records import filter_countable
from viewcrest.schemas import PAGE_KEY
from viewcrest.session import run_concurrently
from viewcrest.storage import materialize

NUM_FOLDS = 4
NUM_FEATURES = 4096

# Title patterns, raw or percent-encoded, that indicate tool pages or probes for scripts and files.
_TITLE_PATTERNS = {
    "colon": r"(?i)(:|%(25)*3A)(?!_)",
    "slash": r"(?i)/|%(25)*2F",
    "query": r"(?i)[?=&]|%(25)*3[FD]",
    "dot": r"\.",
    "lower": r"\A[\p{Ll}.]",
}


def score_blacklist_candidates(
    records: DataFrame, blacklist: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each viewed page with its `views`, a `listed` blacklist flag and a `score` from 0 to 1.

    Scores are out-of-fold predictions, which prevents label leakage: pages are assigned to folds by
    title hash, and each fold is scored by a model trained on the others. Pages with identical
    features are aggregated into weighted examples first, so training iterates over far fewer rows.
    """
    view_count = col("count_views")
    by_page = filter_countable(records).groupBy(*PAGE_KEY)
    page_stats = by_page.agg(
        F.sum(view_count).alias("views"),
        count("*").alias("records"),
        var_pop(view_count).alias("variance"),
    )
    page_features = flag_blacklisted(page_stats, blacklist, hot_keys=False).select(
        *PAGE_KEY,
        "views",
        "listed",
        pmod(F.hash("page_title"), lit(num_folds)).alias("fold"),
        _hashed_features().alias("traits"),
    )
    pages = materialize(page_features, "page-traits")
    by_features = pages.groupBy("fold", "traits", col("listed").alias("label"))
    encoder = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="traits", outputCol="features"
    )
    examples = encoder.transform(
        materialize(by_features.agg(count("*").alias("weight")), "page-kinds")
    )

    training_jobs = [
        partial(fit_classifier, examples.filter(col("fold") != fold), NUM_FEATURES)
        for fold in range(num_folds)
    ]
    models = run_concurrently(records.sparkSession, training_jobs)
    return pages.select(
        *PAGE_KEY, "views", "listed", _predict_probability(models).alias("score")
    )


def feature_index(feature: Column) -> Column:
    """Return the index that `HashingTF` assigns to an integer feature. Both use the same Murmur3 hash."""
    return pmod(F.hash(feature), lit(NUM_FEATURES))


def _predict_probability(models: list[LinearModel]) -> Column:
    fold = col("fold")
    intercept = array_literal([model.intercept for model in models], "double")[fold]
    weights = array_literal([model.coefficients for model in models], "array<double>")[
        fold
    ]
    terms = transform("traits", lambda feature: weights[feature_index(feature)])
    return probability(intercept + array_sum(terms))


def _hashed_features() -> Column:
    """Build a page's title, domain and traffic features, with one hash per name-value pair."""
    title = col("page_title")
    domain_code = col("domain_code")
    n_records = col("records")
    mean_views = col("views") / col("records")
    title_flags = {
        name: title.rlike(pattern) for name, pattern in _TITLE_PATTERNS.items()
    }
    features = {
        **title_flags,
        "shape": F.hash(*title_flags.values()),
        "namespace": namespace_of(title),
        "language": language_of(domain_code),
        "project": project_of(domain_code),
        "mobile": is_mobile(domain_code),
        "presence": floor(log2(n_records)),
        "level": floor(log2(mean_views) / 2),
        # Human traffic follows a daily cycle, while bot traffic varies little beyond Poisson noise.
        "steady": (n_records >= 48)
        & (mean_views >= 5)
        & (col("variance") < 1.5 * mean_views),
    }
    return array(*[F.hash(lit(name), value) for name, value in features.items()])
