"""Tests for text metrics against Python and robust fits against NumPy, using synthetic data."""

from random import Random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    SOURCED_DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan
from viewcrest.llm.quality import assess_quality, drop_low_quality
from viewcrest.llm.robust import chi_square_quantile, robust_distances

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def table_markup(seed):
    return random_text(seed, 80).replace(" ", " | ")


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    fragments, rng = [
        "a ",
        "b ",
        "A ",
        "c\n",
        "\n",
        " \n",
        "#|",
        "😀",
        "\r",
        " ",
    ], Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + edge_case_documents()
    rows += [
        (200 + n, " ".join(map(str, [*range(15), *range(15 + n)])))
        for n in (19, 20, 29, 30)
    ]
    docs = with_colliding_columns(
        spark, [(*row, None, None) for row in rows], SOURCED_DOCUMENT_SCHEMA
    )
    quality_df = assess_quality(docs)
    assert_rows_equal(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        [(i, *plain.compute_text_stats(t)) for i, t in rows],
    )
    assert quality_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()
    assert "Python" not in get_physical_plan(
        quality_df
    ) and "Arrow" not in get_physical_plan(quality_df)


def test_outliers_are_detected_per_language_and_source(spark):
    valid_rows = [(n, random_text(n, 60 + 10 * n), "aa", "books") for n in range(40)]
    valid_rows += [(100 + n, table_markup(n), "aa", None) for n in range(20)]
    valid_rows += [
        (200, table_markup(0), None, "aa"),
        (0, random_text("long", 20_000), "aa", "books"),
    ]
    valid_rows += [(None, random_text("copied", 90), "bb", "books")] * 30
    valid_rows += [(300 + n, random_text(n, 200), "bb", "books") for n in range(10)]
    low_quality_rows = [(0, table_markup(0), "aa", "books")] * 20 + [
        (1, None, "aa", "books")
    ]
    docs = with_colliding_columns(
        spark, valid_rows + low_quality_rows, SOURCED_DOCUMENT_SCHEMA
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select(docs.columns[:4]), valid_rows)


@pytest.mark.usefixtures("either_join")
def test_fit_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([50, -20], [[100, 90], [90, 100]], 600)
    points = np.vstack([inliers, rng.normal([65, -35], 3, (300, 2))])
    rows = [(i, "group", *point) for i, point in enumerate(points.tolist())]
    df = create_df(spark, rows, "id long, key string, a double, b double").repartition(
        3
    )
    actual = robust_distances(df, ["key"], {"a": 1.0, "b": 1.0}).collect()
    distances = np.array([row.distance for row in sorted(actual)])
    threshold = chi_square_quantile(0.999, 2)
    assert (distances[:600] < threshold).mean() > 0.98 and (
        distances[600:] > threshold
    ).mean() > 0.98

    # The result should match squared Mahalanobis distances from a fit on the inliers alone.
    covariance = np.cov(inliers.T) + np.eye(2)
    centered = points - inliers.mean(axis=0)
    expected = np.einsum("ij,jk,ik->i", centered, np.linalg.inv(covariance), centered)
    assert distances == pytest.approx(expected, rel=0.15, abs=0.1)


@pytest.mark.parametrize(
    ("share", "degrees", "value"), [(0.975, 7, 16.013), (0.95, 1, 3.841)]
)
def test_chi_square_quantile_matches_reference_values(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)
