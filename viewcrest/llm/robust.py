"""Robust Mahalanobis distances within groups of any size, using only DataFrame functions.

Each group's mean and covariance are first estimated from the half of its rows with the minimum
covariance determinant (MCD), then re-estimated from all inliers under that fit (Rousseeuw and Van
Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator", 1999). The MCD subset
is found by concentration steps (C-steps). They are initialized from the median and from a few rows
sampled by hash, on subsets that grow to half the group, and the best candidate is then iterated to
convergence.

A C-step never sorts a group's rows. Map tasks aggregate moments into narrow distance bins, and the
nearest half is computed from those few sums, with a fractional weight for the boundary bin. Every
row is used in every step, and a skewed group with a third of all rows adds no extra cost.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    log2,
    min_by,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from viewcrest.operators.joins import join_lookup
from viewcrest.storage import materialize, workspace

MAX_STEPS = 20

_NUM_ROW_SEEDS = 3
_INLIER_QUANTILE = 0.975

# Subset sizes, as fractions of the MCD subset, for the initial C-steps run on every candidate.
_TRIAL_FRACTIONS = (0.25, 0.5, 1.0, 1.0)

# Iteration stops when no group's log-determinant decreases by more than this.
_TOLERANCE = 0.01
_BANDS_PER_DOUBLING = 16


def robust_distances(
    df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, float],
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Add each row's squared robust `distance` from its group's centre. Scans `df` many times.

    `features` maps SQL expressions, which must be finite, to their minimum standard deviation. Its
    square is added to the feature's variance, so the covariance matrix is invertible even if a
    feature is constant, a group is tiny or most rows are duplicates. Null is treated as a regular
    key. A group with at most `len(features) + 1` rows is fitted on all of its rows.
    """
    scaled = (
        f"double({expression}) / {min_std}D" for expression, min_std in features.items()
    )
    points = df.withColumn("x", expr(f"array({', '.join(scaled)})"))
    n_features = len(features)

    def compute_distances(fits: DataFrame) -> DataFrame:
        joined = join_lookup(points, fits, keys, "inner", nulls_match=True)
        return joined.withColumn("distance", _squared_mahalanobis_distance(n_features))

    with workspace(df.sparkSession, "robust-fit") as store:
        fits = store(_initial_estimates(points, keys, n_features), "fits")
        for fraction in _TRIAL_FRACTIONS:
            fits = store(
                _concentration_step(
                    compute_distances(fits), [*keys, "start"], n_features, fraction
                ),
                "fits",
            )
        best_fit = F.min(
            struct("log_det", "start", "centre", "precision", "gain")
        ).alias("best")
        fits = fits.groupBy(*keys).agg(best_fit).select(*keys, "best.*")
        for _ in range(max_steps):
            if fits.filter(col("gain") > _TOLERANCE).isEmpty():
                break
            fits = store(
                _concentration_step(compute_distances(fits), keys, n_features), "fits"
            )
        threshold = chi_square_quantile(_INLIER_QUANTILE, n_features)
        inlier_moments = _aggregate_moments(
            compute_distances(fits).filter(col("distance") <= threshold),
            keys,
            n_features,
        )
        final_fits = _refit(inlier_moments, keys, n_features, _INLIER_QUANTILE).select(
            *keys, "centre", "precision"
        )
        return compute_distances(materialize(final_fits, "robust-fits")).drop(
            "x", "centre", "precision"
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at `probability` for `dof` degrees of freedom."""
    low, high = 0.0, 20.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _squared_mahalanobis_distance(n_features: int) -> Column:
    deviations = [f"(x[{i}] - centre[{i}])" for i in range(n_features)]
    terms = (
        f"{2 - (i == j)} * precision[{i * n_features + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in _upper_triangle_indices(n_features)
    )
    return greatest(expr(" + ".join(terms)), lit(0.0))


def _initial_estimates(
    points: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Return initial fits with identity covariance, centred on the median and a few sampled rows.

    Values are rounded to keep the median's aggregation state small.
    """
    median = array(*(F.median(rint(4 * col("x")[i]) / 4) for i in range(n_features)))
    samples = (min_by("x", xxhash64(lit(seed), "x")) for seed in range(_NUM_ROW_SEEDS))
    centres = array(median, *samples).alias("centres")
    identity = ", ".join(
        f"{int(i == j)}D" for i in range(n_features) for j in range(n_features)
    )
    return (
        points.groupBy(*keys)
        .agg(centres)
        .select(*keys, posexplode("centres").alias("start", "centre"))
        .withColumns(
            {"precision": expr(f"array({identity})"), "log_det": lit(float("inf"))}
        )
    )


def _concentration_step(
    distances_df: DataFrame,
    fit_keys: Sequence[str],
    n_features: int,
    fraction: float = 1.0,
) -> DataFrame:
    """Run one C-step, refitting on the given `fraction` of the nearest half of the rows."""
    distance_bin = floor(log2(col("distance") + 0.01) * _BANDS_PER_DOUBLING)
    bin_moments = _aggregate_moments(
        distances_df.withColumn("band", distance_bin), [*fit_keys, "band"], n_features
    )
    fit_window = Window.partitionBy(*fit_keys)
    n = col("n")
    n_total = F.sum(n).over(fit_window)
    n_closer = F.sum(n).over(fit_window.orderBy("band")) - n
    subset_size = fraction * least(n_total, floor((n_total + n_features + 1) / 2))
    weight = greatest(least(subset_size - n_closer, n), lit(0)) / n
    return _refit(bin_moments.withColumn("weight", weight), fit_keys, n_features, 0.5)


def _moment_expressions(n_features: int) -> dict[str, str]:
    first_order = {f"m{i}": f"x[{i}]" for i in range(n_features)}
    return first_order | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(n_features)
    }


def _aggregate_moments(
    distances_df: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Return the row count `n` and the sums of `_moment_expressions` per key, with `weight` 1."""
    return distances_df.groupBy(*keys).agg(
        count("*").alias("n"),
        lit(1.0).alias("weight"),
        F.max("log_det").alias("before"),
        *(
            expr(f"sum({expression}) AS {name}")
            for name, expression in _moment_expressions(n_features).items()
        ),
    )


def _refit(
    moments: DataFrame, fit_keys: Sequence[str], n_features: int, coverage: float
) -> DataFrame:
    """Fit the centre and precision to inlier moments. `gain` is the decrease in log-determinant."""
    means = moments.groupBy(*fit_keys).agg(
        F.max("before").alias("before"),
        *(
            expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
            for name in _moment_expressions(n_features)
        ),
    )
    # A truncated normal sample underestimates the full covariance by this factor.
    consistency_factor = coverage / _chi_square_cdf(
        chi_square_quantile(coverage, n_features), n_features + 2
    )
    covariance = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i in range(n_features)
        for j in range(n_features)
    )
    centre = array(*(f"m{i}" for i in range(n_features))).alias("centre")
    inverse = inline(
        array(_invert_matrix(expr(f"array({', '.join(covariance)})"), n_features))
    )
    fits = means.select(*fit_keys, "before", centre, inverse)
    return fits.withColumn("gain", col("before") - col("log_det")).drop("before")


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return the inverse (`precision`) and `log_det` of a flattened positive definite matrix.

    Uses Gauss-Jordan elimination.
    """

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        log_det = state["log_det"] + ln(pivot)
        return struct(
            transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = struct(matrix, lit(0.0)).cast(
        "struct<precision: array<double>, log_det: double>"
    )
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)
