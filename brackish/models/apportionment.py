"""Source apportionment: model samples as non-negative mixtures of a few learned source profiles.

Uses weighted non-negative matrix factorisation by alternating least squares, down-weighting
outliers as in the robust mode of Paatero (1997). Substances not analysed in a sample get zero
weight, so incomplete samples still contribute. In each iteration, executors solve for their local
samples and return only partial sums, which are used to update the source profiles.
"""

import itertools
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import constant, named_expressions
from brackish.functions.numbers import is_positive
from brackish.models.fitting import as_matrix, iterate_until_converged, sum_over_rows
from brackish.runtime import materialise

# Samples with a relative residual above this are progressively down-weighted.
_OUTLIER_RESIDUAL = 0.25
# Avoids singular systems when a sample has fewer substances than sources, or a source is unused.
_RIDGE_PENALTY = 1e-6
_INIT_SAMPLE_SIZE = 1000
_NUM_RESTARTS = 4


def contaminant_levels(weight_bases: DataFrame) -> DataFrame:
    """Return the mean positive ``level`` per sample and ``contaminant``, in ng/g wet weight.

    Results missing the fat or dry weight needed for conversion use the overall geometric mean ratio.
    """
    other_bases = ("ng_g_lipid", "ng_g_dry")
    results = weight_bases.where("sample_id IS NOT NULL")
    results = materialise(
        results.select("sample_id", "contaminant", "ng_g_wet", *other_bases), "results"
    )
    ratios = [F.try_divide("ng_g_wet", basis) for basis in other_bases]
    mean_ratios = results.agg(
        *(F.exp(F.avg(F.when(is_positive(r), F.log(r)))) for r in ratios)
    ).first()
    estimates = [
        F.col(basis) * (ratio or 1.0) for basis, ratio in zip(other_bases, mean_ratios)
    ]
    return (
        results.withColumn("level", F.coalesce("ng_g_wet", *estimates))
        .where(is_positive("level"))
        .groupBy("sample_id", "contaminant")
        .agg(*named_expressions(level="avg(level)"))
    )


def apportion_sources(levels: DataFrame, sources: int = 3, seed: int = 1) -> DataFrame:
    """Return one row per sample and source, with its contribution as ``share`` and ``ng_g_wet``.

    Substances are scaled by their geometric mean level. ``marker`` is a source's most distinctive
    substance, and sources are numbered in marker order. ``misfit`` is the relative residual of the
    sample's fit, and ``substances`` is the number of substances that fit is based on.
    """
    levels = materialise(levels, "levels")
    # Safe to collect: the lookup table bounds the number of substances.
    geometric_means = sorted(
        levels.groupBy("contaminant").agg(F.expr("exp(avg(ln(level)))")).collect()
    )
    contaminants = [name for name, _ in geometric_means]
    scales = np.array([scale for _, scale in geometric_means])
    level_map = F.map_from_entries(
        F.collect_list(F.struct("contaminant", "level"))
    ).alias("by_name")
    level_array = F.transform(
        constant(contaminants), lambda name: F.try_element_at("by_name", name)
    )
    samples = levels.groupBy("sample_id").agg(
        level_map, *named_expressions(total="sum(level)", substances="count(*)")
    )
    samples = materialise(
        samples.withColumn("levels", level_array).drop("by_name"), "patterns"
    )

    profiles, markers = np.empty((sources, 0)), []
    if contaminants:
        profiles = _fit_source_profiles(samples, scales, sources, seed)
        marker_indices = (profiles - profiles.mean(axis=0)).argmax(axis=1)
        profiles, markers = profiles[np.argsort(marker_indices)], [
            contaminants[i] for i in sorted(marker_indices)
        ]

    @F.pandas_udf("shares array<double>, misfit double")
    def fit_mixture(sample_levels: pd.Series) -> pd.DataFrame:
        observed = np.stack(sample_levels).astype(np.float64)
        contributions, residuals = _fit_samples(
            _normalise_levels(observed, scales), profiles
        )
        # Allocate each measured level in the fitted proportions, so masses sum to the sample total.
        masses = contributions * (
            np.nan_to_num(observed) / (contributions @ profiles) @ profiles.T
        )
        shares = masses / masses.sum(axis=1, keepdims=True)
        return pd.DataFrame({"shares": list(shares), "misfit": residuals})

    return (
        samples.withColumn("fit", fit_mixture("levels"))
        .selectExpr("*", "posexplode(fit.shares) AS (source, share)")
        .withColumn("marker", F.get(constant(markers), "source"))
        .withColumn("ng_g_wet", F.expr("share * total"))
        .select(
            "sample_id",
            "source",
            "marker",
            "share",
            "ng_g_wet",
            "substances",
            "fit.misfit",
        )
    )


def _fit_source_profiles(
    samples: DataFrame, scales: np.ndarray, n_sources: int, seed: int
) -> np.ndarray:
    """Fit one profile row per source, warm-starting from the best of several fits to a subset."""

    def als_step(aggregate: Callable, sources: np.ndarray) -> tuple[float, np.ndarray]:
        sums = aggregate(partial(_normal_equations, scales=scales, sources=sources))
        equations = sums[1:].reshape(len(scales), n_sources, n_sources + 1)
        updated = (
            _solve_nnls_batch(equations[..., :n_sources], equations[..., n_sources]).T
            + _RIDGE_PENALTY
        )
        return sums[0], updated / np.linalg.norm(updated, axis=1, keepdims=True)

    subset = (
        samples.orderBy(F.xxhash64("sample_id"))
        .limit(_INIT_SAMPLE_SIZE)
        .toArrow()["levels"]
    )
    local_step = partial(als_step, lambda summarise: summarise(as_matrix(subset)))
    initial_profiles = np.random.default_rng(seed).dirichlet(
        np.ones(len(scales)), (_NUM_RESTARTS, n_sources)
    )
    warm_start = min(
        (
            iterate_until_converged(init, local_step, 1e-3)[1]
            for init in initial_profiles
        ),
        key=lambda s: local_step(s)[0],
    )
    return iterate_until_converged(
        warm_start, partial(als_step, partial(sum_over_rows, samples, "levels")), 1e-3
    )[1]


def _normalise_levels(levels: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Divide levels by ``scales`` and normalise rows to unit length. Zero means "not analysed"."""
    scaled = np.nan_to_num(levels / scales)
    scaled /= scaled.max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _solve_nnls_batch(gram_matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of small non-negative least squares problems from their normal equations.

    There are few unknowns, so every subset of non-zero variables is tried.
    """
    best_solution = np.zeros_like(rhs)
    best_gain = np.zeros(len(rhs))
    ridge = _RIDGE_PENALTY * (
        np.trace(gram_matrices, axis1=1, axis2=2)[:, None, None] + _RIDGE_PENALTY**2
    )
    for support in itertools.product((0.0, 1.0), repeat=rhs.shape[1]):
        systems = gram_matrices * np.outer(support, support) + ridge * np.eye(
            len(support)
        )
        solution = np.linalg.solve(systems, (rhs * support)[..., None])[..., 0]
        gain = np.where((solution >= 0).all(axis=1), (solution * rhs).sum(axis=1), 0)
        is_better = gain > best_gain
        best_solution[is_better], best_gain[is_better] = (
            solution[is_better],
            gain[is_better],
        )
    return best_solution


def _fit_samples(
    patterns: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    observed_mask = (patterns > 0).astype(np.float64)
    gram_matrices = np.tensordot(
        observed_mask, sources.T[:, :, None] * sources.T[:, None, :], 1
    )
    contributions = _solve_nnls_batch(gram_matrices, patterns @ sources.T)
    return contributions, np.linalg.norm(
        patterns - contributions @ sources * observed_mask, axis=1
    )


def _normal_equations(
    levels: np.ndarray, scales: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return a batch's Cauchy loss, followed by its weighted normal equations per substance."""
    patterns = _normalise_levels(levels, scales)
    contributions, residuals = _fit_samples(patterns, sources)
    scaled_sq_residuals = (residuals / _OUTLIER_RESIDUAL) ** 2
    weighted = contributions / (1 + scaled_sq_residuals[:, None])
    gram_matrices = np.tensordot(
        patterns.T > 0, weighted[:, :, None] * contributions[:, None, :], 1
    )
    equations = np.concatenate(
        [gram_matrices, (patterns.T @ weighted)[..., None]], axis=2
    )
    return np.append(np.log1p(scaled_sq_residuals + _RIDGE_PENALTY).sum(), equations)
