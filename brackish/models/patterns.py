"""Clustering and PCA of congener profiles, the relative PCB composition of each sample."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.functions.numbers import is_positive
from brackish.models.fitting import as_matrix, iterate_until_converged, sum_over_rows
from brackish.runtime import materialise

_INIT_SAMPLE_SIZE = 2000

# Default congeners included in a profile.
INDICATOR_PCBS = ("CB28", "CB33", "CB61", "CB94", "CB122", "CB147", "CB180")


def congener_profiles(
    weight_bases: DataFrame, congeners: Sequence[str] = INDICATOR_PCBS
) -> DataFrame:
    """Compute ``total_lipid`` and each congener's share for samples with all ``congeners``."""
    contaminant = F.col("contaminant")
    concentrations = [
        F.avg(F.when(contaminant == name, F.expr("ng_g_lipid"))) for name in congeners
    ]
    return (
        weight_bases.where(
            contaminant.isin(*congeners)
            & F.isnotnull("sample_id")
            & is_positive("ng_g_lipid")
        )
        .groupBy("sample_id")
        .agg(F.array(*concentrations).alias("levels"))
        .withColumn(
            "total_lipid",
            F.expr("aggregate(levels, 0D, (total, level) -> total + level)"),
        )
        .where("total_lipid < double('inf')")
        .selectExpr(
            "sample_id",
            "total_lipid",
            "transform(levels, x -> x / total_lipid) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 16, seed: int = 1
) -> DataFrame:
    """Cluster profiles with k-means and return each sample's cluster and distance to its centroid.

    K-means can converge to a poor local optimum, so the best of several restarts is used. Restarts
    are initialised on a subset of profiles, then share one pass over all samples per iteration.
    """
    points = materialise(profiles, "profiles")
    subset = (
        points.groupBy("profile")
        .count()
        .orderBy(F.xxhash64("profile"))
        .limit(_INIT_SAMPLE_SIZE)
    )
    subset = subset.toArrow()
    num_clusters = min(num_clusters, len(subset))
    if num_clusters < 2:
        return points.selectExpr(
            "sample_id", "total_lipid", "0 AS cluster", "0D AS distance"
        )
    subset_points = as_matrix(subset["profile"])
    copies = subset["count"].to_numpy()

    def aggregate_subset(centres: np.ndarray) -> np.ndarray:
        return _cluster_sums(subset_points, centres, copies)

    def aggregate_all(centres: np.ndarray) -> np.ndarray:
        sums = sum_over_rows(points, "profile", partial(_cluster_sums, centres=centres))
        return sums.reshape(num_restarts, num_clusters, -1)

    rng = np.random.default_rng(seed)
    centres = np.stack(
        [
            _init_kmeans_plus_plus(subset_points, copies, num_clusters, rng)
            for _ in range(num_restarts)
        ]
    )
    _, centres = iterate_until_converged(
        centres, partial(_update_centroids, aggregate_subset), tolerance=1e-6
    )
    centres, means = iterate_until_converged(
        centres, partial(_update_centroids, aggregate_all), tolerance=1e-4
    )

    sizes, costs = np.moveaxis(aggregate_all(centres)[..., :2], 2, 0)
    best = np.lexsort([costs.sum(axis=1), (sizes == 0).sum(axis=1)])[0]
    centres, means = centres[best, sizes[best] > 0], means[best, sizes[best] > 0]
    return (
        points.withColumn("squares", F.expr(_squared_distances_sql(centres)))
        .withColumn(
            "cluster", F.expr("int(array_position(squares, array_min(squares))) - 1")
        )
        .withColumn(
            "distance", F.expr(f"sqrt({_squared_distances_sql(means)}[cluster])")
        )
        .select("sample_id", "total_lipid", "cluster", "distance")
    )


def principal_components(
    profiles: DataFrame, congeners: Sequence[str] = INDICATOR_PCBS, components: int = 3
) -> DataFrame:
    """Compute the principal components of the profiles' centred log-ratios.

    The covariance matrix is computed in a single aggregation. Requires more samples than congeners.
    """
    num_congeners = len(congeners)
    log_exprs = {f"log_{i}": f"ln(profile[{i}])" for i in range(num_congeners)}
    upper_triangle = [
        f"covar_samp(log_{i}, log_{j})" for i, j in zip(*np.triu_indices(num_congeners))
    ]
    return (
        profiles.select(*named_expressions(**log_exprs))
        .agg(
            *named_expressions(
                samples="count(*)", covariances=f"array({', '.join(upper_triangle)})"
            )
        )
        .where(f"samples > {num_congeners}")
        .mapInPandas(
            partial(_decompose_covariance, congeners=congeners, components=components),
            "component int, contaminant string, loading double, variance_share double",
        )
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, copies: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centres, weighted by squared distance to the nearest one already chosen."""
    centres = []
    sq_distances = np.full(len(points), 2.0)
    for _ in range(num_clusters):
        centres.append(
            rng.choice(points, p=copies * sq_distances / (copies @ sq_distances))
        )
        sq_distances = np.minimum(
            sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
    return np.array(centres)


def _cluster_sums(
    points: np.ndarray, centres: np.ndarray, copies: np.ndarray | int = 1
) -> np.ndarray:
    """Return the size, sum of squared distances and sum of points per restart and cluster."""
    sq_distances = ((points - centres[:, :, None]) ** 2).sum(axis=3)
    membership = (
        sq_distances.argmin(axis=1)[:, None] == np.arange(centres.shape[1])[:, None]
    ) * copies
    return np.dstack(
        [
            membership.sum(axis=2),
            (membership * sq_distances).sum(axis=2),
            membership @ points,
        ]
    )


def _update_centroids(
    add_up: Callable[[np.ndarray], np.ndarray], centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the lowest cost across restarts and the centres updated to their cluster means."""
    sizes, costs, sums = np.split(add_up(centres), [1, 2], axis=2)
    return costs.sum(axis=1).min(), np.where(
        sizes > 0, sums / np.maximum(sizes, 1), centres
    )


def _squared_distances_sql(centres: np.ndarray) -> str:
    """Build SQL for the array of squared distances from ``profile`` to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow(profile[{i}] - {float(value)!r}D, 2)"
            for i, value in enumerate(centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distance_exprs)})"


def _decompose_covariance(
    batches: Iterator[pd.DataFrame], congeners: Sequence[str], components: int
) -> Iterator[pd.DataFrame]:
    num_congeners = len(congeners)
    # Centring each sample's logarithms is linear, so it can be applied to the matrix instead.
    centring = np.eye(num_congeners) - 1 / num_congeners
    for upper_triangle in (
        entry for batch in batches for entry in batch["covariances"]
    ):
        covariance = np.zeros((num_congeners, num_congeners))
        covariance[np.triu_indices(num_congeners)] = covariance.T[
            np.triu_indices(num_congeners)
        ] = upper_triangle
        eigenvalues, eigenvectors = np.linalg.eigh(centring @ covariance @ centring)
        for component in range(1, components + 1):
            loadings = eigenvectors[:, -component]
            yield pd.DataFrame(
                {
                    "component": component,
                    "contaminant": congeners,
                    "loading": loadings * np.sign(loadings[np.abs(loadings).argmax()]),
                    "variance_share": eigenvalues[-component]
                    / (eigenvalues.sum() or np.nan),
                }
            )
