"""Maximum-likelihood fit of a lognormal distribution to results with detection limits."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.analytics.series import SERIES_KEYS, comparable
from brackish.functions import named_expressions
from brackish.operators.joins import join_attributes

# Number of detection-limit bins per standard deviation; bins widen in the tails. Each bin
# preserves its mean and variance, which leaves an error of about 1e-10 in the estimates.
_BINS_PER_DEVIATION = 1024
_MAX_NEWTON_STEPS = 200
# Stop after a step whose predicted improvement is below this fraction of the log-likelihood.
_CONVERGENCE_TOLERANCE = 1e-13
_LOWER_TAIL_THRESHOLD = -30.0


def fit_censored_lognormal(
    measurements: DataFrame, min_distinct: int = 10
) -> DataFrame:
    """Fit ``geometric_mean`` and ``sigma`` for each series with enough distinct quantified values.

    Quantified results enter the likelihood only through their count, mean and variance. Censored
    results enter through their binned detection limits, so a series of any size is passed to the
    solver as a single row of bounded size.
    """
    comparable_df = comparable(measurements, positive=True)
    quantified = (
        comparable_df.where("NOT is_censored")
        .groupBy(*SERIES_KEYS)
        .agg(
            *named_expressions(
                quantified="count(*)",
                distinct_values="count(DISTINCT value)",
                centre="avg(ln(value))",
                scale="stddev_pop(ln(value))",
            )
        )
        .where(f"distinct_values >= {min_distinct} AND scale > 0")
    )
    # Group quantified results under a null limit to retain series with no censored results.
    limit_counts = comparable_df.groupBy(
        *SERIES_KEYS, *named_expressions(limit="IF(is_censored, value, NULL)")
    ).count()
    group_cols = [*SERIES_KEYS, "quantified", "centre", "scale"]
    bins = (
        join_attributes(limit_counts, quantified, SERIES_KEYS, "inner")
        .withColumn("z", F.expr("(ln(limit) - centre) / scale"))
        .groupBy(*group_cols, F.expr(f"floor(asinh(z) * {_BINS_PER_DEVIATION})"))
        .agg(
            *named_expressions(
                sums="array(double(sum(count)), sum(count * z), sum(count * z * z))"
            )
        )
    )
    fit_udf = F.pandas_udf(_fit_each_series, "mu double, sigma double")
    return (
        bins.groupBy(*group_cols)
        .agg(
            *named_expressions(
                results="bigint(sum(sums[0]))",
                bins="flatten(collect_list(sums) FILTER (WHERE sums[1] IS NOT NULL))",
            )
        )
        .withColumn("fit", fit_udf("quantified", "bins"))
        .selectExpr(
            *SERIES_KEYS,
            "results",
            "results - quantified AS censored",
            "exp(centre + scale * fit.mu) AS geometric_mean",
            "scale * fit.sigma AS sigma",
        )
    )


def _fit_each_series(quantified: pd.Series, bins: pd.Series) -> pd.DataFrame:
    fits = []
    for count, bin_sums in zip(quantified, bins):
        weight, total, sum_squares = np.reshape(bin_sums, (-1, 3)).T
        mean = total / weight
        stddev = np.sqrt(np.maximum(sum_squares / weight - mean**2, 0))
        limits = np.concatenate([mean - stddev, mean + stddev])
        fits.append(maximise_likelihood(count, limits, np.tile(weight / 2, 2)))
    return pd.DataFrame(fits, columns=["mu", "sigma"])


def _log_cdf_and_inverse_mills_ratio(t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard normal log CDF and the inverse Mills ratio (PDF / CDF) at ``t``.

    The CDF underflows in the far lower tail, so the ratio uses a continued fraction there.
    """
    clipped_t = np.clip(t, _LOWER_TAIL_THRESHOLD, -_LOWER_TAIL_THRESHOLD)
    tail_t = -np.minimum(t, _LOWER_TAIL_THRESHOLD)
    log_density = -(t**2 + math.log(2 * math.pi)) / 2
    tail_prob = (
        np.fromiter(map(math.erfc, np.abs(clipped_t) / math.sqrt(2)), float, len(t)) / 2
    )
    log_cdf = np.where(clipped_t > 0, np.log1p(-tail_prob), np.log(tail_prob))
    tail_ratio = tail_t + 1 / (tail_t + 2 / (tail_t + 3 / (tail_t + 4 / tail_t)))
    return (
        np.where(t > _LOWER_TAIL_THRESHOLD, log_cdf, log_density - np.log(tail_ratio)),
        np.where(t > _LOWER_TAIL_THRESHOLD, np.exp(log_density - log_cdf), tail_ratio),
    )


def maximise_likelihood(
    count: int, limits: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit mu and sigma to ``count`` standardised values and weighted left-censoring ``limits``.

    Uses Newton's method on mu / sigma and 1 / sigma, in which the log-likelihood is concave
    (Olsen 1978). The initial estimate uses the moments of all values, treating limits as observed.
    A backtracking line search halves each step until it no longer lowers the log-likelihood.
    """
    total_weight = count + weights.sum()
    mean = weights @ limits / total_weight
    stddev = math.sqrt(
        (count * (1 + mean**2) + weights @ (limits - mean) ** 2) / total_weight
    )
    params = np.array([mean, 1]) / max(stddev, 1)
    design = np.stack([-np.ones_like(limits), limits])

    def log_likelihood(theta: np.ndarray) -> float:
        if theta[1] <= 0:
            return -math.inf
        return (
            count * (math.log(theta[1]) - theta @ theta / 2)
            + weights @ _log_cdf_and_inverse_mills_ratio(theta @ design)[0]
        )

    for _ in range(_MAX_NEWTON_STEPS):
        inv_sigma, t = params[1], params @ design
        _, ratio = _log_cdf_and_inverse_mills_ratio(t)
        gradient = count * ((0, 1 / inv_sigma) - params) + design @ (weights * ratio)
        neg_hessian = count * np.diag([1, 1 + inv_sigma**-2])
        neg_hessian += (design * weights * ratio * (t + ratio)) @ design.T
        step = np.linalg.solve(neg_hessian, gradient)

        current_log_likelihood = log_likelihood(params)
        if step @ gradient <= _CONVERGENCE_TOLERANCE * abs(current_log_likelihood):
            scaled_mu, inv_sigma = params + step
            return scaled_mu / inv_sigma, 1 / inv_sigma
        while log_likelihood(params + step) < current_log_likelihood:
            step /= 2
        params += step
    raise ArithmeticError("the censored lognormal fit does not converge")
