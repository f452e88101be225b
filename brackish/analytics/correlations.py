"""Pairwise correlations between contaminants, over the samples in which both were measured.

To avoid exploding each sample into contaminant pairs, each task aggregates its samples into one
matrix of moments per species and organ, and Spark merges these partial aggregates.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish import schemas
from brackish.functions import named_expressions
from brackish.functions.numbers import is_positive

_TISSUE_KEYS = ["species_en", "organ"]
_PAIR_KEYS = [*_TISSUE_KEYS, "contaminant_a", "contaminant_b"]
_PER_SIDE_COLUMNS = [
    f"{name}_{side}" for side in "ab" for name in ("mean", "squares", "low", "high")
]
_MOMENTS_SCHEMA = schemas.struct(
    **dict.fromkeys(_PAIR_KEYS, schemas.TEXT),
    samples=schemas.LONG,
    **dict.fromkeys([*_PER_SIDE_COLUMNS, "products"], schemas.NUMBER),
)

# Log concentrations with a smaller range than this are treated as constant (null correlation).
_MIN_SPAN = 1e-9


def contaminant_correlations(
    weight_bases: DataFrame, min_samples: int = 20
) -> DataFrame:
    """Compute Pearson's r of log wet-weight concentrations per species, organ and contaminant pair."""
    is_valid = F.expr("NOT is_censored AND sample_id IS NOT NULL AND organ IS NOT NULL")
    samples = (
        weight_bases.where(is_valid & is_positive("ng_g_wet"))
        .groupBy(*_TISSUE_KEYS, "sample_id", "contaminant")
        .agg(*named_expressions(level="avg(ln(ng_g_wet))"))
        # The arrays have one entry per contaminant, so the lookup table bounds their size.
        .groupBy(*_TISSUE_KEYS, "sample_id")
        .agg(*named_expressions(found="collect_list(struct(contaminant, level))"))
        .select(*_TISSUE_KEYS, "found.contaminant", "found.level")
    )
    moments = samples.mapInPandas(_compute_batch_moments, _MOMENTS_SCHEMA)
    return _merge_moments(moments).where(F.col("samples") >= min_samples)


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge centred moments into correlations, summing the within- and between-batch terms."""
    pair_window = f"OVER (PARTITION BY {', '.join(_PAIR_KEYS)})"
    mean_shifts = {
        f"shift_{side}": F.expr(
            f"mean_{side} - sum(samples * mean_{side}) {pair_window} / sum(samples) {pair_window}"
        )
        for side in "ab"
    }
    has_variance = " AND ".join(
        f"max(high_{side}) - min(low_{side}) >= {_MIN_SPAN}" for side in "ab"
    )
    sum_sq_product = " * ".join(
        f"sum(squares_{side} + samples * pow(shift_{side}, 2))" for side in "ab"
    )
    pearson = f"try_divide(sum(products + samples * shift_a * shift_b), sqrt({sum_sq_product}))"
    return (
        moments.withColumns(mean_shifts)
        .groupBy(*_PAIR_KEYS)
        .agg(
            *named_expressions(
                samples="sum(samples)",
                correlation=f"IF({has_variance}, {pearson}, NULL)",
            )
        )
    )


def _compute_batch_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, samples in batch.groupby(_TISSUE_KEYS, dropna=False):
            col_idx, names = pd.factorize(
                np.concatenate(samples["contaminant"].values), sort=True
            )
            row_idx = np.repeat(np.arange(len(samples)), samples["level"].map(len))
            log_levels = np.full((len(samples), len(names)), np.nan)
            log_levels[row_idx, col_idx] = np.concatenate(samples["level"].values)
            group_key = samples[_TISSUE_KEYS].iloc[0]
            yield _compute_pair_moments(log_levels, names).assign(**group_key)[
                _MOMENTS_SCHEMA.names
            ]


def _compute_pair_moments(log_levels: np.ndarray, names: np.ndarray) -> pd.DataFrame:
    """Compute centred moments for each pair of columns, over the rows in which neither is NaN."""
    present = ~np.isnan(log_levels)
    count = present.T.astype(float) @ present
    # Entry [i, j] is the statistic for column j over the rows where column i is also present.
    mean = present.T @ np.nan_to_num(log_levels) / np.maximum(count, 1)
    sum_squares, mins, maxs, cross_products = np.empty((4, *count.shape))
    for i in range(len(names)):
        rows = log_levels[present[:, i]]
        centred = np.nan_to_num(rows - mean[i])
        sum_squares[i] = (centred**2).sum(axis=0)
        cross_products[i] = (centred * (rows[:, [i]] - mean[:, i])).sum(axis=0)
        mins[i], maxs[i] = np.fmin.reduce(rows), np.fmax.reduce(rows)

    a, b = np.nonzero(np.triu(count, 1))
    side_stats = [
        matrix[idx]
        for idx in ((b, a), (a, b))
        for matrix in (mean, sum_squares, mins, maxs)
    ]
    return pd.DataFrame(
        {
            "contaminant_a": names[a],
            "contaminant_b": names[b],
            "samples": count[a, b].astype(np.int64),
            **dict(zip(_PER_SIDE_COLUMNS, side_stats)),
            "products": cross_products[a, b],
        }
    )
