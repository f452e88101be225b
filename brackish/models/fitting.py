"""Helpers for iterative fits that update a small model from sums over all rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MAX_STEPS = 1000


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within ``MAX_STEPS`` iterations."""


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Null entries become NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def sum_over_rows(
    rows: DataFrame, column: str, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flattened ``summarise`` output over all batches of an array column in one pass."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_sums = summarise(as_matrix(batch[column])).ravel()
            yield pa.record_batch(
                {"place": np.arange(len(batch_sums)), "amount": batch_sums}
            )

    partial_sums = rows.select(column).mapInArrow(
        summarise_batches, "place long, amount double"
    )
    return np.array(
        [
            total
            for _, total in sorted(
                partial_sums.groupBy("place").sum("amount").collect()
            )
        ]
    )


def iterate_until_converged[M](
    model: M, step: Callable[[M], tuple[float, M]], tolerance: float
) -> tuple[M, M]:
    """Repeat ``step``, which returns a model's loss and the next model, until the loss converges.

    Returns the last evaluated model and the next model.
    """
    previous_loss = np.inf
    for _ in range(MAX_STEPS):
        loss, next_model = step(model)
        if previous_loss - loss <= tolerance * loss:
            return model, next_model
        model, previous_loss = next_model, loss
    raise ConvergenceError(f"the loss was still falling after {MAX_STEPS} steps")
