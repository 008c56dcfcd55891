"""Sum fixed-size per-partition vectors without collecting them all on one node."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siltworks.llm.arrays import Batches

# Each vector is reshaped into rows with these columns, which Spark sums column by column.
_CELLS = [f"cell_{index}" for index in range(32)]


def sum_partition_vectors(
    df: DataFrame, size: int, compute_vector: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum ``compute_vector`` over the non-empty partitions, returning zeros if all are empty."""
    num_stripes = -(-size // len(_CELLS))

    def emit_partition_vector(batches: Batches) -> Batches:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is not None:
            padded = np.zeros((len(_CELLS), num_stripes))
            padded.ravel()[:size] = compute_vector(chain([first_batch], batches))
            yield pa.record_batch(
                [np.arange(num_stripes), *padded], ["stripe", *_CELLS]
            )

    schema = ", ".join(["stripe long", *(f"{name} double" for name in _CELLS)])
    sums = (
        df.mapInArrow(emit_partition_vector, schema)
        .groupBy("stripe")
        .sum(*_CELLS)
        .toArrow()
    )
    total = np.zeros((len(_CELLS), num_stripes))
    total[:, sums["stripe"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    return total.ravel()[:size]
