"""Run NumPy code over the feature columns of a DataFrame, one Arrow batch at a time."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrisk.functions.sql import to_double_array
from claimrisk.session import enable_pickle_by_value

# Takes a matrix of shape (n_features, n_rows); nulls are passed as NaN.
BatchFunction = Callable[[np.ndarray], np.ndarray]

enable_pickle_by_value()


def apply_scalar_udf(function: BatchFunction, features: Sequence[str]) -> Column:
    """Build a ``double`` column from a function that returns one value per DataFrame row."""
    return _column(
        lambda values: pa.array(function(values), pa.float64()), features, "double"
    )


def apply_array_udf(function: BatchFunction, features: Sequence[str]) -> Column:
    """An ``array<double>`` column from a function that returns a matrix with one column per DataFrame row."""

    def compute_list_array(values: np.ndarray) -> pa.Array:
        outputs = function(values)
        offsets = np.arange(0, outputs.size + 1, len(outputs), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, outputs.T.ravel())

    return _column(compute_list_array, features, "array<double>")


def _column(
    function: Callable[[np.ndarray], pa.Array],
    features: Sequence[str],
    return_type: str,
) -> Column:
    n_features = len(features)

    def process_batch(batch: pa.Array) -> pa.Array:
        return function(
            np.ascontiguousarray(
                batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T
            )
        )

    # The UDF is deterministic; marking it otherwise stops the optimizer from re-evaluating it in a downstream filter.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.expr(to_double_array(features))
    )
