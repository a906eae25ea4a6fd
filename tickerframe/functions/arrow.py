"""Arrow adapters between Spark columns and the NumPy routines in :mod:`tickerframe.numerics`."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def call_numpy(
    func: Callable[..., Sequence[np.ndarray]],
    *columns: Column | str,
    returns: str,
    rows_at_once: int = 10_000,
) -> Column:
    """Apply a NumPy function as a vectorized Arrow UDF and return its results as a struct column.

    Numeric columns map to vectors, array columns to matrices with one row per input row, and nulls to NaN.
    ``returns`` is the DDL schema of the results, in order, e.g. 'mean double, weights array<double>'.
    ``rows_at_once`` caps the rows per call to bound memory usage for long arrays.
    """
    result_schema = StructType.fromDDL(returns)

    def process_chunk(*arrays: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            results = func(*map(_to_numpy, arrays))
        return pa.StructArray.from_arrays(
            [_to_arrow(result) for result in results], result_schema.names
        )

    def call(*batches: pa.Array) -> pa.Array:
        offsets = range(0, len(batches[0]), rows_at_once)
        return pa.concat_arrays(
            [
                process_chunk(*[batch.slice(offset, rows_at_once) for batch in batches])
                for offset in offsets
            ]
        )

    return F.arrow_udf(call, result_schema)(*columns)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), _to_arrow(values)
    )


def _to_numpy(batch: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, zero-padding lists to the length of the longest."""
    if not pa.types.is_list(batch.type):
        return batch.to_numpy(zero_copy_only=False)
    lengths = batch.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(batch), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = _to_numpy(batch.flatten())
    return matrix


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, mask=~np.isfinite(values))
    return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
