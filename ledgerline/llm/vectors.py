"""Vectors with whole components, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 256  # whole numbers from 0 to 1
LARGEST = 1 << 27  # products and squared distances of more than 500 such components still fit a long


def whole(vector: Column) -> Column:
    """Every component x as floor(256 * x).

    Null if the vector is null or empty, or if a component is null, NaN,
    infinite or as large as 2**19, whose products would not fit a long.
    """
    fits = F.forall(vector, lambda x: F.abs(x.cast("double")) < LARGEST / STEPS)
    return F.when(fits & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int")))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of both matrices, exact for whole numbers."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    peak = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if peak < 1 << 53:  # doubles hold every sum exactly, and multiply faster
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T
