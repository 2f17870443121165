"""Embeddings as exact integer vectors, shared by the operators that compare them in integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components lie below this, so that products and distances of some hundred components fit 64 bits.
LARGEST = 1 << 27


def usable(embedding: str, scale: int) -> Column:
    """True for vectors without NULL, infinite or NaN components, and none too large for 64-bit results."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x.cast("double") * scale) < LARGEST)), F.lit(False))


def scaled(column: pa.Array | pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component x, as doubles with whole values."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * values).reshape(len(column), size)


def exact(values: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """The arrays as doubles if sums of their squares are exact in doubles, else as 64-bit integers."""
    arrays = [values, *others]
    most = max((float(np.abs(a).max()) for a in arrays if a.size), default=0.0)
    small = 4 * most * most * max(1, values.shape[-1]) < 2.0 ** 53
    return [a.astype(float if small else np.int64) for a in arrays]
