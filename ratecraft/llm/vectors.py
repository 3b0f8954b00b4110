"""Embedding vectors as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_length(rows: DataFrame, id: str, vector: str) -> int:
    """Length of the usable vector with the least id; 0 if there is none.

    A vector is usable if it has components and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size(vector) > 0) & finite)
    first = usable.orderBy(F.col(id).asc_nulls_last(), F.size(vector)).select(F.size(vector).alias("n")).first()
    return first.n if first else 0


def whole_vectors(vectors: pa.Array, length: int, scale: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, matrix) of the usable vectors with ``length`` components, each x as floor(scale * x).

    Raises ``OverflowError`` if a component exceeds ``most``, beyond which the caller's sums aren't exact."""
    fits = pc.equal(pc.list_value_length(vectors), length).fill_null(False)
    values = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, max(length, 1))
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * scale)
    if scaled.size and np.abs(scaled).max() > most:
        raise OverflowError(f"a vector component exceeds {most / scale:g}")
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite], scaled.astype(np.int64)
