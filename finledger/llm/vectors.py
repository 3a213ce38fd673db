"""Vector columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True if the vector is not NULL and neither is any entry, nor infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row of ``width`` doubles per vector; shorter vectors are followed by zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
