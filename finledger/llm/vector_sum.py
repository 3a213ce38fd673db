"""One vector per task, combined in small groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.storage import written

#: Vectors that one task, and at the end the driver, combines; the driver takes no more than so many bytes of them.
GROUP, DRIVER_BYTES = 32, 16_000_000


def combined(vectors: DataFrame, size: int, combine: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """What ``combine`` makes of column ``vector`` (``size`` doubles as bytes), whatever the order and grouping.

    ``combine`` takes any number of vectors, none included, and returns one of the same size.
    """

    def merge(group: pa.Table) -> pa.Table:
        total = combine([np.frombuffer(v.as_py()) for v in group["vector"]])
        return pa.table({"vector": pa.array([total.tobytes()], pa.binary())})

    left = written(vectors.select("vector"), "vectors")
    while left.count() > max(1, min(GROUP, DRIVER_BYTES // (8 * max(1, size)))):
        keys = left.withColumn("key", F.xxhash64("vector")).select("key", "vector")
        groups = max(1, left.count() // (GROUP // 2))
        left = written(keys.groupBy(F.pmod("key", F.lit(groups))).applyInArrow(merge, "vector binary"), "vectors")
    return combine([np.frombuffer(r["vector"]) for r in left.collect()])


def vector_sum(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of column ``vector`` (``size`` doubles as bytes); zeros if there are no rows."""
    return combined(vectors, size, lambda parts: sum(parts, np.zeros(size)))
