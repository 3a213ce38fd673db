"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a data-derived side that may be shipped to every executor. Dimension
# rows are a few hundred bytes, so this stays far below executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def size_checked_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with a side whose size is only known after it is computed.

    ``small`` is cached and counted once. Up to ``max_rows`` rows it is
    broadcast, so ``big`` is never shuffled and a hot key costs nothing extra;
    beyond that the join stays a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    small = small.cache()
    rows = small.count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on=on, how=how)
