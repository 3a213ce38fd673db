"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of the id that pick its bucket. Account ids are hex digests, so a
# three-character prefix spreads them evenly over 4,096 buckets.
BUCKET_PREFIX = 3


def dense_keys(df: DataFrame, id_col: str, key_col: str, start: Column | int) -> DataFrame:
    """Number the distinct values of string ``id_col`` as ``start + 1, start + 2, ...`` in id order.

    The numbering is a pure function of the set of ids, so the same input
    always gets the same keys, and it is distributed: ids are grouped into
    buckets by their leading characters (so bucket order is id order),
    numbered within their bucket by one task each, and offset by the sizes of
    the buckets before them. Only the per-bucket sizes, at most one row per
    bucket, are gathered.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    ids = (
        df.select(id_col)
        .where(F.col(id_col).isNotNull())
        .distinct()
        .withColumn("_bucket", F.substring(F.col(id_col), 1, BUCKET_PREFIX))
    )
    in_bucket = ids.withColumn("_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(id_col)))
    sizes = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.sum("_size")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    keyed = in_bucket.join(offsets, "_bucket").select(
        F.col(id_col),
        (start_col + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_n")).cast("bigint").alias(key_col),
    )
    return df.join(keyed, id_col)


def dense_positions(rows: DataFrame, row_id: str) -> tuple[Column, int]:
    """The position of each row from 0, without gaps, and the number of rows.

    ``row_id`` is a stored ``monotonically_increasing_id``: the writing task above bit
    33, and the row within it. Only the number of rows per task is gathered.
    """
    task = F.shiftrightunsigned(F.col(row_id), 33)
    sizes = {r["task"]: r["rows"] for r in rows.groupBy(task.alias("task")).agg(F.count("*").alias("rows")).collect()}
    before, total = [], 0
    for number in range(max(sizes, default=0) + 1):
        before.append(str(total))
        total += sizes.get(number, 0)
    # Split text is folded to one constant array, however many tasks there were.
    offsets = F.split(F.lit(",".join(before)), ",").cast("array<bigint>")
    return F.get(offsets, task.cast("int")) + F.col(row_id).bitwiseAND((1 << 33) - 1), total
