"""Row numbers within groups without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.plans.joins import size_checked_join


def row_number_within(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``groups`` in ``order``, distributed.

    A window partitioned by the groups would sort each whole group in one
    task. Instead the rows are sorted globally (range-partitioned over many
    tasks), each row's position in its task is recorded, and the positions
    are offset by the number of rows of the same group in earlier tasks. The
    sorted rows are checkpointed so that positions stay fixed; only a small
    table of per-task group counts is gathered and broadcast.
    """
    ordered = df.orderBy(*[F.col(g).asc() for g in groups], *order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_pos")
    ).checkpoint(eager=True)
    per_task = tagged.groupBy("_task", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task", *groups, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    joined = size_checked_join(tagged, offsets, ["_task", *groups])
    return joined.withColumn(
        name, (F.col("_pos") - F.col("_first") + 1 + F.col("_before")).cast("int")
    ).drop("_task", "_pos", "_first", "_before")


def row_number_lazily(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """The same numbers as :func:`row_number_within`, from a plain window that runs no job by itself.

    With a filter such as ``rank <= 10``, each task passes on its first ten rows per
    group only. Without one, a whole group is sorted in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
