"""Small fixed-size arrays that every task can look up, as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of a membership filter: 16 million bits in 2 MB, whatever the input.
FILTER_WORDS = 1 << 18


def dense_array(values: DataFrame, size: int) -> Column:
    """``values`` (``at`` from 0 to size - 1, ``value`` long) as one array; missing places hold 0.

    The array is computed once and has ``size`` elements at any input size.
    """
    places = values.sparkSession.range(size).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("value"))
    full = places.unionByName(values.select(F.col("at").cast("long"), F.col("value").cast("long"))).groupBy("at").agg(F.sum("value").alias("value"))
    return full.agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda x: x["value"])).scalar()


def _place(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key, F.lit(7))
    return F.pmod(hashed, F.lit(FILTER_WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")


def membership(keys: DataFrame, key: Column) -> Column:
    """True for every ``key`` that occurs in the one column of ``keys``, and for few others.

    Filters a large table before an exact join. With very many keys it lets more
    rows through, which costs time only.
    """
    word, bit = _place(F.col(keys.columns[0]))
    bits = keys.select(word.alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    filled = dense_array(bits.groupBy("at").agg(F.bit_or("bit").alias("value")), FILTER_WORDS)
    word, bit = _place(key)
    return F.get(filled, word.cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bit)) != 0


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` whose key is not in ``dropped``, a table of that one key column.

    Only rows that the membership filter lets through take part in the join.
    """
    key = dropped.columns[0]
    marked = rows.withColumn("_maybe", membership(dropped, F.col(key)))
    checked = marked.where("_maybe").join(dropped, key, "left_anti")
    return marked.where("NOT _maybe").unionByName(checked).drop("_maybe")
