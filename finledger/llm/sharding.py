"""Shuffled shards of records that are larger than memory, in two passes.

The first pass scatters the records: a seeded hash of a record's key picks its
shard, and one of the whole record its bucket within the shard. Hashes spread
records evenly, so a bucket holds about ``bucket_bytes`` of text at any input size,
whatever the keys look like. The second pass holds one bucket at a time, puts its
records in random order (Fisher-Yates) and writes them as one file.

A key goes to the shard that scores highest for it (rendezvous hashing). So with
one more shard every record stays where it is, or moves to the new one. All steps
are built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.llm.lookup import dense_array
from finledger.llm.storage import shared_folder

#: Text bytes that one bucket holds on average. A task holds a few copies of its bucket at most.
BUCKET_BYTES = 64_000_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of a key, from 0; all NULL keys share one shard."""
    scores = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), s, key).alias("score"), s.alias("shard")))
    return F.array_max(scores)["shard"]


def write_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    path: str | None = None,
) -> DataFrame:
    """Write all rows of ``docs`` in random order to ``shards`` folders, and return what was written.

    ``shard=<n>/`` under ``path`` (a new shared folder by default) has one Parquet file
    per bucket. Its rows have the columns of ``docs`` and ``slot``, their place in the
    shard from 0 without gaps; files in the order of their names are in the order of
    slots. Columns ``shard`` and ``slot`` are replaced if they exist.

    Every row is written, also repeated ones and those without key or text. The shard
    depends on key, seed and number of shards alone; the order is drawn by each run.
    Rows equal in key and text share a bucket. An empty table gives no files.
    """
    path = path or shared_folder(docs.sparkSession, "shards")
    rows = docs.drop("shard", "slot")
    key, text = F.col(key_col), F.coalesce(F.col(text_col), F.lit(""))
    shard = shard_of(key, shards, seed)
    largest = rows.groupBy(shard.alias("shard")).agg(F.sum(F.octet_length(text)).alias("bytes")).agg(F.max("bytes")).first()[0]
    buckets = max(1, math.ceil((largest or 0) / bucket_bytes))
    bucket = (shard * buckets + F.pmod(F.xxhash64(F.lit(seed + 1), key, text), F.lit(buckets))).cast("int")

    sizes = rows.groupBy(bucket.alias("at")).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(F.floor(F.col("at") / buckets)).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = dense_array(sizes.select("at", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("value")), shards * buckets)

    scattered = rows.select(bucket.alias("bucket"), F.struct(*rows.columns).alias("record")).repartitionById(shards * buckets, "bucket")
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
    placed = shuffled.select("bucket", F.get(first_slots, F.col("bucket")).alias("first_slot"), F.posexplode("records").alias("at", "record"))
    written = placed.select("record.*", (F.col("first_slot") + F.col("at")).alias("slot"), F.floor(F.col("bucket") / buckets).cast("int").alias("shard"))
    written.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(written.schema).parquet(path)
