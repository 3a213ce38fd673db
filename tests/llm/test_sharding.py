"""Shuffled shards: every row once, gapless slots, files in the order of slots, and growth by one shard."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from finledger.llm import sharding


def test_every_row_has_one_slot(odd_docs, no_docs):
    docs = odd_docs.withColumn("slot", F.lit("replaced"))
    for bucket_bytes in (sharding.BUCKET_BYTES, 1000):  # with the second, shards have several buckets
        written = sharding.write_shards(docs, shards=3, seed=4, bucket_bytes=bucket_bytes)
        assert written.columns == ["doc_id", "text", "n_tokens", "slot", "shard"]
        rows = written.collect()
        assert Counter(r[:3] for r in rows) == Counter(r[:3] for r in docs.collect())
        for shard in range(3):
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))
    assert sharding.write_shards(no_docs, shards=3).count() == 0


def test_order_is_random_and_kept_in_files(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    written = sharding.write_shards(docs, shards=4, seed=1, bucket_bytes=6_000)
    placed = written.withColumn("file", F.input_file_name()).orderBy("shard", "slot").collect()
    sizes = Counter(r.shard for r in placed)
    assert len(sizes) == 4 and all(4_700 < n < 5_300 for n in sizes.values())
    files = [(r.shard, r.file.rsplit("/", 1)[1]) for r in placed]
    assert files == sorted(files) and len(set(files)) > 8
    # In random order about half of all neighbours rise.
    rising = sum(a.doc_id < b.doc_id for a, b in zip(placed, placed[1:]))
    assert 9_600 < rising < 10_400


def test_one_more_shard_takes_rows_only_into_itself(spark):
    grown = spark.range(10_000).select(sharding.shard_of(F.col("id"), 24).alias("a"), sharding.shard_of(F.col("id"), 25).alias("b")).collect()
    moved = [r.b for r in grown if r.a != r.b]
    assert set(moved) == {24} and 300 < len(moved) < 500
