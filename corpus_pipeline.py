"""From raw documents to token ids for training a language model.

Each stage reads what the stage before it wrote. Poor documents go first, then
repeated lines, near duplicates and documents that leak benchmark items; what is
left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from finledger.llm.queries import RANK_FILE
from finledger.llm.storage import written
from finledger.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, which learn from the folder's ``labels``."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier document or line has."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_each(docs, shingle=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's ``benchmark``."""
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, tokens), tokens)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
