"""The operators applied to the ``documents`` and ``pages`` tables of a folder.

Each function takes ``(spark, folder)`` and returns one row per document or
page with figures and digests that sum up what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.llm import byte_bpe, decontamination, language_model, line_dedup, pii, quality_rules, secret_scan, sharding, simhash, spans, token_counts, warc
from finledger.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, ids and decoded bytes of every document as digests."""
    tokens = byte_bpe.read_ranks(spark, _tokenizer_file(RANK_FILE, tokenizers))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, tokens).drop("text")
    return byte_bpe.decode_documents(encoded, tokens).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known form and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *spans.summary(F.col("secrets"), secret_scan.KINDS))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows the context."""
    with open(_tokenizer_file(PIECE_MODEL, tokenizers), "rb") as file:
        model = file.read()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model, CONTEXT_TOKENS).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from WARC archives, with repeated payloads as revisits."""
    index = warc.write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html")
    return warc.read_records(index).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per known kind and all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *spans.summary(F.col("personal"), pii.BASE_KINDS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the fixed and the learned rules keep it."""
    judged = quality_rules.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "failed_rule")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and the numbers of those lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, threshold=0.8)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A row for every document and benchmark item that it leaks."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the documents, by id, is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The shard and place of every document as written, and the shard it would have with one more."""
    written = sharding.write_shards(read_table(spark, folder, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
