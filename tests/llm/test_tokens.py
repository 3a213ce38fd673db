"""Token ids and counts against the tokenizer libraries."""

from __future__ import annotations

import os

import sentencepiece
import tiktoken

from finledger.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_the_rank_encoder_and_decode_to_the_text(spark, odd_docs, no_docs):
    tokens = byte_bpe.read_ranks(spark, os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, tokens), tokens).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        assert row.token_ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_documents(no_docs, tokens).count() == 0


def test_counts_equal_the_library(spark, odd_docs, no_docs):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = token_counts.count_tokens(odd_docs, model, 100).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        assert row.n_tokens == len(library.encode(row.text or "", num_threads=1))
        assert row.n_bytes == len((row.text or "").encode())
        assert row.over_limit == (row.n_tokens > 100)
    assert token_counts.count_tokens(no_docs, model, 100).count() == 0


def test_counts_of_spaces_unknown_characters_and_special_strings():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [" " * n + "the" + " " * (40 - n) for n in range(40)] + ["<s>a</s>", "▁a ▁", "\n\n a\n", "ﷺ𒀀x", "<0x0A>"]
    assert token_counts.BpeTransducer(model).counts(texts).tolist() == [len(x) for x in library.encode(texts, num_threads=1)]
