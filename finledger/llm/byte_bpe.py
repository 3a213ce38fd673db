"""Byte-level BPE encoding and decoding with a sentencepiece model.

A rank file lists byte strings by merge rank. The vocabulary is written
straight into a sentencepiece BPE model: every byte becomes one character,
every token a piece scored by its negative rank, and normalisation is the
identity. Sentencepiece then merges the same pairs in the same order as a
rank-based encoder. Texts are first cut into pre-tokens by a split pattern,
since merges never cross those.
"""

from __future__ import annotations

import base64
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contractions, letters, numbers, other marks and white space, as the rank files were trained with.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pre-tokens whose ids a worker remembers, and the longest one worth remembering.
CACHE_SIZE = 500_000
CACHE_CHARS = 64

_BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
_FROM_LATIN = dict(enumerate(_BYTE_CHARS))
_TO_LATIN = {0x100 + b: b for b in range(256)}


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` per line), ordered by rank."""
    try:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    except FileNotFoundError:
        lines = [r.value.encode() for r in spark.read.text(path).toLocalIterator()]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(None, lines)))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranked) - 1}")
    return [token for _, token in ranked]


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as schema

    model = schema.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_chars(token), score=-float(rank), type=schema.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=schema.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = schema.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def _as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_FROM_LATIN)


def _as_bytes(piece: str) -> bytes:
    return piece.translate(_TO_LATIN).encode("latin-1")


class PreTokenIds(dict):
    """Token ids by pre-token, computed on first use."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        unknown = self.processor.unk_id()
        self.whole = {self.processor.id_to_piece(i): i for i in range(len(self.processor)) if i != unknown}

    def __missing__(self, pre_token: str) -> list[int]:
        chars = _as_chars(pre_token.encode("utf-8", "surrogatepass"))
        whole = self.whole.get(chars)
        ids = self.processor.encode(chars, num_threads=1) if whole is None else [whole]
        if len(pre_token) <= CACHE_CHARS:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[pre_token] = ids
        return ids


class Codec:
    """Encodes texts to token ids and decodes ids to bytes; a worker builds its model on first use."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.model = build_model(tokens)
        self.pattern = pattern
        self._ready = None

    def __getstate__(self):
        return {"model": self.model, "pattern": self.pattern, "_ready": None}

    def _load(self):
        if self._ready is None:
            import regex

            ids = PreTokenIds(self.model)
            pieces = [_as_bytes(ids.processor.id_to_piece(i)) for i in range(len(ids.processor) - 1)]
            self._ready = regex.compile(self.pattern).findall, ids, pieces
        return self._ready

    def encode(self, text: str) -> list[int]:
        split, ids, _ = self._load()
        return list(chain.from_iterable(map(ids.__getitem__, split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._load()[2].__getitem__, ids))




def token_ids(spark: SparkSession, text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of ``text`` as ``array<int>``; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(Codec(tokens, pattern))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = shared.value
        return pa.array((codec.encode(t.as_py() or "") for t in texts), pa.list_(pa.int32()))

    return encode(text)


def token_bytes(spark: SparkSession, ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that ``ids`` stand for; NULL counts as no ids."""
    shared = spark.sparkContext.broadcast(Codec(tokens))

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        codec = shared.value
        return pa.array((codec.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in lists), pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, tokens: list[bytes], text_col: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``to`` (replaced if it exists).

    Empty and NULL texts get no ids; repeated rows stay; an empty table stays empty.
    """
    return docs.withColumn(to, token_ids(docs.sparkSession, docs[text_col], tokens))


def decode_documents(docs: DataFrame, tokens: list[bytes], ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the decoded bytes of ``ids_col`` in column ``to`` (replaced if it exists)."""
    return docs.withColumn(to, token_bytes(docs.sparkSession, docs[ids_col], tokens))
