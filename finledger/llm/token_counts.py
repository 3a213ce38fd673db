"""Token counts from a finite-state transducer compiled from a BPE model.

In a BPE encoding, the tokens of a prefix are fixed by which token ends where:
a token may follow another exactly when the two of them encode to themselves.
So a left-to-right automaton needs to remember only the last few token ends,
and each of its transitions carries the change in the number of tokens. States
and transitions are compiled when a text first needs them.

No token of the supported models holds a space after another character, and
characters outside the vocabulary never merge. Every text can be cut there into
chunks that each start in the start state, whatever came before. A chunk's
state map is then one number, its token count, and maps compose by addition: a
prefix sum over the chunks of a whole batch gives the count of every document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Chunks and states that a worker remembers before it starts afresh.
CHUNK_CACHE = 500_000
STATE_CACHE = 500_000
SPACE = "▁"


class BpeTransducer:
    """Counts the tokens of a sentencepiece BPE model with byte fallback and identity normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        self.model = model
        proto = schema.ModelProto()
        proto.ParseFromString(model)
        kinds = schema.ModelProto.SentencePiece
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != schema.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model is not a BPE model with byte fallback")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("the model changes texts before it encodes them")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("the model has pieces of its user's own")
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores) or any("\n" in p for p in self.scores):
            raise ValueError("tokens of the model cross word borders")
        self.starts = {p[:n] for p in self.scores for n in range(1, len(p))}
        self.valid: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, int] = {}
        self._restart()

    def __reduce__(self):  # workers compile their own states
        return BpeTransducer, (self.model,)

    def _restart(self) -> None:
        # A state is a text suffix and, for each open token start in it: its length, the token before it
        # and the number of tokens up to there, relative to the present number.
        self.states: dict[tuple, int] = {}
        self.open: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self._state(("", ((0, "", 0),)))

    def _state(self, key: tuple) -> int:
        if key not in self.states:
            self.states[key] = len(self.open)
            self.open.append(key)
            self.steps.append({})
        return self.states[key]

    def _merged(self, text: str) -> list[str]:
        """The encoding of a short text by its definition: merge the best pair, the leftmost of equals."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > -np.inf:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            for k in (i - 1, i):
                if 0 <= k < len(pairs):
                    pairs[k] = score(parts[k] + parts[k + 1], -np.inf)
        return parts

    def _follows(self, before: str, token: str) -> bool:
        pair = before, token
        if pair not in self.valid:
            self.valid[pair] = self._merged(before + token) == [x for x in pair if x]
        return self.valid[pair]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The next state after ``char`` and the change in the number of tokens."""
        suffix, starts = self.open[state]
        text = suffix + char
        if char not in self.scores:  # written as its bytes, which merge with nothing
            step = 0, len(char.encode("utf-8", "surrogatepass"))
        else:
            token, change = next(
                (text[len(suffix) - n :], before + 1)
                for n, last, before in starts
                if text[len(suffix) - n :] in self.scores and self._follows(last, text[len(suffix) - n :])
            )
            still = [(n + 1, last, before - change) for n, last, before in starts if text[len(suffix) - n :] in self.starts]
            kept = max((n for n, _, _ in still), default=0)
            step = self._state((text[len(text) - kept :], (*still, (0, token, 0)))), change
        self.steps[state][char] = step
        return step

    def _chunk(self, chunk: str) -> int:
        if len(self.open) > STATE_CACHE:
            self._restart()
            self.valid.clear()
        state, total, steps = 0, 0, self.steps
        for char in chunk.replace(" ", SPACE):
            state, change = steps[state].get(char) or self._compile(state, char)
            total += change
        if len(chunk) <= 64:
            if len(self.chunks) >= CHUNK_CACHE:
                self.chunks.clear()
            self.chunks[chunk] = total
        return total

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        known, chunk = self.chunks.get, self._chunk
        cut = re.compile(r" +[^ \n]*|[^ \n]+|\n").findall
        ends, maps = [0], [np.zeros(1, np.int64)]
        for text in texts:
            parts = cut(self.prefix + text.replace(SPACE, " ")) if text else []
            maps.append(np.fromiter((known(p) or chunk(p) for p in parts), np.int64, len(parts)))
            ends.append(ends[-1] + len(parts))
        return np.diff(np.cumsum(np.concatenate(maps))[ends])


def token_count(spark: SparkSession, text: Column, model: bytes) -> Column:
    """The number of tokens of ``text`` under the serialised model; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(BpeTransducer(model))  # one per worker, kept between its tasks

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.counts([t or "" for t in texts.to_pylist()]))

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (columns of those names are replaced).

    Counts whole texts. Empty and NULL texts have none; repeated rows stay; an
    empty table stays empty.
    """
    return (
        docs.withColumn("n_tokens", token_count(docs.sparkSession, docs[text_col], model))
        .withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
