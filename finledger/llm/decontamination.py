"""Benchmark passages in documents, also reworded ones, by shared words and latent semantics.

Benchmark items are cut into passages. A text leaks a passage if enough of the
passage's words occur in it in order (longest common subsequence), and enough of
its answer, the last sentence. Such a text cannot do without all of the passage's
rarer words, however it is reworded: so many of them must stand close together.
Only those places are compared word by word.

Common words alone may fall into order by chance. So the place must also be near
the passage in a latent space, where words that occur together are close: the
randomised SVD, summed up over all tasks, of a TF-IDF matrix whose columns are all
words of the passages and whose rows are the stretches of documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.vector_sum import vector_sum

#: Words of a passage and of a stretch of a document.
PASSAGE, STRETCH = 64, 96
#: Dimensions of the latent space; different words of the passages searched in one pass over the documents.
DIMENSIONS, BLOCK = 128, 16_000
#: Least cosine of a candidate, and least shares of the passage's and the answer's words in order.
COSINE, IN_ORDER, ANSWER = 0.4, 0.6, 0.5
#: Passages with fewer words must occur word for word; with fewer than the second, any text may hold them.
REWORDED_WORDS, LEAST_WORDS = 8, 3
#: Places this close together are compared as one.
STEP = 16
#: One in so many words of a passage must be found among its rarer ones before a place is compared.
SIGN_SHARE = 5

LEAKS = "array<struct<item_id:long,cosine:double,in_order:double>>"
#: Everything in ASCII but letters, digits and underscores separates words.
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() or b == ord("_") else ord(" ") for b in range(256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """The length of the longest common subsequence, a bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def cut_passages(item_id: int, text: str | None) -> list[tuple[int, list[bytes], list[bytes]]]:
    """(item, words, answer words) for each passage of an item; only the last one has the answer."""
    words = _words(text)
    if len(words) < LEAST_WORDS:
        return []
    count = math.ceil(len(words) / PASSAGE)
    cuts = [len(words) * i // count for i in range(count + 1)]
    sentences = [s for s in map(_words, re.split(r"[.?!\n]+", text)) if s]
    answer = sentences[-1] if len(sentences) > 1 else []
    return [(item_id, words[a:b], answer if b == len(words) else []) for a, b in zip(cuts, cuts[1:])]


def _word_counts(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words.intersection(_words(text.as_py())))
        yield pa.record_batch({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}  # words of one block of passages


class Searcher:
    """Finds the passages of one block in texts."""

    def __init__(self, passages: list[tuple[int, list[bytes], list[bytes]]], counts: dict[bytes, int], total: int):
        self.passages = passages
        seen = sorted({w for _, words, _ in passages for w in words if counts.get(w)})
        self.column = {w: i for i, w in enumerate(seen)}
        self.weight = np.array([math.log((total + 1) / (counts[w] + 1)) + 1 for w in seen], np.float32)
        signs: list[list[int]] = [[] for _ in seen]
        self.least = np.empty(len(passages), np.int64)
        for number, (_, words, _) in enumerate(passages):
            self.least[number] = 1 + len(words) // SIGN_SHARE
            for word in self.signs(words, counts, int(self.least[number])):
                signs[self.column[word]].append(number)
        self.owners = np.array([n for numbers in signs for n in numbers], np.int64)
        self.owned = np.array([*map(len, signs), 0])  # the last one is any other word
        self.begin = np.cumsum(self.owned) - self.owned
        self.towards = self.latent = None

    @staticmethod
    def signs(words: list[bytes], counts: dict[bytes, int], least: int) -> list[bytes]:
        """The rarest words, so many that a text with ``IN_ORDER`` of all words has ``least`` of them.

        Words that no document has are among those that a text may lack.
        """
        left = len(words) - math.ceil(IN_ORDER * len(words) - 1e-9) + least
        chosen = []
        for word, times in sorted(Counter(words).items(), key=lambda x: (counts.get(x[0], 0), x[0])):
            if left <= 0:
                break
            left -= times
            if counts.get(word):
                chosen.append(word)
        return chosen

    def columns(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.column.get, words, repeat(-1)), np.int64, len(words))

    def sketch(self, rows: list[np.ndarray], start: np.ndarray, total: np.ndarray) -> None:
        """Add to ``total`` the TF-IDF matrix of ``rows``, transposed, times itself, times ``start``."""
        for i in range(0, len(rows), 128):
            part = [r for r in rows[i : i + 128] if len(r)]
            if not part:
                continue
            at, sizes = np.concatenate(part), np.array([*map(len, part)])
            starts, values = np.cumsum(sizes) - sizes, self.weight[at]
            values = values / np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), sizes)
            # Only columns that occur in the part, where matrix products are faster than sums word by word.
            used, column = np.unique(at, return_inverse=True)
            place = np.repeat(np.arange(len(part)) * len(used), sizes) + column
            matrix = np.bincount(place, values, len(part) * len(used)).astype(np.float32).reshape(len(part), -1)
            total[used] += matrix.T @ (matrix @ start[used])

    def fit(self, docs: DataFrame) -> None:
        """The latent space: the range of the matrix applied to random vectors, from one pass over ``docs``."""
        size, width = len(self.column), min(DIMENSIONS, len(self.column))
        start = np.random.default_rng(0).standard_normal((size, width), np.float32)
        searcher = self

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width))
            for batch in batches:
                rows = []
                for text in batch.column(0):
                    columns = searcher.columns(_words(text.as_py()))
                    rows += [c[c >= 0] for c in np.split(columns, range(STRETCH, len(columns), STRETCH))]
                searcher.sketch(rows, start, total)
            yield pa.record_batch({"vector": pa.array([total.tobytes()], pa.binary())})

        found = vector_sum(docs.select("text").mapInArrow(sketch, "vector binary"), size * width).reshape(size, width)
        # The passages are rows of the matrix too, with as much weight as all documents.
        rows = [c[c >= 0] for c in (self.columns(words) for _, words, _ in self.passages)]
        own = np.zeros((size, width))
        self.sketch(rows, start, own)
        basis = np.linalg.qr(found / max(np.linalg.norm(found), 1e-9) + own / max(np.linalg.norm(own), 1e-9))[0]
        self.towards = np.vstack((basis * self.weight[:, None], np.zeros(width))).astype(np.float32)
        self.latent = np.array([self.towards[r].sum(0) for r in rows])
        self.latent /= np.maximum(np.linalg.norm(self.latent, axis=1, keepdims=True), 1e-9)

    def places(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages, and the places (in steps) where enough of their rarer words begin to stand close together."""
        at = np.flatnonzero(self.owned[columns])
        sizes, begin = self.owned[columns[at]], self.begin[columns[at]]
        passage = self.owners[np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]
        order = np.argsort(passage, kind="stable")
        passage, place = passage[order], np.repeat(at, sizes)[order]
        last = np.arange(len(passage)) + self.least[passage] - 1
        first = np.flatnonzero(last < len(passage))
        last = last[first]
        first = first[(passage[last] == passage[first]) & (place[last] - place[first] < STRETCH)]
        steps = len(columns) // STEP + 1
        return np.divmod(np.unique(passage[first] * steps + place[first] // STEP), steps)

    def nearness(self, number: int, columns: np.ndarray) -> float:
        """The greatest cosine of a passage and a part of a stretch, of the passage's length or some times that."""
        sums = np.vstack((np.zeros(self.towards.shape[1]), np.cumsum(self.towards[columns], axis=0, dtype=np.float64)))
        best = 0.0
        for times in (1, 2, 4):
            size = min(times * len(self.passages[number][1]), len(columns))
            parts = sums[size:] - sums[:-size]
            best = max(best, float((parts @ self.latent[number] / np.maximum(np.linalg.norm(parts, axis=1), 1e-9)).max()))
        return best

    def search(self, text: str) -> list[dict]:
        """The items that the text leaks, each with its best passage."""
        words = _words(text)
        columns = self.columns(words)
        best: dict[int, tuple[float, float]] = {}
        for number, step in zip(*self.places(columns)):
            item, passage, answer = self.passages[number]
            part = slice(max(0, step * STEP - PASSAGE // 2), (step + 1) * STEP + STRETCH)
            stretch = words[part]
            if len(passage) < REWORDED_WORDS and b" %s " % b" ".join(passage) not in b" %s " % b" ".join(stretch):
                continue
            share = common_subsequence(passage, stretch) / len(passage)
            if share < IN_ORDER or answer and common_subsequence(answer, stretch) < ANSWER * len(answer):
                continue
            cosine = self.nearness(number, columns[part])
            if cosine >= COSINE:
                best[item] = max(best.get(item, (0.0, 0.0)), (share, cosine))
        return [{"item_id": k, "cosine": c, "in_order": s} for k, (s, c) in sorted(best.items())]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, list[bytes], list[bytes]]]]:
    block: list[tuple[int, list[bytes], list[bytes]]] = []
    different: set[bytes] = set()
    for row in benchmark.select(F.col(item_col).cast("long"), F.col(text_col)).dropna().distinct().toLocalIterator():
        passages = cut_passages(*row)
        block += passages
        different.update(w for _, words, _ in passages for w in words)
        if len(different) >= BLOCK:
            yield block
            block, different = [], set()
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items in each text, with cosine and share of words in order.

    Large benchmarks are searched block by block. Items with a NULL id or text, or
    of fewer than ``LEAST_WORDS`` words, are not searched. Empty and NULL texts
    leak nothing; all rows stay. Column ``leaks`` is replaced if it exists.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    total = texts.count()
    leaks: list[Column] = []
    for passages in _blocks(benchmark, item_col, item_text_col):
        searcher = Searcher(passages, _word_counts(texts, {w for _, words, _ in passages for w in words}), total)
        if not searcher.column:
            continue  # no document has any of the words
        searcher.fit(texts)
        leaks.append(_search(docs, searcher)(F.col(text_col)))
    found = F.concat(*leaks) if leaks else F.array().cast(LEAKS)
    return docs.withColumn("leaks", found)


def _search(docs: DataFrame, searcher: Searcher):
    shared = docs.sparkSession.sparkContext.broadcast(searcher)
    kind = pa.list_(pa.struct({"item_id": pa.int64(), "cosine": pa.float64(), "in_order": pa.float64()}))

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.search(t.as_py() or "") for t in texts], kind)

    return search
