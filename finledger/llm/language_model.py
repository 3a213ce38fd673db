"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training documents. The most frequent ones are tokens
of their own, more of them the more text there is to learn from; the others belong to classes by their last byte and have their
share of the class's counts. Every training document is read once: tasks train
copies of the network side by side, and their averages start the next round. All
documents are then scored from their first word to their end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.gated_network import GatedNetwork, Lanes, Shape, pieces
from finledger.llm.storage import written
from finledger.llm.vector_sum import vector_sum

#: Classes of words without a token of their own.
RARE_CLASSES = 31
#: Words whose counts every task knows. Counts of all other words are joined.
KNOWN = 250_000
#: Words a task counts before it passes its counts on.
COUNTER_SIZE = 1_000_000
#: Shares of the training documents, of 32, that each round reads, and its learning rate.
ROUNDS = ((1, 0.02), (6, 0.015), (25, 0.01))
END = b""


def _words(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only) and the end, which no word equals."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` over the one column of ``texts``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(_words(text.as_py()))
                if len(seen) > COUNTER_SIZE:
                    yield flush()
                    seen = Counter()
        yield flush()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Frequent words with their counts, and the size of each class of other words."""

    def __init__(self, frequent: list[tuple[bytes, int]], class_sizes: dict[int, int], single: int):
        """``frequent`` starts with the most frequent word; up to ``single`` tokens stand for one word each."""
        self.single = single
        counts = dict(frequent)
        words = [END, *(w for w, _ in frequent if w != END)]
        self.tokens, rest = words[:single], words[single:]
        self.place = {w: i for i, w in enumerate(words)}
        self.count = np.array([*(counts.get(w, 0) for w in words), 0], np.float64)  # the last one is any other word
        self.token = np.array([*range(len(self.tokens)), *map(self.rare_token, rest), -1])
        own = np.bincount(self.token[len(self.tokens) : -1] - single, self.count[len(self.tokens) : -1] + 1, RARE_CLASSES)
        self.class_size = 1 + own + np.array([class_sizes.get(i, 0) for i in range(RARE_CLASSES)])

    def token_counts(self) -> np.ndarray:
        single = np.zeros(self.single)
        single[: len(self.tokens)] = self.count[: len(self.tokens)]
        return np.concatenate((single, self.class_size))

    def rare_token(self, word: bytes) -> int:
        return self.single + word[-1] % RARE_CLASSES

    def encode(self, text: str | None) -> dict:
        """A text as tokens, the sums over its known words, and its other words."""
        words = _words(text)
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        tokens = self.token[places]
        others = [words[i] for i in np.flatnonzero(places < 0)]
        tokens[places < 0] = list(map(self.rare_token, others))
        logs = np.log10(self.count[places] + 1)
        in_class = tokens >= self.single
        return {
            "tokens": tokens.astype(np.uint32).tobytes(),
            "n_tokens": len(words),
            "n_known": int((self.count[places] > 0).sum()),
            "count_logs": float(logs.sum()),
            "class_logs": float(logs[in_class].sum() - np.log10(self.class_size[tokens[in_class] - self.single]).sum()),
            "others": others,
        }


def _known_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words, at most :data:`KNOWN` and the end, most frequent first.

    A table of how many words have about the same count tells from which count on
    to take them, so no task sends words that are dropped afterwards.
    """
    step = F.floor(F.log2("n") * 8)
    least, taken = math.inf, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect():
        taken += row["words"]
        if taken > KNOWN:
            break
        least = row["least"]
    known = counts.where((F.col("n") >= F.lit(float(least))) | (F.col("word") == F.lit(END)))
    return sorted(((bytes(r["word"]), r["n"]) for r in known.collect()), key=lambda x: (-x[1], x[0]))


def _vocabulary(counts: DataFrame, single: int) -> Vocabulary:
    known = _known_words(counts)
    last = F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int") % RARE_CLASSES
    sizes = counts.where(F.octet_length("word") > 0).groupBy(last.alias("c")).agg(F.sum(F.col("n") + 1).alias("size")).collect()
    total = {r["c"]: r["size"] for r in sizes}
    for word, n in known:
        if word != END:
            total[word[-1] % RARE_CLASSES] -= n + 1
    return Vocabulary(known, total, single)


def train(encoded: DataFrame, shape: Shape, start: GatedNetwork) -> GatedNetwork:
    """Read every row of ``encoded`` once, in rounds, and average the networks of all tasks by tokens read."""
    network = start
    begin = 0
    for share, rate in ROUNDS:
        part = encoded.where(F.pmod(F.xxhash64("row"), F.lit(32)).between(begin, begin + share - 1)).select("tokens")
        begin += share
        vector = network.vector

        def learn(batches: Iterator[pa.RecordBatch], vector: np.ndarray = vector, rate: float = rate) -> Iterator[pa.RecordBatch]:
            own, read = GatedNetwork(shape, vector), 0
            for batch in batches:
                if batch.num_rows:
                    lanes = Lanes.of(pieces([np.frombuffer(t.as_py(), np.uint32) for t in batch.column(0)]), 0)
                    own.read(lanes, rate)
                    read += len(lanes.tokens)
            if read:
                weighted = np.append(own.vector.astype(np.float64) * read, read)
                yield pa.record_batch({"vector": pa.array([weighted.tobytes()], pa.binary())})

        total = vector_sum(part.mapInArrow(learn, "vector binary"), len(vector) + 1)
        if total[-1]:
            network = GatedNetwork(shape, total[:-1] / total[-1])
    return network


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, token figures, ``base_score`` and ``score``.

    Learns from the rows where ``held_out`` is not true, and scores all. Scores are log10
    probabilities of the whole text and its end; ``base_score`` takes words one by one
    with add-one smoothing. Empty and NULL texts consist of an end. Without
    training documents all words are equally unlikely. Repeated rows each keep theirs.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    counts = written(count_words(rows.where("NOT held_out").select("text")), "lm-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shape = Shape.for_tokens(total, RARE_CLASSES)
    vocabulary = _vocabulary(counts, shape.words)
    shared = spark.sparkContext.broadcast(vocabulary)
    fields = "tokens binary, n_tokens long, n_known long, count_logs double, class_logs double, others array<binary>"
    kind = pa.struct(
        {"tokens": pa.binary(), "n_tokens": pa.int64(), "n_known": pa.int64(), "count_logs": pa.float64(), "class_logs": pa.float64(), "others": pa.list_(pa.binary())}
    )

    @F.arrow_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.encode(t.as_py()) for t in texts], kind)

    encoded = rows.select(id_col, "held_out", encode("text").alias("e")).select(id_col, "held_out", "e.*")
    encoded = written(encoded.withColumn("row", F.monotonically_increasing_id()), "lm-tokens")

    start = GatedNetwork(shape)
    start.start_from(vocabulary.token_counts())
    vector = train(encoded.where("NOT held_out"), shape, start).vector

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GatedNetwork(shape, vector)
        for batch in batches:
            if batch.num_rows:
                lanes = Lanes.of([np.frombuffer(t.as_py(), np.uint32) for t in batch.column(1)], 0)
                sums = np.empty(batch.num_rows)
                sums[lanes.documents] = np.add.reduceat(network.read(lanes).astype(np.float64), lanes.starts)
                yield pa.record_batch({"row": batch.column(0), "network": pa.array(sums / math.log(10))})

    scored = encoded.select("row", "tokens").mapInArrow(score, "row long, network double")
    others = encoded.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    others = others.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("other_logs"), F.count("n").alias("n_other")
    )
    joined = encoded.drop("tokens", "others").join(scored, "row").join(others, "row", "left").na.fill(0, ["other_logs", "n_other"])
    return joined.select(
        id_col,
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("n_other")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("count_logs") + F.col("other_logs") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("network") + F.col("class_logs") + F.col("other_logs")).alias("score"),
    )
