"""Archives, benchmark leaks, the language model and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finledger.llm import decontamination, language_model, warc
from finledger.llm.gated_network import GatedNetwork, Lanes, Shape, pieces
from tests.llm.conftest import sentence


def test_archives_return_what_was_written(spark):
    pages = [(1, "http://a/ b", "same"), (2, "http://b", "same"), (3, None, "other é"), (4, "u", None), (5, "u", ""), (2, "http://b", "same"), (None, "n", "same")]
    index = warc.write_archives(spark.createDataFrame(pages, "id long, url string, html string").repartition(2), "id", "url", "html")
    assert index.count() == len(pages)
    found = warc.read_records(index).collect()
    kinds = sorted((r.record_id or "", r.record_type, r.refers_to) for r in found)
    assert kinds == sorted(
        [("1", "revisit", "2"), ("2", "response", None), ("2", "response", None), ("3", "response", None), ("4", "revisit", "5"), ("5", "response", None), ("", "revisit", "2")]
    )
    texts = {1: "same", 2: "same", 3: "other é", 4: "", 5: "", None: "same"}
    for r in found:
        payload = texts[int(r.record_id) if r.record_id else None].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert [r.record_id for r in warc.read_records(index.where("record_id = '3'")).collect()] == ["3"]
    assert warc.write_archives(spark.createDataFrame([], "id long, url string, html string"), "id", "url", "html").count() == 0


def test_leaks_are_found_in_copies_and_reworded_passages(spark, odd_docs, no_docs):
    items = [(i, sentence(100 + i, 30) + ". " + sentence(200 + i, 8)) for i in range(12)] + [(50, None), (None, "x"), (51, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[3][1].split()
    reworded = " ".join("else" if i % 6 == 1 else w for i, w in enumerate(words))
    texts = [sentence(300, 400) + " " + items[2][1].upper() + " " + sentence(301, 400), reworded, sentence(302, 500), " ".join(sorted(words)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {0: [2], 1: [3], 2: [], 3: [], 4: [], 5: []}
    assert decontamination.find_leaks(odd_docs, benchmark).where(F.size("leaks") > 0).count() == 0
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_leaks_are_found_if_the_rarest_words_are_replaced(spark):
    """Each item stands in a text with a fifth of its words, the rarest ones, replaced by new or by common words."""
    items = [sentence(400 + i, 24).split() + [f"rare{i}x{k}" for k in range(6)] for i in range(20)]
    for i, words in enumerate(items):
        random.Random(i).shuffle(words)
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    texts = [sentence(500 + i, 150) for i in range(20)]
    for i, words in enumerate(items):
        new = [w if "rare" not in w else f"new{k}" if i % 2 else sentence(600 + k, 1) for k, w in enumerate(words)]
        texts.append(" ".join([sentence(700 + i, 150), *new, sentence(800 + i, 150)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {i: [i - 20] if i >= 20 else [] for i in range(40)}


def test_the_latent_space_is_learned_from_all_documents(spark, monkeypatch):
    """Also from those beyond the first tens of thousands."""
    docs = spark.range(45_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("one two three four "), F.col("id").cast("string")).alias("text"))
    learned = []
    fit = decontamination.Searcher.fit
    monkeypatch.setattr(decontamination.Searcher, "fit", lambda self, texts: (learned.append(texts.count()), fit(self, texts)))
    decontamination.find_leaks(docs, spark.createDataFrame([(1, "one two three four")], "item_id long, text string"))
    assert learned == [45_000]


def test_sketch_is_the_matrix_times_itself():
    """Rows of TF-IDF weights with length 1, also with repeated words and without any."""
    searcher = decontamination.Searcher([(1, [b"a", b"b", b"c"], [])], {b"a": 1, b"b": 2, b"c": 5}, 9)
    rows = [np.array(r, np.int64) for r in ([0, 1, 1], [], [2], [0, 2, 2, 2])] * 50
    start, total = np.random.default_rng(0).standard_normal((3, 2), np.float32), np.zeros((3, 2))
    searcher.sketch(rows, start, total)
    matrix = np.zeros((len(rows), 3))
    for i, row in enumerate(rows):
        if len(row):
            np.add.at(matrix[i], row, searcher.weight[row] / np.linalg.norm(searcher.weight[row]))
    assert np.allclose(total, matrix.T @ (matrix @ start), rtol=1e-4)


def test_common_subsequence():
    chosen = random.Random(0)
    for _ in range(200):
        a, b = ([chosen.choice("abcd") for _ in range(chosen.randrange(1, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for k, y in enumerate(b):
                table[i + 1, k + 1] = table[i, k] + 1 if x == y else max(table[i, k + 1], table[i + 1, k])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]


def test_gradients_equal_differences(monkeypatch):
    monkeypatch.setattr("finledger.llm.gated_network.STEPS", 50)
    random_ = np.random.default_rng(1)
    network = GatedNetwork(Shape(words=64, per_class=16, rare=5, state=8))
    lanes = Lanes.of([random_.integers(0, 69, n) for n in (7, 3, 12, 1, 5)], 0)
    monkeypatch.setattr(network, "_step", lambda tokens, rate: None)
    network.read(lanes, rate=1.0)
    for i in random_.choice(np.flatnonzero(np.abs(network.gradient) > 1e-2), 20):
        value, losses = network.vector[i], []
        for step in (0.01, -0.01):
            network.vector[i] = value + step
            losses.append(-float(network.read(lanes).astype(np.float64).sum()))
        network.vector[i] = value
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(network.gradient[i], rel=0.05, abs=2e-3)


def test_scores(spark, odd_docs, no_docs):
    found = language_model.score_documents(odd_docs, F.col("doc_id") == 7).collect()
    assert len(found) == odd_docs.count()
    counts: dict[bytes, int] = {}
    for r in odd_docs.where("doc_id != 7 OR doc_id IS NULL").collect():
        for w in [*(r.text or "").encode().lower().split(), b""]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    texts = {}
    for r in odd_docs.collect():
        words = [*(r.text or "").encode().lower().split(), b""]
        texts.setdefault(r.doc_id, set()).add(round(sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words), 3))
    for r in found:
        assert round(r.base_score, 3) in texts[r.doc_id]
        assert r.train_tokens == total and r.score < 0 and math.isfinite(r.score)
    assert language_model.score_documents(no_docs, F.lit(False)).count() == 0


def test_known_words_are_the_most_frequent(spark, monkeypatch):
    """Words of equal count are all known or none, and the end of a text always is."""
    monkeypatch.setattr(language_model, "KNOWN", 50)
    counts = spark.createDataFrame([(f"w{i}".encode(), 1 + i // 4) for i in range(400)] + [(b"", 1)], "word binary, n long").repartition(16)
    known = language_model._known_words(counts)
    least = known[-2][1]
    assert known[-1] == (b"", 1) and 40 <= len(known) <= 51
    assert {w for w, _ in known[:-1]} == {f"w{i}".encode() for i in range(400) if 1 + i // 4 >= least}
    assert [n for _, n in known] == sorted((n for _, n in known), reverse=True)


def test_network_grows_with_the_text():
    shapes = [Shape.for_tokens(n, 31) for n in (0, 10**5, 10**7, 10**9, 10**13)]
    assert all(a.words < b.words and a.state <= b.state for a, b in zip(shapes, shapes[1:]))
    assert all(s.words % s.per_class == 0 for s in shapes)


def test_a_long_document_does_not_undo_what_was_learned():
    """One text is as long as all others together and repeats a single word."""
    random_ = np.random.default_rng(2)
    texts = [random_.integers(1, 16, 200) for _ in range(300)] + [np.full(60_000, 1)]
    network = GatedNetwork(Shape(words=16, per_class=4, rare=1, state=8))
    assert np.array_equal(np.concatenate(pieces(texts)), np.concatenate(texts))
    network.read(Lanes.of(pieces(texts), 0), rate=0.01)
    assert network.read(Lanes.of(texts[:300], 0)).mean() > -3.2


def test_model_beats_single_words_on_held_out_documents(spark):
    """Two made-up languages: after a few words, the state knows which one it reads."""
    chosen = random.Random(3)
    texts = [" ".join(f"{chosen.choice('abcdefgh')}{'xy'[i % 2]}" for _ in range(60)) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = language_model.score_documents(docs, F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1] * 0.95


def test_pipeline_keeps_columns_and_decodes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    result = corpus_pipeline.run(spark, folder)
    rows = result.select("doc_id", "decodes").collect()
    assert rows and all(r.decodes for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
