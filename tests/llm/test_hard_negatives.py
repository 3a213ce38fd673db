"""Hard negatives against all pairs, and the Hilbert curve against its definition."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from finledger.llm import hard_negatives


def brute(rows: list, positives: int, negatives: int) -> set:
    usable = {}
    for vec_id, label, vector in sorted((r for r in rows if r[1] is not None and r[2] is not None), key=lambda r: (r[0], r[1])):
        if all(c is not None and math.isfinite(c) for c in vector):
            usable.setdefault(vec_id, (label, [math.floor(256 * c) for c in vector]))
    found = set()
    for anchor in (i for i in usable if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[anchor][1], v)), i, label) for i, (label, v) in usable.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == usable[anchor][0]][:positives]:
            window = [s for s in scored if s[2] != usable[anchor][0] and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            found |= {(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(window[:negatives], 1)}
    return found


def test_negatives_match_all_pairs(spark, monkeypatch):
    chosen = np.random.default_rng(3)
    centres = chosen.standard_normal((6, 5))
    rows = [(i, int(i % 4), (centres[i % 6] + 0.3 * chosen.standard_normal(5)).tolist()) for i in range(400)]
    rows += [(i, int(i % 4), rows[7][2]) for i in range(400, 480)]  # one vector many times
    rows += [(500, 1, None), (510, None, rows[0][2]), (520, 1, [1.0, None, 0.0, 0.0, 0.0]), (530, 2, [float("nan")] * 5), (540, 2, [1.0, -1.0]), (40, 9, rows[3][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x")).repartition(3)
    for size in (hard_negatives.BLOCK, 16):  # with the second, there are many blocks and pages
        monkeypatch.setattr(hard_negatives, "BLOCK", size)
        monkeypatch.setattr(hard_negatives, "PAGE", size)
        monkeypatch.setattr(hard_negatives, "TOGETHER", size)
        monkeypatch.setattr(hard_negatives, "HELD", 10 * size)
        found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == brute(rows, 3, 4)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_leave_out_far_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    chosen = np.random.default_rng(4)
    vectors = np.eye(8)[np.arange(800) % 8] * 256 + chosen.integers(-3, 4, (800, 8))
    rows = [(i, int(i % 2), v.tolist(), i % 100 < 8) for i, v in enumerate(vectors.astype(float))]
    points = hard_negatives._on_curve(spark.createDataFrame(rows, "id long, label long, vector array<double>, is_anchor boolean"), 8)
    blocks = hard_negatives._blocks(points, 8, 5)
    marks = blocks.select("ids", "anchors", "marks").mapInArrow(hard_negatives._marks, "anchor long, low double")
    anchors = points.where("is_anchor").select(F.col("id").alias("anchor"), F.col("id").alias("positive"), "label", "vector", "curve")
    searches = anchors.join(marks, "anchor").withColumn("high", F.lit(float("inf")))
    chosen = hard_negatives._choose(searches, hard_negatives._pages(blocks), 8, True).select(F.length("anchor").alias("bytes"))
    met = chosen.agg(F.sum("bytes")).first()[0] / 8
    assert met < 0.4 * blocks.count() * searches.count()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((1, 3), (2, 4), (3, 3)):
        cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1).T
        keys = hard_negatives.hilbert_keys(cells, bits)
        walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
