"""Hard negatives: rows of another label that score close to an anchor's best rows of its own.

All rows are sorted along a Hilbert curve through the vector space and cut into
blocks of neighbours, with the least and greatest entry per dimension beside each
block (a zone map). From these, interval arithmetic bounds the score of an anchor
with any row of a block. An anchor only meets the blocks whose bounds reach the
scores it looks for: first those that may hold one of its positives, for which the
anchor's own block sets a mark; then those that may hold scores in the windows below
the positives.

Scores are inner products of fixed-point vectors, so they are whole numbers and ties
are real. How much the bounds save depends on the data: vectors without clusters are
compared with nearly all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.llm.storage import written
from finledger.llm.vector_sum import combined
from finledger.llm.vectors import finite, matrix

#: Rows of a block; searches that are compared with blocks together; blocks whose zone maps are read together.
BLOCK, TOGETHER, PAGE = 1024, 256, 512
#: Rows found by a task that it holds to leave out those with better ones before it passes them on.
HELD = 500_000
#: Steps per dimension of the Hilbert curve, as a power of 2.
CURVE_BITS = 4



def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The places along the Hilbert curve of ``cells`` (a row of whole numbers below 2^bits each), as sortable bytes."""
    axes = cells.T.astype(np.int64).copy()
    if not len(axes):
        return [b""] * len(cells)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(axes)):
            high = (axes[axis] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axes[axis]) & low)
            axes[axis] ^= swapped
            axes[0] ^= np.where(high, low, swapped)
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    turned = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    by_bit = np.stack([axes >> bit & 1 for bit in range(bits - 1, -1, -1)])  # bit, axis, row
    packed = np.packbits(by_bit.reshape(-1, len(cells)).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def _on_curve(points: DataFrame, width: int) -> DataFrame:
    """``points`` with ``curve``, the place of their vector along the Hilbert curve through all of them."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(2 * width, np.inf)
        for batch in batches:
            rows = matrix(batch.column(0), width)
            if len(rows):
                least = np.minimum(least, np.concatenate([rows.min(0), -rows.max(0)]))
        yield pa.record_batch({"vector": pa.array([least.tobytes()], pa.binary())})

    least = combined(points.select("vector").mapInArrow(extremes, "vector binary"), 2 * width, lambda parts: np.min([np.full(2 * width, np.inf), *parts], axis=0))
    start, span = least[:width], np.maximum(-least[width:] - least[:width], 1e-300)

    @F.arrow_udf("binary")
    def curve(vectors: pa.Array) -> pa.Array:
        cells = np.clip((matrix(vectors, width) - start) / span * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        return pa.array(hilbert_keys(cells.astype(np.int64), CURVE_BITS), pa.binary())

    return points.withColumn("curve", curve("vector"))


def _row(**arrays: np.ndarray | int) -> pa.RecordBatch:
    """One row whose columns are whole arrays as bytes, or numbers."""
    return pa.record_batch({k: pa.array([v], pa.int64()) if isinstance(v, int) else pa.array([np.ascontiguousarray(v).tobytes()], pa.binary()) for k, v in arrays.items()})


def _longs(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.int64)


def _doubles(value: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(value.as_py()).reshape(-1, width)


def _in_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``size`` rows, the last one shorter."""
    left: list[pa.RecordBatch] = []
    for batch in batches:
        left.append(batch)
        while sum(map(len, left)) >= size:
            table = pa.Table.from_batches(left)
            yield table.slice(0, size)
            left = table.slice(size).to_batches()
    if sum(map(len, left)):
        yield pa.Table.from_batches(left)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` greatest allowed scores of each row; of equal ones, those of earlier columns."""
    places = scores.shape[1]
    # Whole scores times the number of places leave room for the place itself.
    key = np.where(allowed, scores * places - np.arange(places), -np.inf)
    if count < places:
        columns = np.argpartition(-key, count - 1, axis=1)[:, :count]
    else:
        columns = np.broadcast_to(np.arange(places), key.shape)
    rows = np.repeat(np.arange(len(key)), columns.shape[1])
    columns = columns.ravel()
    kept = key[rows, columns] > -np.inf
    return rows[kept], columns[kept]


def _blocks(points: DataFrame, width: int, positives: int) -> DataFrame:
    """Blocks of neighbours with their zone maps, and for each anchor the mark that its own block sets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_groups(batches, BLOCK):
            table = table.sort_by("id")
            ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
            rows = matrix(table["vector"].combine_chunks(), width)
            own = np.flatnonzero(table["is_anchor"].to_numpy(zero_copy_only=False))
            scores = rows[own] @ rows.T
            same = (labels[own, None] == labels) & (own[:, None] != np.arange(len(ids)))
            marks = np.full(len(own), -np.inf)
            enough = same.sum(1) >= positives
            if enough.any():
                marks[enough] = np.sort(np.where(same, scores, -np.inf)[enough], axis=1)[:, -positives]
            yield _row(ids=ids, labels=labels, vectors=rows, least=rows.min(0), greatest=rows.max(0),
                       first_label=int(labels.min()), last_label=int(labels.max()), anchors=own.astype(np.int64), marks=marks)

    kinds = "ids binary, labels binary, vectors binary, least binary, greatest binary, first_label long, last_label long, anchors binary, marks binary"
    # Ids come second in the order, so that copies of one vector are spread over tasks as well.
    ordered = points.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id")
    packed = ordered.select("id", "label", "vector", "is_anchor").mapInArrow(pack, kinds)
    return written(packed.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor with a hundred times the score that its positives reach at least."""
    for batch in batches:
        for ids, anchors, marks in zip(*(batch[k] for k in ("ids", "anchors", "marks"))):
            yield pa.record_batch({"anchor": pa.array(_longs(ids)[_longs(anchors)]), "low": pa.array(100 * np.frombuffer(marks.as_py()))})


def _pages(blocks: DataFrame) -> DataFrame:
    """The zone maps of many blocks in one row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _in_groups(batches, PAGE):
            joined = {k: np.frombuffer(b"".join(t[k].to_pylist())) for k in ("least", "greatest")}
            yield _row(blocks=t["block"].to_numpy(), first_labels=t["first_label"].to_numpy(), last_labels=t["last_label"].to_numpy(), **joined)

    zones = blocks.select("block", "least", "greatest", "first_label", "last_label").coalesce(max(1, math.ceil(blocks.count() / PAGE)))
    packed = zones.mapInArrow(pack, "blocks binary, first_labels binary, last_labels binary, least binary, greatest binary")
    return written(packed.withColumn("page", F.monotonically_increasing_id()), "zone-pages")


def _choose(searches: DataFrame, pages: DataFrame, width: int, same_label: bool) -> DataFrame:
    """For each block the searches that must read it, in groups."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _in_groups(batches, TOGETHER):
            plain = {k: t[k].to_numpy() for k in ("anchor", "positive", "label", "low", "high")}
            yield _row(vectors=matrix(t["vector"].combine_chunks(), width), **plain)

    kinds = "vectors binary, anchor binary, positive binary, label binary, low binary, high binary"
    ordered = searches.repartitionByRange("curve", "anchor").sortWithinPartitions("curve", "anchor").drop("curve")
    numbers = pages.agg(F.collect_list("page")).scalar()  # one per PAGE * BLOCK rows
    groups = ordered.mapInArrow(pack, kinds).withColumn("page", F.explode(numbers))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {k: batch[k][i] for k in batch.schema.names}
                vectors, least, greatest = (_doubles(row[k], width) for k in ("vectors", "least", "greatest"))
                plain = {k: _longs(row[k]) for k in ("anchor", "positive", "label")} | {k: np.frombuffer(row[k].as_py()) for k in ("low", "high")}
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                first, last, label = _longs(row["first_labels"]), _longs(row["last_labels"]), plain["label"][:, None]
                labelled = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
                reach = 100 * (up @ greatest.T + down @ least.T) >= plain["low"][:, None]
                reach &= 100 * (up @ least.T + down @ greatest.T) <= plain["high"][:, None]
                needed = reach & labelled
                for at in np.flatnonzero(needed.any(0)):
                    chosen = needed[:, at]
                    yield _row(block=int(_longs(row["blocks"])[at]), vectors=vectors[chosen], **{k: v[chosen] for k, v in plain.items()})

    return groups.join(pages, "page").drop("page").mapInArrow(choose, f"block long, {kinds}")


def _first(found: np.ndarray, count: int) -> np.ndarray:
    """Of columns (anchor, positive, id, score) the first ``count`` per anchor and positive."""
    anchor, positive, ids, scores = found
    found = found[:, np.lexsort((ids, -scores, positive, anchor))]
    begins = np.append(True, (np.diff(found[:2]) != 0).any(0))
    starts = np.flatnonzero(begins)
    return found[:, np.arange(found.shape[1]) - starts[np.cumsum(begins) - 1] < count]


def _search(searches: DataFrame, blocks: DataFrame, pages: DataFrame, width: int, same_label: bool, count: int) -> DataFrame:
    """For each search the first ``count`` rows, by score and id, with ``rank`` from 1.

    A search is an anchor's ``vector`` and ``label``, and what it looks for: rows of the
    same or of other labels whose score, times a hundred, is from ``low`` to ``high``.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for i in range(len(batch)):
                row = {k: batch[k][i] for k in batch.schema.names}
                anchor, positive, label = (_longs(row[k]) for k in ("anchor", "positive", "label"))
                ids, labels = _longs(row["ids"]), _longs(row["labels"])
                low, high = (_doubles(row[k], 1) for k in ("low", "high"))
                scores = _doubles(row["vectors"], width) @ _doubles(row["block_vectors"], width).T
                allowed = (100 * scores >= low) & (100 * scores <= high) & ((label[:, None] == labels) == same_label) & (anchor[:, None] != ids)
                rows, columns = _best(scores, allowed, count)
                yield np.stack([anchor[rows], positive[rows], ids[columns], scores[rows, columns].astype(np.int64)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = held = np.empty((4, 0), np.int64)
        parts: list[np.ndarray] = []
        for part in compared(batches):
            parts.append(part)
            if sum(p.shape[1] for p in parts) >= HELD:
                held = _first(np.hstack([held, *parts]), count)
                parts = []
                if held.shape[1] >= HELD:
                    yield pa.record_batch(dict(zip(names, map(pa.array, held))))
                    held = none
        held = np.hstack([held, *parts])
        if held.shape[1]:
            yield pa.record_batch(dict(zip(names, map(pa.array, _first(held, count)))))

    names = ("anchor", "positive", "id", "score")
    chosen = _choose(searches, pages, width, same_label)
    met = chosen.join(blocks.select("block", "ids", "labels", F.col("vectors").alias("block_vectors")), "block")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return met.mapInArrow(compare, "anchor long, positive long, id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a window below the positive's score.

    An anchor's positives are its first ``positives`` other rows of the same label. Its
    negatives score from ``window[0]`` to ``window[1]`` percent of the positive. Higher
    scores come first, ties by smaller id. Vectors count in steps of 1 / ``scale``,
    rounded down; scores are exact below 2^43 or so.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without id or label, or with a vector that is NULL or has
    NULL, infinite or undefined entries, take no part; shorter vectors are followed by
    zeros. Of rows that repeat an id, the first by label and vector takes part. Anchors
    without positives and positives without negatives have no rows. Other columns are
    ignored.
    """
    fixed = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale).cast("double"))
    points = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), fixed.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row")
    )
    points = written(points.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "points")
    width = points.agg(F.max(F.size("vector"))).first()[0] or 0
    points = written(_on_curve(points, width), "points-on-curve")
    blocks = _blocks(points, width, positives)
    pages = _pages(blocks)

    marks = blocks.select("ids", "anchors", "marks").mapInArrow(_marks, "anchor long, low double")
    anchors = points.where("is_anchor").select(F.col("id").alias("anchor"), "label", "vector", "curve").join(marks, "anchor")
    anchors = written(anchors, "anchors")
    searches = anchors.withColumn("positive", F.col("anchor")).withColumn("high", F.lit(float("inf")))
    found = written(_search(searches, blocks, pages, width, True, positives), "positives")

    windows = found.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    searches = anchors.drop("low").join(windows, "anchor")
    searches = searches.withColumn("low", (window[0] * F.col("positive_score")).cast("double")).withColumn("high", (window[1] * F.col("positive_score")).cast("double"))
    hard = _search(searches.drop("positive_score"), blocks, pages, width, False, negatives)
    return hard.join(windows, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
