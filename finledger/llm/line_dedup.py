"""Repeated and nearly repeated lines: an exact set-similarity join over word sets.

Of lines whose word sets have a Jaccard similarity at or above the threshold, the
first stays and later ones go. Lines with equal sets are merged before anything else,
so case, spacing and repeats don't matter. The words of a line are ordered by rarity;
two similar lines must then share one of their first few words (prefix filter), be of
similar length (length filter), and leave enough words after the shared one (positional
filter). A 64-bit parity mask of the word set bounds the difference once more.

A large group of similar lines must not turn into all its pairs. So the join first
runs over all lines as an existence test with these filters alone. The few lines
that pass are compared with the first line that has one of their words, and only
those still without a match with all earlier ones, each time by their words.

Words count as 56-bit hashes. Tasks find, hash and order the words of many lines at
once with NumPy; Spark groups and joins the lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.lookup import membership
from finledger.llm.storage import written

#: Rarity is kept for so many hash values. It only sets the order of words, which changes no result.
COUNTED_HASHES = 1 << 16
#: The bits of a word's number that hold its hash; those above hold its rarity.
HASH_BITS = 56
#: Parity masks of the lines that pass the existence test. Each holds a part of the words, so that
#: long lines don't fill them.
MASKS = 4
PARTS = tuple(f"mask{k}" for k in range(MASKS))
#: Bytes of text whose words are held at once, unless one text is longer.
PIECE = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Different 64-bit numbers for different ones, with all bits spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each word of ``data``, which has 8 more bytes after the last word."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the 8 bytes from each place on
    hashes = _mixed(length.astype(np.uint64))
    some = np.arange(len(start))
    for done in range(0, LONG_WORD, 8):
        some = some[length[some] > done]
        unused = 8 * np.maximum(8 - (length[some] - done), 0).astype(np.uint64)
        hashes[some] = _mixed(hashes[some] ^ (eight[start[some] + done] << unused))
    for k in np.flatnonzero(length > LONG_WORD):
        word = data[start[k] : start[k] + length[k]]
        hashes[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes >> np.uint64(64 - HASH_BITS)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The hashes of all words in order, with the number of their text and of their line in it, piece by piece."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    cuts = np.searchsorted(offsets, np.arange(offsets[0], offsets[-1], PIECE), "right") - 1
    cuts = np.unique(np.append(cuts, len(texts)))
    for low, high in zip(cuts[:-1], cuts[1:]):
        bounds = offsets[low : high + 1] - offsets[low]
        size = int(bounds[-1])
        piece = np.zeros(size + 8, np.uint8)
        piece[:size] = np.frombuffer(data, np.uint8, size, int(offsets[low]))
        breaks = np.flatnonzero(piece[:size] == 10)
        inside = (piece[:size] != 32) & ((piece[:size] < 9) | (piece[:size] > 13))
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = np.diff(bounds) > 0  # words also end where their text does
        first[bounds[:-1][full]] = inside[bounds[:-1][full]]
        last[bounds[1:][full] - 1] = inside[bounds[1:][full] - 1]
        start = np.flatnonzero(first)
        if len(start):
            text = np.searchsorted(bounds, start, "right") - 1
            line = np.searchsorted(breaks, start) - np.searchsorted(breaks, bounds)[text]
            yield _hashed(piece, start, np.flatnonzero(last) + 1 - start), text + low, line


def _rarity(docs: DataFrame) -> np.ndarray:
    """How common the words of each hash value are, in four steps per doubling."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTED_HASHES, np.int64)
        for batch in batches:
            for hashes, _, _ in _words(batch["plain"]):
                counts += np.bincount((hashes % np.uint64(COUNTED_HASHES)).astype(np.int64), minlength=COUNTED_HASHES)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"at": at, "times": counts[at]})

    counts = docs.select("plain").mapInArrow(count, "at long, times long").groupBy("at").agg(F.sum("times").alias("times"))
    found = counts.toArrow()  # COUNTED_HASHES rows at most
    steps = np.zeros(COUNTED_HASHES, np.uint64)
    steps[found["at"].to_numpy()] = np.minimum(127, np.ceil(4 * np.log2(found["times"].to_numpy())))
    return steps


def _line_sets(texts: DataFrame, rarity: np.ndarray, threshold: float, words: bool = False) -> DataFrame:
    """Every line of ``texts`` (``id, text_hash, at, plain``) that is not blank, by its set of words.

    ``at`` is the number of the first line of ``plain``. ``prefix`` holds the words of which a
    similar line has at least one in the same place of its own, 31 bits each. With ``words`` the
    lines also have all their words, as numbers that sort by rarity, and the masks :data:`PARTS`.
    """

    def described(batch: pa.RecordBatch, hashes: np.ndarray, text: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
        new = np.append(True, (np.diff(text) != 0) | (np.diff(line) != 0))
        text, line, owner = text[new], line[new], np.cumsum(new) - 1
        numbers = (rarity[hashes % np.uint64(COUNTED_HASHES)] << np.uint64(HASH_BITS)) | hashes
        order = np.argsort(numbers)
        order = order[np.argsort(owner.astype(np.min_scalar_type(len(text)))[order], kind="stable")]
        numbers, owner = numbers[order], owner[order]
        different = np.append(True, (np.diff(numbers) != 0) | (np.diff(owner) != 0))
        numbers, owner = numbers[different], owner[different]
        n = np.bincount(owner)
        start = np.cumsum(n) - n
        size = (n - np.ceil(threshold * n - 1e-9) + 1).astype(np.int64)
        prefix = numbers[np.arange(len(numbers)) - start[owner] < size[owner]]
        bits = np.uint64(1) << ((numbers >> np.uint64(16)) & np.uint64(63))
        columns = {
            "id": batch["id"].take(pa.array(text)),
            "text_hash": batch["text_hash"].take(pa.array(text)),
            "at": (batch["at"].to_numpy()[text] + line).astype(np.int32),
            "digest": np.add.reduceat(_mixed(numbers), start).view(np.int64),
            "digest2": np.add.reduceat(_mixed(~numbers), start).view(np.int64),
            "n": n.astype(np.int32),
            "mask": np.bitwise_xor.reduceat(bits, start).view(np.int64),
            "prefix": _lists(size, ((prefix >> np.uint64(8)) & np.uint64((1 << 31) - 1)).astype(np.int32)),
        }
        if words:
            columns["ordered"] = _lists(n, numbers.view(np.int64))
            part = (numbers >> np.uint64(24)) % np.uint64(MASKS)
            for k, name in enumerate(PARTS):
                columns[name] = np.bitwise_xor.reduceat(np.where(part == k, bits, np.uint64(0)), start).view(np.int64)
        return pa.RecordBatch.from_pydict(columns)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _words(batch["plain"]):
                yield described(batch, *piece)

    schema = f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, at int, digest long, digest2 long, n int, mask long, prefix array<int>"
    if words:
        schema += ", ordered array<long>" + "".join(f", {name} long" for name in PARTS)
    return texts.select("id", "text_hash", "at", "plain").mapInArrow(describe, schema)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def _can_match(a: str, b: str, threshold: float, masks: tuple[str, ...]) -> Column:
    """The length, positional and parity filters."""
    na, nb, ia, ib = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.i"), F.col(f"{b}.i")
    shared = threshold / (1 + threshold) * (na + nb) - 1e-9
    differing = sum((F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in masks), F.lit(0))
    return (
        (F.least(na, nb) >= threshold * F.greatest(na, nb) - 1e-9)
        & (F.least(na - ia, nb - ib) >= shared)
        & (differing <= na + nb - 2 * shared)
    )


def _similar(a: Column, b: Column, threshold: float) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared >= threshold * (F.size(a) + F.size(b) - shared) - 1e-9


def _later_of(later: DataFrame, earlier: DataFrame, lines: DataFrame, threshold: float, one: bool = False) -> DataFrame:
    """The lines among ``later`` that are similar to one of ``earlier`` which comes before them.

    With ``one`` each line is compared with the first candidate only.
    """
    shared = (F.col("a.word") == F.col("b.word")) & (F.col("b.place") < F.col("a.place")) & _can_match("a", "b", threshold, PARTS)
    pairs = later.alias("a").join(earlier.alias("b"), shared)
    if one:
        pairs = pairs.groupBy(F.col("a.place").alias("a")).agg(F.min("b.place").alias("b"))
    else:
        pairs = pairs.select(F.col("a.place").alias("a"), F.col("b.place").alias("b")).distinct()
    pairs = written(pairs, "lines-pairs")
    words = pairs
    for side in ("a", "b"):
        words = words.join(lines.select(F.col("place").alias(side), F.col("ordered").alias(f"{side}_words")), side)
    return words.where(_similar(F.col("a_words"), F.col("b_words"), threshold)).select(F.col("a").alias("place")).distinct()


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to remove: ``id``, ``text_hash`` of the document, and ``removed``, its line numbers from 0.

    Documents count in the order of their ids, NULL ids last. Rows that repeat both
    id and text are one document. Documents without repeated lines have no row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.lower(text).alias("plain"))
    rarity = _rarity(plain)

    sets = written(_line_sets(plain.withColumn("at", F.lit(0)), rarity, threshold), "lines")

    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "at", "n", "mask", "prefix")
    merged = sets.groupBy("digest", "digest2").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    # Numbered when written, so that the later steps can name a line by one number.
    different = written(merged.select("digest", "digest2", "times", "first.*").withColumn("line_no", F.monotonically_increasing_id()), "lines-different")
    # Written, so that both sides of the join read one shuffle.
    prefixes = written(different.select("line_no", "n", "mask", F.posexplode("prefix").alias("i", "word")), "lines-prefixes")
    passed = prefixes.alias("a").join(
        prefixes.alias("b"),
        (F.col("a.word") == F.col("b.word")) & (F.col("a.line_no") != F.col("b.line_no")) & _can_match("a", "b", threshold, ("mask",)),
        "left_semi",
    )
    passed = written(passed.select("line_no").distinct(), "lines-passed")

    # Their words are read again, since most lines don't get this far.
    few = different.select("line_no", F.struct("no_id", "id", "text_hash", "at").alias("first"), F.xxhash64("text_hash", "at").alias("key")).join(passed, "line_no", "left_semi")
    # Numbered in the order of the lines.
    few = written(few.orderBy("first").withColumn("place", F.monotonically_increasing_id()), "lines-few")
    again = plain.select("id", "text_hash", F.posexplode(F.split("plain", "\n")).alias("at", "plain"))
    again = _line_sets(again.where(membership(few.select("key"), F.xxhash64("text_hash", "at"))), rarity, threshold, words=True)
    again = again.select(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "at").alias("again"), F.xxhash64("text_hash", "at").alias("key"), "n", "prefix", "ordered", *PARTS)
    few = few.join(again, "key").where(F.col("first").eqNullSafe(F.col("again"))).drop("key", "first", "again").dropDuplicates(["place"])
    few = written(few, "lines-few-words")
    prefixes = written(few.select("place", "n", *PARTS, F.posexplode("prefix").alias("i", "word")), "lines-few-prefixes")
    # In a large group of similar lines nearly all are like the first line with one of their words.
    firsts = prefixes.groupBy("word").agg(F.min(F.struct("place", "n", "i", *PARTS)).alias("b"))
    found = written(_later_of(prefixes, firsts.select("word", "b.*"), few, threshold, one=True), "lines-later")
    rest = prefixes.join(found, "place", "left_anti")
    later = found.unionByName(_later_of(rest, prefixes, few, threshold))
    later = written(few.select("place", "line_no").join(later, "place").select("line_no"), "lines-later")

    # Every occurrence of a line that is like an earlier one goes, and of the others all but the first.
    gone = different.select("line_no", "digest", "digest2", "times", F.struct("no_id", "id", "text_hash", "at").alias("first"))
    gone = gone.join(later.withColumn("gone", F.lit(True)), "line_no", "left").where(F.col("gone").isNotNull() | (F.col("times") > 1))
    gone = written(gone.drop("line_no", "times"), "lines-gone")
    places = sets.select("digest", "digest2", F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "at").alias("place"))
    removed = places.join(gone, ["digest", "digest2"])
    removed = removed.where(F.col("gone").isNotNull() | ~F.col("place").eqNullSafe(F.col("first")))
    return removed.groupBy("place.id", "place.text_hash").agg(F.sort_array(F.collect_set("place.at")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines in ``text_col``, and with ``removed_lines``, their numbers from 0.

    Blank lines stay, and so do all rows, even if no line is left. Short lines follow the
    same rule as long ones. NULL texts stay NULL. Column ``removed_lines`` is replaced if
    it exists.
    """
    found = find_repeated_lines(docs, threshold, id_col, text_col)
    found = found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed"))
    found = written(found.withColumn("_key", F.xxhash64("_id", "_hash")), "lines-removed")
    keyed = docs.drop("removed_lines").withColumn("_text_hash", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    keyed = keyed.withColumn("_touched", membership(found.select("_key"), F.xxhash64(F.col(id_col), F.col("_text_hash"))))
    # Only documents that may lose lines take part in the join.
    same = keyed[id_col].eqNullSafe(found["_id"]) & (keyed["_text_hash"] == found["_hash"])
    joined = keyed.where("_touched").join(found, same, "left")
    none = F.array().cast("array<int>")
    touched = joined.withColumn("removed_lines", F.coalesce("_removed", none)).drop("_id", "_hash", "_removed", "_key")
    whole = keyed.where("NOT _touched").withColumn("removed_lines", none)
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("removed_lines", i))
    text = F.when(F.size("removed_lines") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    return touched.unionByName(whole).withColumn(text_col, text).drop("_text_hash", "_touched")
