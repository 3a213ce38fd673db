"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are compared by the general pigeonhole principle. Their bits are
dealt to partitions, bits that tend to agree together, so that each partition
tells fingerprints apart as well as it can. With thresholds that add up to
``max_distance - partitions + 1``, two fingerprints within the distance are
within the threshold in at least one partition. Every fingerprint gets thresholds
of its own: dynamic programming picks those that lead to the fewest expected
candidates, skipping partitions in which it has a common value. Candidates are
then checked bit by bit.

Only distinct fingerprints are compared. Where even the best thresholds lead to
many candidates, as in large groups of near copies, a fingerprint is linked
through midpoints instead: two of them are within two bits exactly if some value
is within one bit of both, and at most 65 fingerprints surround such a value.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.components import label_components
from finledger.llm.lookup import without
from finledger.llm.storage import written

BITS = 64
#: Expected candidates above which a fingerprint is linked through midpoints.
MANY_CANDIDATES = 64
#: About how many fingerprints the correlation of bits is estimated from; it affects speed only.
CORRELATION_SAMPLE = 20_000

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, case of A-Z ignored, as a signed 64-bit number.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    lasts = ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, lasts)), np.uint64, len(lasts))
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    set_bits = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(set_bits.ravel() * 2 > len(lasts), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Column of :func:`fingerprint` values."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return compute(text)


def _partitions(sample: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits to ``count`` partitions of equal size, correlated bits together."""
    bits = ((sample[:, None].view(np.uint64) >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    like = np.zeros((BITS, BITS))
    if len(bits) > 1:
        spread = bits.std(axis=0)
        like = np.abs(np.cov(bits, rowvar=False)) / np.maximum(np.outer(spread, spread), 1e-9)
    left, parts = set(range(BITS)), []
    for k in range(count):
        size = BITS * (k + 1) // count - BITS * k // count
        part = [min(left)]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: (like[b, part].sum(), -b)))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _value(print_: Column, bits: list[int]) -> Column:
    """The bits of one partition, in place."""
    mask = sum(1 << b for b in bits)
    return print_.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _thresholds(counts: pd.Series, widths: list[int], total: int, limit: int) -> pd.DataFrame:
    """The cheapest thresholds (-1 skips a partition) and their expected candidates, by dynamic programming."""
    seen = np.array(counts.tolist(), dtype=np.float64).reshape(len(counts), len(widths))
    budget = limit + 1  # thresholds count from -1, so they add up to limit + 1 steps above that
    best = np.zeros((len(seen), 1))
    picks = []
    for i, width in enumerate(widths):
        ways = [0.0]
        near = 1.0
        for radius in range(limit + 1):  # each probe costs something, and meets an average value's fingerprints
            ways.append(seen[:, i] + (near - 1) * (0.5 + total / 2.0**width))
            near = near * (width - radius) / (radius + 1) + 1
        top = budget if i == len(widths) - 1 else min(budget, best.shape[1] - 1 + limit + 1)
        cost = np.full((len(seen), top + 1, len(ways)), np.inf)
        for steps, way in enumerate(ways):
            for t in range(steps, top + 1):
                if t - steps < best.shape[1]:
                    cost[:, t, steps] = best[:, t - steps] + way
        picks.append(cost.argmin(axis=2))
        best = cost.min(axis=2)
    at, chosen = np.full(len(seen), budget), []
    for pick in reversed(picks):
        steps = pick[np.arange(len(seen)), at]
        chosen.append(steps - 1)
        at = at - steps
    return pd.DataFrame({"thresholds": list(np.stack(chosen[::-1], axis=1)), "expected": best[:, budget]})


def _neighbours(value: Column, bits: list[int], radius: int) -> Column:
    """All values within ``radius`` bits of a partition's value."""
    flips = F.array(*(F.lit(-(1 << 63) if b == 63 else 1 << b).cast("long") for b in bits))
    near = F.array(value)
    for _ in range(radius):
        near = F.array_distinct(F.flatten(F.transform(near, lambda v: F.concat(F.array(v), F.transform(flips, lambda f: v.bitwiseXOR(f))))))
    return near


def link_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has one column ``p`` of distinct values. Not every pair gets a link
    of its own: a group around a midpoint is linked to its smallest member.
    """
    total = prints.count()
    # Enough bits in a partition that an average value has at most one fingerprint.
    count = max(1, min(max_distance + 1, int(BITS / max(1.0, np.log2(max(total, 2))))))
    sampled = prints.where(F.pmod(F.xxhash64("p"), F.lit(1 + total // CORRELATION_SAMPLE)) == 0)
    sample = np.array([r.p for r in sampled.collect()], dtype=np.int64)
    parts = _partitions(sample, count)
    values = F.array(*(F.struct(F.lit(i).alias("part"), _value(F.col("p"), bits).alias("value")) for i, bits in enumerate(parts)))
    places = prints.select("p", F.inline(values))
    sizes = places.groupBy("part", "value").agg(F.count("*").alias("n"))
    counted = places.join(sizes, ["part", "value"]).groupBy("p").agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("at"))

    widths = [len(bits) for bits in parts]

    @F.pandas_udf("thresholds array<int>, expected double")
    def allocate(counts: pd.Series) -> pd.DataFrame:
        return _thresholds(counts, widths, total, max_distance)

    planned = written(counted.select("p", allocate(F.transform("at", lambda x: x["n"])).alias("plan")), "simhash-plans")
    many = (F.col("plan.expected") > MANY_CANDIDATES) if max_distance == 2 else F.lit(False)

    def values_near(part: int) -> Column:
        value, threshold = _value(F.col("p"), parts[part]), F.col("plan.thresholds")[part]
        near = F.array().cast("array<bigint>")
        for radius in range(max_distance, -1, -1):
            near = F.when(threshold == radius, _neighbours(value, parts[part], radius)).otherwise(near)
        return F.explode(near).alias("value")

    asked = reduce(
        DataFrame.unionByName,
        (planned.where(~many).select("p", F.lit(i).alias("part"), values_near(i)) for i in range(len(parts))),
    )
    other = places.select(F.col("p").alias("q"), "part", "value")
    near = F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_distance
    links = asked.join(other, ["part", "value"]).where(near & (F.col("p") != F.col("q"))).select(F.col("p").alias("a"), F.col("q").alias("b"))
    if max_distance != 2:
        return links
    middles = planned.where(many).select("p", F.explode(_neighbours(F.col("p"), list(range(BITS)), 1)).alias("middle"))
    groups = middles.groupBy("middle").agg(F.collect_set("p").alias("near")).where(F.size("near") > 1)
    around = groups.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b")
    return links.unionByName(around)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints at
    most ``max_distance`` bits apart, so copies always share it. Empty and NULL
    texts have fingerprint 0 and are linked like any other. NULL ids are never
    the smallest unless a group has no other. Repeated rows each keep their row.
    """
    marked = written(docs.select(F.col(id_col), fingerprints(F.col(text_col), shingle).alias("fingerprint")), "simhash-prints")
    distinct = written(marked.groupBy(F.col("fingerprint").alias("p")).agg(F.min(id_col).alias("least_id")), "simhash-distinct")
    links = written(link_fingerprints(distinct.select("p"), max_distance), "simhash-links")
    labels = label_components(links)
    merged = distinct.join(labels, distinct["p"] == labels["node"], "left").select(
        "p", "least_id", F.coalesce("component", "p").alias("component")
    )
    least = merged.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_print = written(merged.join(least, "component").select(F.col("p").alias("fingerprint"), "component_id"), "simhash-groups")
    return marked.join(by_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with its columns unchanged.

    NULL ids come last; of repeated rows one stays.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), F.monotonically_increasing_id().alias("_at"))
    rows = written(rows, "simhash-rows")
    found = near_duplicates(rows.select("_at", F.col(f"_row.{text_col}").alias("text")), shingle, max_distance, "_at", "text")
    ranked = found.join(rows.select("_at", F.col(f"_row.{id_col}").alias("id")), "_at")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "_at")
    first = ranked.groupBy("component_id").agg(F.min(place).alias("first"))
    repeats = found.join(first, "component_id").where(F.col("_at") != F.col("first._at")).select("_at")
    return without(rows, written(repeats, "simhash-repeats")).select("_row.*")
