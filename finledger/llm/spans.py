"""Digest columns over arrays of (kind, start, end) spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def summary(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts per known kind, the digest of their spans, and all spans as text."""
    return [
        *(F.size(of_kinds(spans, (k,))).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(joined(of_kinds(spans, kinds)), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    ]
