"""Secrets in texts: known forms, and strings that pass tests of randomness.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings. Further candidates are long strings of mixed letters and
digits. For each, the smallest encoding that fits (hexadecimal, base 32, base 62
or base 64) gives the alphabet, and three tests ask whether its characters look
drawn at random: chi-squared for uniform use of the alphabet, runs above and
below the middle of the alphabet, and correlation between neighbours. Fisher's
method joins their p-values.

Written strings (names, paths, repeated fillers) fail these tests. Over all
candidates of the corpus, Benjamini and Hochberg's rule decides which failures
count, within each length band since short strings give the tests less to work
with: among the strings that are set aside, at most the chosen share is
expected to be random. The others are reported with kind ``random``.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.storage import written

#: Known forms in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: ``=`` is padding at the end only, so that the value after ``NAME=`` is a candidate of its own.
CANDIDATE, LEAST_LENGTH = re.compile(r"[A-Za-z0-9+/_-]{14,}=*"), 20
ENCODINGS = tuple(
    (name, {char: i for i, char in enumerate(alphabet)}, re.compile(f"[{re.escape(alphabet)}]+"))
    for name, alphabet in (
        ("hex", "0123456789abcdef"),
        ("upper hex", "0123456789ABCDEF"),
        ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
        ("base62", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
        ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
        ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    )
)
#: Bins of -log10(p) for the false-discovery rule, per tenth, up to 1e-20.
BINS_PER_TENFOLD, MAX_BIN = 10, 200

SPANS = "array<struct<kind:string,start:int,end:int,band:int,bin:int>>"


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(value: str) -> float | None:
    """The joint p-value of the tests, or None if the string is in none of the encodings.

    A string needs a letter and a digit; padding with ``=`` at its end is left out.
    """
    text = value.rstrip("=")
    if not re.search("[0-9]", text) or not re.search("[A-Za-z]", text):
        return None
    codes = next((x for _, x, fits in ENCODINGS if fits.fullmatch(text)), None)
    if codes is None:
        return None
    n, size = len(text), len(codes)
    values = [codes[c] for c in text]
    expected = n / size
    chi = sum(c * c for c in Counter(values).values()) / expected - n
    # With few characters per symbol the statistic keeps this mean and variance but not the usual curve's tail.
    uniform = 0.5 * math.erfc((chi - (size - 1)) / math.sqrt(4 * (size - 1) * (n - 1) / n))
    high = [v >= size / 2 for v in values]
    up, down = sum(high), n - sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    spread = 2 * up * down * (2 * up * down - n)
    middle = 2 * up * down / n + 1
    run = _two_sided((runs - middle) / math.sqrt(spread / (n * n * (n - 1)))) if spread > 0 else 2.0 ** (1 - n)
    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values)
    serial = _two_sided((sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, run, serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def find_spans(text: str) -> list[dict]:
    """All known forms, and the candidates outside them with their length band and binned p-value."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    found = [{"kind": k, "start": a, "end": b, "band": None, "bin": None} for k, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    at = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if end - start < LEAST_LENGTH:
            continue
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if any(a < end and b > start for a, b in taken[at : at + 3]):
            continue
        p = randomness(m[0])
        if p is not None:
            step = min(MAX_BIN, int(-math.log10(max(p, 1e-300)) * BINS_PER_TENFOLD))
            found.append({"kind": "random", "start": start, "end": end, "band": (end - start).bit_length(), "bin": step})
    return found


def _find_all(texts: pa.Array) -> pa.Array:
    span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "band": pa.int32(), "bin": pa.int32()})
    return pa.array((find_spans(t.as_py() or "") for t in texts), pa.list_(span))


def _cut_bins(counts: list, rate: float) -> dict[int, int]:
    """For each length band, the first bin whose strings are set aside."""
    bands: dict[int, dict[int, int]] = {}
    for row in counts:
        bands.setdefault(row["band"], {})[row["bin"]] = row["n"]
    cuts = {}
    for band, bins in bands.items():
        total, worse, cuts[band] = sum(bins.values()), 0, MAX_BIN + 1
        for step in sorted(bins, reverse=True):
            worse += bins[step]
            if 10 ** (-step / BINS_PER_TENFOLD) <= rate * worse / total:
                cuts[band] = step
    return cuts


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of (kind, start, end).

    Positions are code points, the end exclusive; spans are ordered by start,
    then by kind as listed, ``random`` last. ``rate`` is the expected share of
    random strings among those set aside. Empty and NULL texts have no spans;
    repeated rows and repeated or NULL ids each keep their row.
    """
    found = written(docs.select(F.col(id_col), F.arrow_udf(_find_all, SPANS)(F.col(text_col)).alias("spans")), "secrets")
    counts = (
        found.select(F.explode("spans").alias("s")).where("s.bin IS NOT NULL").groupBy("s.band", "s.bin").agg(F.count("*").alias("n"))
    )
    cuts = _cut_bins(counts.collect(), rate)  # at most 32 bands of 201 bins

    def reported(span: Column) -> Column:
        is_random = F.lit(False)
        for band, cut in cuts.items():
            is_random = is_random | ((span["band"] == band) & (span["bin"] < cut))
        return span["bin"].isNull() | is_random

    order = F.array(*[F.lit(k) for k in (*KINDS, "random")])
    kept = F.transform(
        F.filter("spans", reported),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return found.select(
        id_col,
        F.transform(
            F.array_sort(kept), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        ).alias("secrets"),
    )
