"""Secrets, personal data and quality counts against plain Python versions.

All credentials, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re
import time

from pyspark.sql import functions as F

from finledger.llm import pii, quality_rules, secret_scan


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_secrets(spark, no_docs):
    chosen = random.Random(2)
    key = "".join(chosen.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    texts = [
        'API_KEY = "abc123"',
        "secret=token : abcdefgh",  # the short match uses up the second word
        "é AKIA" + "A1" * 8 + " " + "0a" * 12,
        f"key {key}.",
        "path/to/some1/long/path/name/name/name",
        None,
        "",
    ]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    assert found[0] == [("assign", 0, 17)]
    assert found[1] == []
    assert found[2] == [("access", 2, 22), ("hex", 23, 47)]
    assert found[3] == [("random", 4, 44)]
    assert found[4] == found[5] == found[6] == []
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_random_values_after_a_name(spark):
    chosen = random.Random(5)
    key = "".join(chosen.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    texts = [f"AWS_SECRET_ACCESS_KEY={key}", f"SIGNING_KEY={key}==", f"https://a.example/file?sig={key}&x=1"]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    assert found == {0: [("random", 22, 62)], 1: [("random", 12, 54)], 2: [("random", 27, 67)]}


def test_randomness_tells_keys_from_written_strings():
    chosen = random.Random(4)
    keys = ["".join(chosen.choice("0123456789abcdef") for _ in range(40)) for _ in range(300)]
    assert sum(secret_scan.randomness(k) > 0.01 for k in keys) > 280
    assert all(secret_scan.randomness(w) < 0.01 for w in ("a1" * 20, "0000000000000000000000000000000a", "aaaaaaaaaaaaaaaaaaaa11111111111111111111"))


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
)


def test_personal_data(spark, no_docs):
    chosen = random.Random(9)
    parts = ["a.b@c.de", "x@y", "@", "c_d@e.f.g", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "001.002.003.0004", "+1 (555) 010-9999", "+", "12"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "é", "😀", " ", ".", "-", "_", "0" * 16, "\n"]
    texts = ["".join(chosen.choices(parts, k=12)) for _ in range(400)] + [None, "", "1 " * 5000, "a" * 20000]
    found = pii.find_personal_data(frame(spark, texts)).collect()
    for row in found:
        expected = sorted(
            (m.start(), rank, kind, m.end())
            for rank, (kind, pattern, good) in enumerate(PATTERNS)
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if good(m[0])
        )
        assert [(s.kind, s.start, s.end) for s in row.personal if s.kind in pii.BASE_KINDS] == [(k, a, b) for a, _, k, b in expected]
    assert len(found) == len(texts)
    assert pii.find_personal_data(no_docs).count() == 0


def test_checksums_and_context(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789"]
    found = {r.doc_id: [(s.kind, s.score) for s in r.personal] for r in pii.find_personal_data(frame(spark, texts)).collect()}
    assert found == {0: [("iban", 1.0)], 1: [], 2: [("ssn", 0.6)], 3: []}


def test_context_after_a_span_and_across_earlier_ones(spark):
    texts = ["123-45-6789 (SSN)", "SSN: 123-45-6789, 987-65-4321", "123-45-6789, 987-65-4321 (SSN)", "123-45-6789" + " " * 40 + "SSN"]
    found = {r.doc_id: [(s.kind, s.start) for s in r.personal] for r in pii.find_personal_data(frame(spark, texts)).collect()}
    assert found == {0: [("ssn", 0)], 1: [("ssn", 5), ("ssn", 18)], 2: [("ssn", 0), ("ssn", 13)], 3: []}


def test_account_numbers_before_other_words(spark):
    number = "DE89 3704 0044 0532 0130 00"
    texts = [f"IBAN {number}{rest}" for rest in (" BIC COBADEFF", " Please pay", " 12 days", f" {number}", "X")]
    found = {r.doc_id: [(s.start, s.end) for s in r.personal if s.kind == "iban"] for r in pii.find_personal_data(frame(spark, texts)).collect()}
    assert found == {0: [(5, 32)], 1: [(5, 32)], 2: [(5, 32)], 3: [(5, 32), (33, 60)], 4: []}


def test_quality_counts(spark, odd_docs):
    for row in quality_rules.measure(odd_docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_learned_rules_reject_what_the_labels_call_poor(spark, odd_docs, no_docs):
    chosen = random.Random(1)
    clean = [" ".join(chosen.choice(["river", "stone", "of", "the"]) + str(chosen.randrange(99)) for _ in range(50)) for _ in range(200)]
    docs = frame(spark, clean + [t.replace(" ", "%% ") for t in clean])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 3] + [(None, 0), (5, None)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == set(range(200))
    assert quality_rules.judge(docs, labels.limit(0)).where("kept").count() == 400
    assert quality_rules.judge(odd_docs, labels).count() == odd_docs.count()
    assert quality_rules.judge(no_docs, labels).count() == 0


def test_personal_data_of_a_text_with_many_matches(spark):
    """Made-up addresses, more than one block of them, with every position right and no steep growth in time."""
    many = 60_000
    text = " ".join(f"u{i}@ex.org" for i in range(many))
    started = time.monotonic()
    found = pii.find_personal_data(frame(spark, [text])).select(F.inline("personal")).collect()
    assert [(r.start, r.end) for r in found] == [m.span() for m in re.finditer(r"\S+", text)]
    assert time.monotonic() - started < 60
