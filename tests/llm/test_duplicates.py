"""Near-duplicate documents and repeated lines against all-pairs versions."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from finledger.llm import components, line_dedup, simhash
from finledger.llm.storage import written


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def roots(nodes, linked) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_fingerprints_and_groups(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    prints = {brute_fingerprint(r.text) for r in odd_docs.collect()}
    assert {r.fingerprint % (1 << 64) for r in found} == prints
    root = roots(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for r in found:
        if r.doc_id is not None:
            group = root[r.fingerprint % (1 << 64)]
            least[group] = min(least.get(group, r.doc_id), r.doc_id)
    assert all(r.component_id == least.get(root[r.fingerprint % (1 << 64)]) for r in found)
    assert len(found) == odd_docs.count()
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.keep_one_each(odd_docs).columns == odd_docs.columns


def test_close_fingerprints_are_joined_also_in_large_groups(spark, monkeypatch):
    chosen = random.Random(5)
    prints = {chosen.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:20]:
        for _ in range(12):
            start ^= 1 << chosen.randrange(64) | 1 << chosen.randrange(64)
            prints.add(start)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    expected = roots(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    for limit in (simhash.MANY_CANDIDATES, 0.5):  # with the second, midpoints link most of them
        monkeypatch.setattr(simhash, "MANY_CANDIDATES", limit)
        links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "p long"), 2)
        found = {r.node: r.component for r in components.label_components(links).collect()}
        groups = {}
        for p in signed:
            groups.setdefault(found.get(p, p), set()).add(expected[p])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected.values()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(1001, 1040)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.label_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 91
    assert len({found[i] for i in range(51)}) == 1 and len({found[i] for i in range(1000, 1040)}) == 1
    assert found[0] != found[1000]


def brute_lines(docs: list) -> dict:
    earlier, removed = [], {}
    for row in sorted({(r.doc_id is None, r.doc_id or 0, (xxhash.xxh64_intdigest((r.text or "").encode(), 42) + (1 << 63)) % (1 << 64), r.text or "") for r in docs}, key=lambda r: r[:3]):
        gone = removed.setdefault((row[0], row[1], row[3]), [])
        for i, line in enumerate(row[3].split("\n")):
            words = frozenset(re.sub("[\x20\x09-\x0D]+", " ", line.lower()).strip(" ").split(" "))
            if words == {""}:
                continue
            if any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                gone.append(i)
            earlier.append(words)
    return removed


def test_short_lines_follow_the_same_rule(spark):
    texts = ["Home\n\n这是一个没有空格的段落。\nhome\nRead more about us", "Home\n\n \n这是一个没有空格的段落。\nNew\nread  MORE about us\nread more about us today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {0: ("Home\n\n这是一个没有空格的段落。\nRead more about us", [3]), 1: ("\n \nNew", [0, 3, 5, 6])}


def test_repeated_lines(spark, no_docs):
    chosen = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    lines = [" ".join(chosen.sample(vocabulary, chosen.randrange(1, 25))) for _ in range(60)]

    def near(line: str) -> str:
        words = line.split()
        words[chosen.randrange(len(words))] = chosen.choice(vocabulary)
        return " ".join(words)

    texts = ["\n".join(near(x) if chosen.random() < 0.5 else x for x in chosen.choices(lines, k=5)) for _ in range(80)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(200, None, 0), (201, "", 0), (3, texts[3], 0), (None, texts[4], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int")
    expected = brute_lines(docs.collect())
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert len(found) == len(rows)
    originals = {(r[0], r[1]): r for r in rows}
    wanted = []
    for i, text, _ in originals.values():
        gone = expected[i is None, i or 0, text or ""]
        wanted.append((i, None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone), tuple(gone)))
    assert {(r.doc_id, r.text, tuple(r.removed_lines)) for r in found} == set(wanted)
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_words_of_many_texts_at_once(monkeypatch):
    monkeypatch.setattr(line_dedup, "PIECE", 40)
    long = "x" * 70  # made up, as are all texts here
    texts = ["", "a b\n\nb a", "\n", f"{long} {long}y\tabcdefgh abcdefghi", "", "été\x0b漢字\r\n a", "a", "b "]
    found = [word for piece in line_dedup._words(pa.array(texts)) for word in zip(*(part.tolist() for part in piece))]
    wanted = [(word, i, at) for i, text in enumerate(texts) for at, line in enumerate(text.split("\n")) for word in re.findall("[^\x20\x09-\x0D]+", line)]
    assert [place for _, *place in found] == [[i, at] for _, i, at in wanted]
    hashes = {word: number for (word, *_), (number, *_) in zip(wanted, found)}
    assert [number for number, *_ in found] == [hashes[word] for word, *_ in wanted]
    assert len(set(hashes.values())) == len(hashes)


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    assert written(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "test").count() == 10
    left = {name for name in shuffled() - before if name.endswith(".data")}
    assert len(left) <= 1  # that of the count just made
