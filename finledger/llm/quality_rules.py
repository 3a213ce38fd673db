"""Quality rules: fixed limits, and a decision list learned from labelled documents.

The figures of a text are built-in Spark expressions. The list is learned by
sequential covering: a rule grows as a conjunction of thresholds that best
separates poor documents from good ones, is pruned on documents it was not grown
on, and the documents it covers are set aside before the next rule. Every step
reads only counts of labelled documents by threshold, which Spark aggregates. The
result is one ordered CASE expression that people can read and edit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.storage import written

WHITE_SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
#: Thresholds tried per figure, conditions per rule, and rules.
CUTS, CONDITIONS, RULES = 12, 3, 12
#: A rule must be right this often on documents it was not grown on, and cover this many poor ones.
PRECISION, LEAST_COVERED = 0.95, 5

#: Figures the rules may use, per word or character so that they hold for any length.
FIGURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_lines_per_word": "n_dup_lines / n_words",
    "bars_per_word": "n_bars / n_words",
    "shouts_per_word": "n_shouts / n_words",
}


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _count_of(text: Column, char: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))).cast("long")


def _joined_neighbours(distance: int) -> Callable[[Column], Column]:
    """Joins every hash of an array with the one ``distance`` after it."""

    def join(hashes: Column) -> Column:
        later = F.slice(hashes, distance + 1, F.size(hashes))
        pairs = F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))
        return F.slice(pairs, 1, F.greatest(F.size(hashes) - distance, F.lit(0)))

    return join


def _repeated_words(words: Column) -> Column:
    """The number of words inside windows that occur at least twice."""

    def covered(windows: Column) -> Column:
        places = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(sorted_places: Column) -> Column:
            def same(p: Column, other: Column) -> Column:
                return F.get(sorted_places, other)["h"].eqNullSafe(p["h"])

            return F.transform(F.filter(sorted_places, lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["i"])

        def add(state: Column, i: Column) -> Column:
            return F.struct((i + WINDOW).alias("end"), (state["n"] + F.least(F.lit(WINDOW), i + WINDOW - state["end"])).alias("n"))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(_bind(places, repeated)), start, add, lambda state: state["n"])

    # Hashes of 1, 2, 4 and then 8 words, each joined from two neighbours of half the length.
    windows = F.transform(words, lambda word: F.xxhash64(word))
    for half in (1, 2, 4):
        windows = _bind(windows, _joined_neighbours(half))
    several = F.when(F.size(words) > WINDOW, windows)
    return F.coalesce(
        _bind(several, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)), F.lit(0)
    ).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use; columns of those names are replaced.

    NULL texts count as empty, and an empty text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))
    words = F.when(F.length(bare) > 0, F.split(bare, " ")).otherwise(F.array().cast("array<string>"))
    by_words = _bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    full_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.withColumns(
        {
            "_by_words": by_words,
            "_bare_chars": F.length(bare),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": _bind(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_bars": _count_of(text, "|"),
            "n_shouts": _count_of(text, "!"),
        }
    )
    counts = {c: F.col(f"_by_words.{c}") for c in ("n_words", "n_repeat_words")}
    one_space_each = F.greatest(F.col("_by_words.n_words") - 1, F.lit(0))
    counts["word_chars"] = F.col("_bare_chars").cast("long") - one_space_each
    return measured.withColumns(counts).drop("_by_words", "_bare_chars")


def base_failed() -> Column:
    """The fixed limits: too short, or too much of it repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _figure(name: str) -> Column:
    return F.coalesce(F.expr(FIGURES[name].replace(" / ", " / nullif(") + ", 0)"), F.lit(0.0))


Condition = tuple[str, str, float]


def _plus(pairs: Iterable[tuple[int, int]]) -> tuple[int, int]:
    return reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), pairs, (0, 0))


def _holds(condition: Condition) -> Column:
    name, side, cut = condition
    return _figure(name) >= F.lit(cut) if side == ">=" else _figure(name) < F.lit(cut)


def _gain(covered: tuple[int, int], before: tuple[int, int]) -> float:
    """Poor documents kept times the information won, as in rule learners after Quinlan."""
    (poor, good), (all_poor, all_good) = covered, before
    return poor * (math.log2(poor / (poor + good)) - math.log2(all_poor / (all_poor + all_good))) if poor else 0.0


def learn_rules(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> list[list[Condition]]:
    """Conjunctions of thresholds, in order, each of which marks poor documents.

    ``labels`` holds ``quality`` 1 for good and 0 for poor; a document with both
    counts as good, and rows without an id or a label are left out. All labelled
    documents count. Without poor or good ones there is nothing to learn.
    """
    truth = labels.where(F.col("quality").isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").alias("_good"))
    known = measured.where(~base_failed()).join(truth, F.col(id_col) == F.col("_id"))
    figures = known.select(
        (F.pmod(F.xxhash64(F.col("_id")), F.lit(3)) > 0).alias("grow"), "_good", *(_figure(f).alias(f) for f in FIGURES)
    )
    figures = written(figures, "quality-figures")
    shares = [i / CUTS for i in range(1, CUTS)]
    # Poor documents are few, so half of the thresholds come from them alone.
    cuts = [figures.where(w).approxQuantile(list(FIGURES), shares, 0.005) for w in ("true", "_good = 0")]
    edges = {f: sorted({*a, *b}) for f, a, b in zip(FIGURES, *cuts)}
    # The documents with equal positions among the thresholds are one row with counts.
    binned = {f: reduce(lambda n, cut: n + (F.col(f) >= F.lit(cut)).cast("int"), edges[f], F.lit(0)).alias(f) for f in FIGURES}
    cells = figures.groupBy("grow", *binned.values()).agg(
        F.count_if(F.col("_good") == 0).alias("poor"), F.count_if(F.col("_good") != 0).alias("good")
    )
    left = written(cells, "quality-cells")

    def met(condition: Condition) -> Column:
        name, side, cut = condition
        at = edges[name].index(cut) + 1
        return F.col(name) >= at if side == ">=" else F.col(name) < at

    def count(where: Column) -> dict[bool, dict[Condition | None, tuple[int, int]]]:
        """Poor and good documents that meet each condition, for growing (True) and pruning (False)."""
        by_bin = F.explode(F.array(*(F.struct(F.lit(f).alias("figure"), F.col(f).alias("bin")) for f in FIGURES))).alias("at")
        rows = left.where(where).select("grow", "poor", "good", by_bin).groupBy("grow", "at").agg(F.sum("poor"), F.sum("good")).collect()
        found = {}
        for grow in (True, False):
            bins = {(r.at.figure, r.at.bin): (r[2], r[3]) for r in rows if r.grow == grow}
            found[grow] = {None: (0, 0)}
            for f in FIGURES:
                below, total = (0, 0), _plus(n for (g, _), n in bins.items() if g == f)
                found[grow][None] = total
                for at, cut in enumerate(edges[f]):
                    below = _plus([below, bins.get((f, at), (0, 0))])
                    found[grow][f, "<", cut] = below
                    found[grow][f, ">=", cut] = total[0] - below[0], total[1] - below[1]
        return found

    rules: list[list[Condition]] = []
    uncovered = F.lit(True)
    while len(rules) < RULES:
        rule: list[Condition] = []
        where = uncovered
        checks = []
        while len(rule) < CONDITIONS:
            found = count(where)
            before = found[True].pop(None)
            if not all(before):
                break
            best = max(found[True], key=lambda c: _gain(found[True][c], before))
            if _gain(found[True][best], before) <= 0:
                break
            rule.append(best)
            where = where & met(best)
            checks.append(found[False][best])
        worth = [(p - g) / (p + g) if p + g else -1.0 for p, g in checks]
        if not worth:
            break
        size = worth.index(max(worth)) + 1
        poor, good = checks[size - 1]
        if poor < LEAST_COVERED or poor < PRECISION * (poor + good):
            break
        rules.append(rule[:size])
        uncovered = uncovered & ~reduce(lambda a, b: a & b, map(met, rule[:size]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first limit or rule that a measured document fails, else NULL; 0 stands for the fixed limits."""
    chosen = F.when(base_failed(), 0)
    for number, rule in enumerate(rules, 1):
        chosen = chosen.when(reduce(lambda a, b: a & b, map(_holds, rule)), number)
    return chosen


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its id, counts, ``base_failed``, ``failed_rule`` and ``kept``.

    Texts are read once. Empty and NULL texts fail the fixed limits; repeated
    rows and repeated or NULL ids each keep their row.
    """
    plain = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    measured = written(measure(plain, "_text").drop("_text"), "quality-counts")
    rules = learn_rules(measured, labels, id_col)
    judged = measured.withColumns({"base_failed": base_failed(), "failed_rule": verdict(rules)})
    return judged.withColumn("kept", F.col("failed_rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the fixed limits and the learned rules, with their columns unchanged."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), F.col(id_col), F.col(text_col).alias("_text"))
    measured = written(measure(rows, "_text").drop("_text"), "quality-rows")
    return measured.where(verdict(learn_rules(measured, labels, id_col)).isNull()).select("_row.*")
