"""Small tables of odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

FILLER = "river stone window paper garden silver morning table letter bridge candle forest market winter summer pencil"


def sentence(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(FILLER.split()) + str(chosen.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Repeated rows and ids, NULLs in every column, an empty and a long text, and a column that operators also use."""
    rows = [
        (1, sentence(1, 60), "x"),
        (1, sentence(1, 60), "x"),
        (1, sentence(2, 60), None),
        (2, None, "x"),
        (None, sentence(3, 60), "x"),
        (None, None, None),
        (3, "", "x"),
        (4, " \t\n\x0b\f\r ", "x"),
        (5, "Été — 漢字 😀 naïve line\x00end\x1c.", "x"),
        (6, sentence(6, 30_000), "x"),
        (7, sentence(1, 59) + " changed", "x"),
        (8, "One\n\nOne\n" + sentence(8, 12) + "\n" + sentence(8, 12).upper(), "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, n_tokens string")
