"""Small documents for the text operators: copies, near copies and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard string, row string"


def sentence(words: int, seed: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: two languages of different letters, near copies of one text, and rows with nulls, ties and repeats."""
    base = sentence(120, 1)
    made = [(i, sentence(60 + i, i), "aa", f"s{i % 3}") for i in range(40)]
    made += [(100 + i, sentence(60 + i, i, "rstuvwxy"), "bb", None if i % 2 else "s1") for i in range(40)]
    made += [(200 + i, base + " " + sentence(i, 900 + i), "aa", "s0") for i in range(12)]
    made += [(300, base, "aa", "s0"), (301, base.upper(), None, "s2"), (302, None, None, None), (303, "", "aa", "s0"),
             (304, " \n\t ", "aa", "s0"), (305, "one two", "aa", "s1"), (306, "One  TWO", "aa", "s1"), (307, "1 2 3 #", "bb", "s1"),
             (308, sentence(30_000, 5), "aa", "s2"), (309, "日本語 ▁ \x00 <|endoftext|>", "bb", "s2"),
             (310, base, "aa", "s0"), (310, base, "aa", "s0"), (311, sentence(70, 71), "aa", "s0"), (311, sentence(70, 72), "aa", "s0"),
             (None, sentence(80, 73), "aa", "s0")]
    return made


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
