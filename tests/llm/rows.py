"""Small documents made up for the tests, with the odd cases every operator must take."""

from __future__ import annotations

import random

WORDS = ("alpha beta gamma delta river stone cloud train garden window paper yellow seven market "
         "evening morning winter bridge letter number simple quiet travel").split()

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, target int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Documents of two sources and none, with NULLs, empty and very long texts, exact and near
    copies, a repeated row, and columns named like those that operators add."""
    long = prose(1, 30_000)
    texts = [prose(i, 20 + 7 * i) for i in range(2, 30)]
    texts += [texts[3], texts[3] + " tail", None, "", " \t\n  ", "one", "\x0b\x0c", long, "ÄÖ ß 漢字 é"]
    rows = [
        (i, t, None if i % 7 == 0 else "en", (None, "a", "b", "a")[i % 4], len(t or ""), "x", i)
        for i, t in enumerate(texts)
    ]
    return [*rows, rows[5]]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
