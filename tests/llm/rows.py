"""Small documents that the tests build, odd ones included."""

from __future__ import annotations

import random

# Columns that clash with names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, class_id long, first long, words string"


def documents(spark, texts, lang="en"):
    """Documents numbered from 0; an item may also be (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, None, None, "x", 1, 2, "y") for i, t in rows], SCHEMA)


def prose(seed: int, n: int = 120) -> str:
    """Invented words in sentences of eight, with a line break after every third."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 8))) for _ in range(n)]
    text = ""
    for k, word in enumerate(words, 1):
        text += word + (" " if k % 8 else ".\n" if k % 24 == 0 else ". ")
    return text.strip()


ODD = [None, "", " \n\t ", "!!! ???", "one", (None, "a row without an id"), (3, "!!! ???"), "\n\n", "ünï cödé" * 3, "x" * 50_000]
