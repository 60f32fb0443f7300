"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stockflow.llm import spelling
from tests.llm.rows import ODD, documents


def is_near(a: str, b: str) -> bool:
    """Whether one letter was replaced, added or removed."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def all_pairs(counts: Counter) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if is_near(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if words[x] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def grouped(spark, counts: Counter) -> dict:
    runs = spark.createDataFrame([(w, "x", 0) for w in counts.elements()], "word string, near string, n int")
    rows = spelling.group_spellings(runs).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("group_words", [4096, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    rng = random.Random(group_words)
    counts = Counter({"zzzzzzz": 2000, "zzzzzzzz": 150, "zzzzzzzy": 20, "yzzzzzzy": 2, "ünïcödé": 40, "ünïcöde": 3})
    for _ in range(120):
        word = "".join(rng.choices("abé", k=rng.randint(6, 11)))
        counts[word] += rng.choice([1, 2, 3, 30, 400])
        at = rng.randrange(len(word))
        counts[word[:at] + rng.choice(["", "a", "bé"]) + word[at + rng.randint(0, 1):]] += 2
    assert grouped(spark, counts) == all_pairs(counts)
    assert grouped(spark, counts)["yzzzzzzy"][:2] == ("zzzzzzzy", "zzzzzzz")


def test_runs_of_letters(spark):
    docs = documents(spark, ["Größe ÄRGER don't x2y", "Ωmega Été×", *ODD])
    rows = spelling.word_runs(docs).filter("doc_id < 2").collect()
    assert sorted((r.doc_id, r.word) for r in rows if r.doc_id == 0) == [
        (0, w) for w in sorted(["größe", "Ärger", "don", "t", "x", "y"])]
    assert {"mega", "Été×"} <= {r.word for r in rows}
    assert [(r.word, r.n) for r in spelling.group_spellings(spelling.word_runs(docs)).collect()] == [("cödéünï", 2)]
    long = documents(spark, ["x" * 5_000, "x" * 5_001 + " " + "x" * 5_000, "x" * 5_001])
    assert [r.n_near for r in spelling.group_spellings(spelling.word_runs(long)).collect()] == [1, 1]
    assert spelling.group_spellings(spelling.word_runs(documents(spark, []))).count() == 0
