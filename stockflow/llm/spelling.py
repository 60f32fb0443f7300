"""Groups words that differ by one letter, so that rare misspellings find their usual form.

Two words one letter apart share all letters before the difference and all behind
it. Words are therefore grouped by a place where the difference may lie and the letters
around it, and each group gets an index with a bitset for every letter at every
position. A word is looked up by walking its letters once: three bitsets hold the
candidates without a difference so far, with one replaced letter, and with one letter
more, which are compared one position later.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored, texts_of
from stockflow.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH = 7
LEAST_USES = 2
FORM_RATIO = 10      # how much more frequent the usual form is
GROUP_WORDS = 4096   # larger groups are split further
_GROUP = ["base", "low", "high", "before", "behind"]


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the texts; only A-Z are lower-cased."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})")))
    return texts_of(docs).select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def _halved(places: DataFrame) -> DataFrame:
    """Each word once for either half of the positions where its difference may lie."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    return places.withColumn("half", F.explode(halves)).select("word", "n", "longer", "base", "half.*")


def _places(words: DataFrame) -> DataFrame:
    """Rows of a group share `base`, `low`, `high` and the letters before and behind.

    `base` is the length of the shorter word of a pair; every word is listed for its own
    length and, as the longer one, for one letter less. Groups of more than
    GROUP_WORDS are halved until they aren't, or one position is left, where
    the alphabet bounds them.
    """
    length = F.length("word")
    roles = F.array(*[F.struct(F.lit(bool(more)).alias("longer"), (length - more).alias("base")) for more in (0, 1)])
    todo = words.select("word", "n", F.inline(roles)).filter(F.col("base") >= LEAST_LENGTH)
    todo = _halved(todo.select("*", F.lit(0).alias("low"), F.col("base").alias("high")))
    done = []
    while True:
        todo = todo.withColumn("before", F.expr("left(word, low)")).withColumn("behind", F.expr("right(word, base - high)"))
        todo = stored(todo)
        large = todo.groupBy(*_GROUP).count().filter((F.col("count") > GROUP_WORDS) & (F.col("high") - F.col("low") > 1)).drop("count")
        if large.isEmpty():
            return functools.reduce(DataFrame.unionByName, done, todo)
        large = stored(large)
        done.append(todo.join(large, _GROUP, "left_anti"))
        todo = _halved(todo.join(large, _GROUP, "left_semi"))


def _members(bits: int):
    while bits:
        last = bits & -bits
        yield last.bit_length() - 1
        bits ^= last


def near_pairs(words: list[str], longer: list[bool], base: int, low: int, high: int):
    """Pairs (i, j) of a group, i of `base` letters, whose first difference lies from low to before high.

    A letter added at the very end counts for the place that ends there.
    """
    index: dict[tuple[int, str], int] = defaultdict(int)
    long = 0
    for k, word in enumerate(words):
        long |= longer[k] << k
        for at in range(low, high + longer[k]):
            index[at, word[at]] |= 1 << k
    every = (1 << len(words)) - 1
    for k, word in enumerate(words):
        if longer[k]:
            continue
        equal, replaced, added = every, 0, 0
        for at in range(low, high):
            here = index[at, word[at]]
            differs = equal & ~here
            replaced = replaced & here | differs & ~long
            added = (added | differs & long) & index.get((at + 1, word[at]), 0)
            equal &= here
        if high == base:
            added |= equal & long
        for other in _members(replaced | added):
            yield k, other


def _neighbours(batches):
    rows = itertools.chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in [*_GROUP, "word", "n", "longer"]), strict=True) for batch in batches)
    found: list[tuple[str, str, int]] = []

    def batch():
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
                                          names=["word", "near", "near_n"])

    for (base, low, high, *_), group in itertools.groupby(rows, key=lambda row: row[:5]):
        members = [row[5:] for row in group]
        if len(members) < 2:
            continue
        words, counts, longer = zip(*members, strict=True)
        for i, j in near_pairs(words, longer, base, low, high):
            found.append((words[i], words[j], counts[j]))
            if longer[j]:
                found.append((words[j], words[i], counts[i]))
        if len(found) > 50_000:
            yield batch()
            found.clear()
    yield batch()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: where following the forms ends.

    Forms are always more frequent, so there are no circles; every pass doubles the steps taken.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        steps = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(steps, "root", "left"))
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return links


def group_spellings(runs: DataFrame) -> DataFrame:
    """Words with their usual forms, from a table with a row per occurrence (word).

    Words of at least LEAST_LENGTH letters that occur LEAST_USES times are compared. The form
    of a word is the most frequent word that has one letter more, less or replaced
    (of equals the first by code point), if that is FORM_RATIO times as frequent;
    `root` is the form at the end of such a chain, or the word itself. Returns word, form,
    root, n, n_near and form_n. Null words are ignored; an empty table gives no rows.
    """
    ship_package(runs.sparkSession)
    words = runs.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(words.filter(F.col("n") >= LEAST_USES))
    groups = _places(words).repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    near = groups.mapInArrow(_neighbours, "word string, near string, near_n long").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    best_n = -F.col("best.n")
    is_form = best_n >= FORM_RATIO * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, best_n).alias("form_n")))
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
