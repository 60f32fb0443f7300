"""Quality rules that compare a document's histograms with those of its language.

Two histograms describe a text: how its characters divide into classes, and how
often it uses the commonest words. The references are the same histograms over
all documents of a language. A text whose Jensen-Shannon distance to every
reference is large (lists, tables, shouting, chains of symbols, one phrase over
and over) is not ordinary prose. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored

# The commonest words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from or an have not they",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas plus ne se avec il ce",
    "es": "de la que el en y los se del las un por con no una su para es al lo como más o pero sus",
}
BLANK = r"[ \t-\r]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# In texts of fewer words chance alone gives larger distances, so their limit is higher.
STEADY_WORDS = 200
# How far above the mean distance of chance prose may lie, in standard deviations, and how rarely it has no common word.
CHANCE_DEVIATIONS = 3
RARE = 0.001
# Shorter texts say too little about their character classes and are not judged by them.
GUARD_CHARS = 400
MAX_WORD_DISTANCE = 0.26
MAX_CLASS_DISTANCE = 0.25
CLASSES = {"upper": r"\p{Lu}", "digit": r"\d", "stop": r"[.,;:!?]", "symbol": r"[#*$%&|<>]"}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value worked out once, also where use refers to it for every element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of WINDOW words that the text has more than once."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(runs: Column) -> Column:
        def among(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda r, k: (
                r["run"].eqNullSafe(F.get(ordered, k + 1)["run"])
                | ((k > 0) & r["run"].eqNullSafe(F.get(ordered, F.greatest(k - 1, F.lit(0)))["run"]))))
            return _let(F.array_sort(F.transform(twice, lambda r: r["at"])), covered)

        placed = F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(F.array_sort(placed), among)).otherwise(0)

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda k: F.xxhash64(*[F.get(hashes, k + i) for i in range(WINDOW)]))

    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(runs(hashes), repeats))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def _repeated_lines(text: Column) -> Column:
    """How many lines with a word in them equal an earlier line."""
    return _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _divergence(p: Column, q: Column) -> Column:
    """What one bin adds to twice the Jensen-Shannon divergence in bits, less q for a bin that p has."""
    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)

    return part(p) + part(q) - q


def _distance(total: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), (total + 1) / 2))


def _chance(shares: list[float], n: int) -> float:
    """The largest squared distance that n words drawn with these shares are likely to have from them."""
    q = np.array([s for s in [*shares, 1 - sum(shares)] if 0 < s < 1])[:, None]
    k = np.arange(n + 1)
    ways = np.array([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in k])
    likely = np.exp(ways + k * np.log(q) + (n - k) * np.log1p(-q))
    p = k / n
    own = np.where(k > 0, p * np.log2(np.maximum(2 * p, 1e-300) / (p + q)), 0.0)
    terms = (own + q * np.log2(2 * q / (p + q))) / 2
    mean = (likely * terms).sum(1)
    return float(mean.sum() + CHANCE_DEVIATIONS * math.sqrt(((likely * terms**2).sum(1) - mean**2).sum()))


def _word_limits(references: list[list[float]]) -> tuple[list[float], int]:
    """The distance limit for texts of 0 to STEADY_WORDS words, and from how many words on prose has a common word."""
    if not references:
        return [MAX_WORD_DISTANCE] * (STEADY_WORDS + 1), STEADY_WORDS
    more = [max(_chance(shares, n) - _chance(shares, STEADY_WORDS) for shares in references) for n in range(1, STEADY_WORDS + 1)]
    limits = [math.sqrt(MAX_WORD_DISTANCE**2 + max(0.0, x)) for x in more]
    silent = max(math.log(RARE) / math.log1p(-min(sum(shares), 0.999)) for shares in references)
    return [limits[0], *limits], min(STEADY_WORDS, math.ceil(silent))


def text_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every row of docs (doc_id, text, lang), with the class counts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text.alias("text"))
    rows = rows.withColumn("words", F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), BLANK))
    rows = rows.withColumn("words", F.when(F.get("words", F.lit(0)) == "", F.array().cast("array<string>")).otherwise(F.col("words")))
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("n_chars"),
        *[F.regexp_count("text", F.lit(pattern)).cast("long").alias(f"n_{name}s") for name, pattern in CLASSES.items()],
        _repeated_lines(F.col("text")).alias("n_dup_lines"), _repeated_words(F.col("words")).alias("n_repeat_words"))


def _word_distances(docs: DataFrame) -> tuple[DataFrame, list[list[float]]]:
    """doc_id and the distance of its common-word histogram to the nearest language reference; and the references."""
    spark = docs.sparkSession
    known = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    common = F.broadcast(spark.range(1).select(F.explode(F.array(*map(F.lit, known))).alias("word")))
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                        F.split(F.col("text").cast("string"), BLANK).alias("words"))
    words = words.select("doc_id", "lang", F.size("words").alias("size"), F.explode("words").alias("word"))
    counts = stored(words.join(common, "word").groupBy("doc_id", "lang", "size", "word").agg(F.count("*").alias("n")))

    totals = docs.select(F.col("lang").cast("string").alias("lang"), F.size(F.split(F.col("text").cast("string"), BLANK)).alias("size"))
    totals = {r.lang: r.size for r in totals.filter(F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(F.sum("size").alias("size")).collect()}
    found = counts.filter(F.col("lang").isin(*totals)).groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()
    share = {(r.lang, r.word): r.n / totals[r.lang] for r in found}
    if not share:
        return counts.select("doc_id", F.lit(0.0).alias("word_distance")).limit(0), []
    languages = sorted({lang for lang, _ in share})
    table = F.broadcast(spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(w).alias("word"), *[F.lit(float(share.get((lang, w), 0.0))).alias(f"in_{lang}") for lang in languages])
        for w in known]))))
    p = F.col("n") / F.col("size")
    sums = counts.join(table, "word").groupBy("doc_id").agg(
        F.sum(p).alias("p"), *[F.sum(_divergence(p, F.col(f"in_{lang}"))).alias(f"in_{lang}") for lang in languages])
    other = F.greatest(F.lit(0.0), 1 - F.col("p"))
    distances = [_distance(F.col(f"in_{lang}") + _divergence(other, F.lit(1 - sum(v for (x, _), v in share.items() if x == lang))))
                 for lang in languages]
    references = [[v for (x, _), v in share.items() if x == lang] for lang in languages]
    return sums.select("doc_id", (F.least(*distances) if len(distances) > 1 else distances[0]).alias("word_distance")), references


def _class_distance(counts: DataFrame) -> DataFrame:
    """counts with class_distance, the distance of the character classes to the nearest language reference."""
    names = [f"n_{name}s" for name in CLASSES]
    sums = counts.filter(F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(
        *[F.sum(c).alias(c) for c in names], F.sum("word_chars").alias("word_chars"), F.sum("n_chars").alias("n_chars")).collect()

    def shares(row, number):
        total = number(row, "n_chars")
        parts = [number(row, c) / total for c in names] + [(total - number(row, "word_chars")) / total]
        return [*parts, 1 - sum(parts[1:], parts[0])]

    own = shares(None, lambda _, c: F.greatest(F.col(c), F.lit(1)).cast("double") if c == "n_chars" else F.col(c).cast("double"))
    distances = []
    for row in sums:
        if row.n_chars:
            terms = [_divergence(p, F.lit(float(q))) for p, q in zip(own, shares(row, lambda r, c: r[c]), strict=True)]
            distances.append(_distance(sum(terms[1:], terms[0])))
    nearest = F.lit(0.0) if not distances else distances[0] if len(distances) == 1 else F.least(*distances)
    return counts.withColumn("class_distance", nearest)


def judge_distributions(docs: DataFrame) -> DataFrame:
    """Quality verdict for every row of docs (doc_id, text, lang).

    base_failed: fewer than MIN_WORDS words, or over MAX_REPEAT_PERCENT percent of
    them in repeated runs. Of the others, `kept` is false if either distance to the nearest
    reference is over its limit. The limit for words is higher for short texts, by
    what chance adds at their length; classes are judged from GUARD_CHARS on. Null text
    counts as empty. Texts in languages without a word list are compared with the
    references there are. Rows that repeat a doc_id share their word distance.
    """
    counts = stored(text_counts(docs))
    words, references = _word_distances(docs)
    limits, silent = _word_limits(references)
    judged = _class_distance(counts).join(words, "doc_id", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    limit = F.get(F.array(*map(F.lit, limits)), F.least("n_words", F.lit(STEADY_WORDS)).cast("int"))
    # A text without any common word has no distance.
    far = F.when(F.col("word_distance").isNull(), F.col("n_words") >= silent).otherwise(F.col("word_distance") > limit)
    odd = (F.col("n_chars") >= GUARD_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~(failed | far | odd))
