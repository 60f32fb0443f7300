"""Near-duplicate documents by ProbMinHash signatures.

A text is a set of five-word shingles, weighted by how often each occurs. The
elements of a signature are the winners of a race: every shingle sends out
arrivals at a rate equal to its weight, each to a random place of the
signature, and a place keeps the first to arrive. Two texts agree at a place
with the probability Jaccard similarity of their shingles. Runs of places
(bands) bring likely pairs together, which are then compared exactly.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.tables import stored, texts_of
from stockflow.llm.words import mixed, portions, shingles, word_hashes
from stockflow.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
PAIRS_PER_MEMBER = 5
# Similar texts share at least this part of the sum of their shingle counts.
SHARED_PART = SIMILARITY / (1 + SIMILARITY)
# Words of 64 bits in the bitmap of a text's shingles.
BITMAP = ["bits0", "bits1", "bits2", "bits3"]
ROUNDING = 1e-6


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight (1 + ln count) of the distinct shingles of every text."""
    owner, values = shingles(*word_hashes(texts), SHINGLE_WORDS)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(values)))
    return owner[first], values[first], 1 + np.log(counts)


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, places: int) -> np.ndarray:
    """ProbMinHash signatures (n x places) of weighted sets.

    Arrivals of an element follow a Poisson process seeded by the element. It
    drops out once its last arrival is later than every place's best, since no
    later one can win.
    """
    best = np.full(n * places, np.inf)
    winner = np.zeros(n * places, np.uint64)
    clock = np.zeros(len(elements))
    for turn in itertools.count(1):
        if not len(elements):
            return winner.reshape(n, places)
        drawn = mixed(elements + np.uint64(turn * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
        clock = clock - np.log(((drawn >> np.uint64(16)).astype(np.float64) + 1) / 2.0**48) / weights
        place = owner * places + (mixed(drawn) % np.uint64(places)).astype(np.int64)
        np.minimum.at(best, place, clock)
        won = best[place] == clock
        winner[place[won]] = elements[won]
        left = clock <= best.reshape(n, places).max(axis=1)[owner]
        owner, elements, weights, clock = owner[left], elements[left], weights[left], clock[left]


def _sketch(batches):
    """Per text: a key of its word sequence and a key per band; both null without words."""
    for part in portions(batches):
        texts, n = part.column("text"), part.num_rows
        owner, values, weights = weighted_shingles(texts)
        winners = signatures(owner, values, weights, n, BANDS * BAND_ROWS)
        keys = np.zeros((n, BANDS), np.uint64)
        for k in range(BAND_ROWS):
            keys = mixed(keys * np.uint64(31) + winners[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
        worded = np.zeros(n, bool)
        worded[owner] = True
        content = np.zeros(n, np.uint64)
        np.add.at(content, owner, mixed(values))
        bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(content.view(np.int64), mask=~worded), bands], names=["doc_id", "content", "bands"])


def bitmaps(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Bitmaps (n x len(BITMAP)) of sets: every element flips one bit.

    Elements that two sets share flip the same bits, so at most as many bits of
    their bitmaps differ as there are elements in only one of them.
    """
    bits = np.zeros(n * len(BITMAP), np.uint64)
    drawn = mixed(values.astype(np.uint64))
    word = (drawn >> np.uint64(32)) % np.uint64(len(BITMAP))
    np.bitwise_xor.at(bits, owner * len(BITMAP) + word.astype(np.int64), np.uint64(1) << (drawn >> np.uint64(58)))
    return bits.reshape(n, len(BITMAP))


def _shingle_sets(batches):
    for part in portions(batches):
        owner, values, _ = weighted_shingles(part.column("text"))
        values = values.astype(np.uint32)
        offsets = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
        bits = bitmaps(owner, values, part.num_rows).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int32))), *map(pa.array, bits.T.copy())],
            names=["doc_id", "shingles", *BITMAP])


def _jaccard(a: Column, b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have the similarity asked for."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    met = pairs.join(right, "b").join(left, "a")
    return met.filter(_jaccard(F.col("sa"), F.col("sb")) >= SIMILARITY).select("a", "b")


def _several_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the buckets that hold several classes, with their class."""
    member = members.join(classes, "doc_id")
    mixed_ones = member.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    return member.join(mixed_ones.select("bucket"), "bucket")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """Buckets of texts by their rarest shingles: bucket, doc_id, n, rest, leads.

    With the shingles of each text ordered from rare to common, a pair shares none
    before the first that it shares, so the `rest` from there on must be enough for
    the similarity: SIMILARITY of a text's own n, and more for the shorter of the
    two, which is said to lead. A text that doesn't lead needs enough of them for the
    shortest one that does. Texts with too many shingles of their own get no
    bucket, however many others share a passage with them.
    """
    items = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("bucket"))
    counts = items.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
    found = items.join(counts, "bucket").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("texts", "bucket"))).alias("found"))
    ranked = found.select("doc_id", "n", F.size("found").alias("size"), F.posexplode(F.col("found")["bucket"]).alias("place", "bucket"))
    ranked = ranked.select("bucket", "doc_id", "n", (F.col("size") - F.col("place")).alias("rest"))
    ranked = stored(ranked.filter(F.col("rest") >= F.col("n") * SIMILARITY - ROUNDING).withColumn(
        "leads", F.col("rest") >= F.col("n") * 2 * SHARED_PART - ROUNDING))
    shortest = ranked.filter("leads").groupBy("bucket").agg(F.min("n").alias("shortest"))
    met = ranked.join(shortest, "bucket").filter(F.col("rest") >= (F.col("n") + F.col("shortest")) * SHARED_PART - ROUNDING)
    return met.drop("shortest")


def _unmet(members: DataFrame, classes: DataFrame, led: float) -> DataFrame:
    """Members that may have a partner of another class, without those that have met all others.

    About `led` members of each bucket have; their hash gives them their rank.
    """
    member = _several_classes(members, classes)
    sizes = member.groupBy("bucket").agg(F.count_if("leads").alias("size")).filter("size > 0")
    share = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(7)), 33) / F.lit(float(1 << 31))
    member = member.join(sizes, "bucket").withColumn("rank", share * F.col("size")).drop("size")
    return member.filter(~F.col("leads") | (F.col("rank") >= led))


def _pairs_to_test(unmet: DataFrame, leading: float) -> DataFrame:
    """Pairs (a, b) of about `leading` members of each bucket with its members of other classes.

    Pairs whose bitmaps differ in more bits than similar texts have shingles apart are left out.
    """
    leaders = unmet.filter(F.col("leads") & (F.col("rank") < leading)).select(
        "bucket", F.col("doc_id").alias("a"), F.col("class").alias("other"), F.col("n").alias("na"), F.col("rest").alias("ra"),
        *[F.col(c).alias(f"{c}a") for c in BITMAP])
    both = F.col("n") + F.col("na")
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}a"))) for c in BITMAP)
    met = unmet.join(leaders, "bucket").filter(F.col("class") != F.col("other"))
    met = met.filter(F.least("rest", "ra") >= both * SHARED_PART - ROUNDING)
    met = met.filter(apart <= both * (1 - 2 * SHARED_PART) + ROUNDING)
    return met.select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()


def _pairs_left(unmet: DataFrame) -> float:
    """How many pairs of different classes are left in the buckets."""
    per_class = unmet.groupBy("bucket", "class").agg(
        F.count("*").cast("double").alias("n"), F.count_if("leads").cast("double").alias("leads"))
    per_bucket = per_class.groupBy("bucket").agg((F.sum("n") * F.sum("leads") - F.sum(F.col("n") * F.col("leads"))).alias("pairs"))
    return per_bucket.agg(F.sum("pairs")).first()[0] or 0.0


def _merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (doc_id, class) after joining those that a link (a, b) connects."""
    if links.isEmpty():
        return classes
    ends = links.join(classes.select(F.col("doc_id").alias("a"), F.col("class").alias("ca")), "a")
    ends = ends.join(classes.select(F.col("doc_id").alias("b"), F.col("class").alias("cb")), "b")
    roots = connected_components(ends.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    merged = classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
    return stored(merged.select("doc_id", F.coalesce("root", "class").alias("class")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, class_id, is_copy.

    A class is a connected component of the pairs with Jaccard similarity of
    SIMILARITY or more over five-word shingles; class_id is its least doc_id.
    is_copy marks texts with the same words as an earlier document. Texts of
    fewer than five words are one shingle. Null texts and texts without words are
    classes of their own.

    Texts with the same words are merged first. In each bucket of a band, one
    leader is compared with all members, which puts a large group of copies into
    one class. Texts that still share a bucket with another class meet again by
    their rarest shingles. There, more leaders follow while many pairs of different
    classes are left, then those pairs are all compared, so no link is missed.
    """
    ship_package(docs.sparkSession)
    texts = texts_of(docs)
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, content long, bands array<long>"))
    firsts = stored(sketches.filter("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first")))

    banded = sketches.join(firsts, "content").filter("doc_id = first").select("doc_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    members = stored(banded.join(shared, "bucket").select("bucket", "doc_id", "low").distinct())
    wanted = stored(members.select("doc_id").distinct())
    sets = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(
        _shingle_sets, "doc_id long, shingles array<int>, " + ", ".join(f"{c} long" for c in BITMAP))
                       .dropDuplicates(["doc_id"]))

    classes = wanted.withColumn("class", F.col("doc_id"))
    pairs = members.filter("low < doc_id").select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct()
    classes = _merge_classes(classes, stored(_similar(pairs, sets)))

    unsettled = _several_classes(members, classes).select("doc_id").distinct()
    members = stored(_rare_shingles(sets.join(unsettled, "doc_id", "left_semi")).join(sets.select("doc_id", *BITMAP), "doc_id"))
    led, leading = 0.0, 4.0
    while led < math.inf:
        unmet = stored(_unmet(members, classes, led))
        left = _pairs_left(unmet)
        if not left:
            break
        # Once few pairs are left for the number of members, all of them are compared.
        if left <= PAIRS_PER_MEMBER * members.count():
            leading = math.inf
        classes = _merge_classes(classes, stored(_similar(_pairs_to_test(unmet, leading), sets)))
        led, leading = leading, leading * 16
    merged = firsts.join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
    merged = merged.select("content", "first", F.coalesce("class", "first").alias("class_id"))
    return sketches.select("doc_id", "content").join(merged, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce(F.col("doc_id") != F.col("first"), F.lit(False)).alias("is_copy"))


def keep_first_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id; all columns kept.

    Rows without a doc_id stay, and rows that repeat one are the same document.
    """
    others = near_duplicate_classes(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
