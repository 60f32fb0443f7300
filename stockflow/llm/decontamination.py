"""Benchmark decontamination with spaced seeds.

A fixed mask picks some of the words in a window and ignores the others, so two
passages that differ at ignored places still share a seed. Seeds of the
benchmark meet those of the training texts in a hash lookup; around each hit
the two passages are laid side by side and compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import texts_of
from stockflow.llm.words import mixed, portions, spans, word_hashes
from stockflow.session import ship_package

# 1: the word counts, 0: any word will do.
MASKS = ("11101011", "1101001011", "110010100111")
MIN_SCORE = 12
MISMATCH = 2
# A copy of a whole item counts from this share of equal words on, however short the item is.
WHOLE_SHARE = 0.8
BLOCK_BYTES = 32 << 20
OVERLAP_SCHEMA = "item_id long, start long, n_words long, n_equal long"


@dataclass
class SeedIndex:
    """The seeds of one block of benchmark texts, sorted for lookup."""

    ids: list
    offsets: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, block: pa.Table) -> SeedIndex:
        offsets, words = word_hashes(block.column("text").combine_chunks())
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        found = [(values, owner[at], at - offsets[owner[at]]) for at, values in _seeds(offsets, words)]
        seeds, items, places = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(seeds, kind="stable")
        present = np.zeros(1 << 22, bool)
        present[seeds >> np.uint64(42)] = True
        return cls(block.column("item_id").to_pylist(), offsets, words, seeds[order], items[order], places[order], present)

    def overlaps(self, texts: pa.Array) -> Iterator[tuple[int, object, int, int, int]]:
        """(text number, item id, first word, words, equal words) of each verified overlap."""
        offsets, words = word_hashes(texts)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        hits = []
        for at, values in _seeds(offsets, words):
            likely = self.present[values >> np.uint64(42)]
            at, values = at[likely], values[likely]
            low = np.searchsorted(self.seeds, values, side="left")
            count = np.searchsorted(self.seeds, values, side="right") - low
            at, slot = np.repeat(at, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            hits.append(np.stack([owner[at], self.items[slot], at - self.places[slot]], axis=1))
        for text, item, shift in np.unique(np.concatenate(hits), axis=0):
            start, end = self.offsets[item], self.offsets[item + 1]
            first = max(shift, offsets[text])
            last = min(shift + end - start, offsets[text + 1])
            equal = words[first:last] == self.words[start + first - shift:start + last - shift]
            total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
            gain = total - np.minimum.accumulate(total)
            stop = int(gain.argmax())
            if gain[stop] >= MIN_SCORE:
                begin = int(total[:stop].argmin())
                yield (int(text), self.ids[item], int(first + begin - offsets[text]), stop - begin,
                       int(equal[begin:stop].sum()))
            elif last - first == end - start and equal.sum() >= WHOLE_SHARE * len(equal):
                yield int(text), self.ids[item], int(first - offsets[text]), len(equal), int(equal.sum())


def _seeds(offsets: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for number, mask in enumerate(MASKS):
        values, ends = spans(offsets, words, tuple(k for k, pick in enumerate(mask) if pick == "1"))
        at = np.flatnonzero(np.arange(len(words)) + len(mask) <= ends)
        yield at, mixed(values[at] + np.uint64(number))


def _blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Seed indexes of the benchmark, each over about BLOCK_BYTES of text.

    An index is sent to every executor, so its size is what is bounded; a larger
    benchmark takes more passes over the documents.
    """
    texts = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("item_id IS NOT NULL AND text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES)
    for k in range(n):
        yield SeedIndex.build(texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow())


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that documents (doc_id, text) share with benchmark items (item_id, text).

    One row per document row and shared passage: doc_id, item_id, the passage's
    first word in the document, its length and how many of its words are equal.
    A passage counts if equal words less twice the differing ones reach
    MIN_SCORE, or if it is a whole item with WHOLE_SHARE of its words equal. Null and
    empty texts, and items with fewer words than the shortest mask, share nothing;
    repeated document rows are each reported.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = f"doc_id long, {OVERLAP_SCHEMA}"
    found = spark.createDataFrame([], schema)
    for index in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            for part in portions(batches):
                ids, rows = part.column("doc_id"), list(shared.value.overlaps(part.column("text")))
                names = ("item_id", "start", "n_words", "n_equal")
                columns = [ids.take(pa.array([r[0] for r in rows], pa.int64()))]
                columns += [pa.array([r[k] for r in rows], pa.int64()) for k in range(1, 5)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *names])

        found = found.unionByName(texts_of(docs).mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept.

    The documents are filtered where they are read: nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    for index in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for part in portions(batches):
                keep = np.ones(part.num_rows, bool)
                keep[[row[0] for row in shared.value.overlaps(part.column("text"))]] = False
                yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
