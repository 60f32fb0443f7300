"""Passages that repeat across documents, found by sliding over sentences.

Every run of a few consecutive sentences is hashed. A run that stands in an
earlier document too, or earlier in the same one, marks its sentences for removal,
so of a passage that many documents share only the first occurrence stays.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored, texts_of
from stockflow.llm.words import mixed, portions
from stockflow.session import ship_package

RUN_SENTENCES = 3
RUN_WORDS = 12
LONG_SENTENCE_WORDS = 12
CUT_WINDOW = 8
_BASE = 0x9E3779B97F4A7C15
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*\s*")
_WORD = re.compile(r"\s*\S+\s*")


def sentences(text: str) -> list[str]:
    """Split text into sentences that together are the text.

    A sentence of more than LONG_SENTENCE_WORDS words is also cut after each word
    whose hash is the least of some CUT_WINDOW words in a row. So a passage is cut alike
    wherever it begins, and any 50 words hold a whole span.
    """
    found = []
    for sentence in _SENTENCE.findall(text)[:-1]:
        words = _WORD.findall(sentence)
        if len(words) <= LONG_SENTENCE_WORDS:
            found.append(sentence)
            continue
        # The place in the lower bits makes equal words differ: the last of them is the least.
        values = [(value << 32) - k for k, value in enumerate(map(_hash, sentence.lower().split()))]
        least = set(map(min, *(values[k:] for k in range(CUT_WINDOW))))
        cuts = [k for k, value in enumerate(values, 1) if value in least]
        found += ["".join(words[i:j]) for i, j in itertools.pairwise([0, *cuts, len(words)]) if i < j]
    return found


@functools.lru_cache(maxsize=1 << 17)
def _hash(word: str) -> int:
    return zlib.crc32(word.encode())


def _runs(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Text number, first sentence, length and hash of every run, and whether the text had it before."""
    hashes, words, counts = [], [], []
    for text in texts:
        split = [" ".join(s) for s in map(str.split, map(str.lower, sentences(text or "")))]
        hashes += map(xxhash.xxh3_64_intdigest, split)
        words += [s.count(" ") + 1 if s else 0 for s in split]
        counts.append(len(split))
    n = len(hashes)
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    owner = np.repeat(np.arange(len(texts)), counts)
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at = np.arange(n)
    stop = np.maximum(at + RUN_SENTENCES, np.searchsorted(before, before[:-1] + RUN_WORDS))
    end = offsets[owner + 1]
    short = (at == offsets[owner]) & (stop > end) & (before[end] - before[at] >= RUN_WORDS)
    stop = np.where(short, end, stop)
    power = np.full(n + 1, _BASE, np.uint64)
    inverse = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    power[0] = inverse[0] = 1
    power, inverse = np.multiply.accumulate(power), np.multiply.accumulate(inverse)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(np.array(hashes, np.uint64)) * power[:n], dtype=np.uint64)])
    at = np.flatnonzero(stop <= end)
    stop, owner = stop[at], owner[at]
    value = mixed((total[stop] - total[at]) * inverse[at] + (stop - at).astype(np.uint64))
    order = np.lexsort((at, value, owner))
    again = np.zeros(len(at), bool)
    again[order[1:]] = (owner[order[1:]] == owner[order[:-1]]) & (value[order[1:]] == value[order[:-1]])
    return owner, at - offsets[owner], stop - at, value, again


def _spans(batches):
    for part in portions(batches):
        owner, at, n, value, again = _runs(part.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(owner)), pa.array(at, pa.int32()), pa.array(n, pa.int32()),
             pa.array(value.view(np.int64)), pa.array(again)], names=["doc_id", "at", "n", "span", "again"])


def _without(batches):
    for part in portions(batches):
        kept, counts, removed = [], [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
            split = sentences(text or "")
            counts.append(len(split))
            gone = {k for at, n in spans or () for k in range(at, at + n)}
            removed.append(len(gone))
            kept.append("".join(s for k, s in enumerate(split) if k not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the sentences of any repeated span but its first.

    A span is RUN_SENTENCES consecutive sentences, more where they have fewer than
    RUN_WORDS words; sentences compare without regard to case and white space.
    The first occurrence is the one in the least doc_id, and there the earliest. A
    text with enough words but fewer sentences is one span; shorter texts stay as
    they are. Returns doc_id, text, n_sentences and n_removed for every row;
    null text stays null. Rows that repeat a doc_id are the same document, and
    rows without one are not changed by others.
    """
    ship_package(docs.sparkSession)
    texts = texts_of(docs)
    spans = stored(texts.mapInArrow(_spans, "doc_id long, at int, n int, span long, again boolean"))
    repeated = spans.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = spans.filter("NOT again").join(repeated, "span").filter("doc_id > first").select("doc_id", "at", "n")
    later = later.unionByName(spans.filter("again").select("doc_id", "at", "n"))
    gone = later.groupBy("doc_id").agg(F.collect_set(F.array("at", "n")).alias("spans"))
    return texts.join(gone, "doc_id", "left").mapInArrow(_without, "doc_id long, text string, n_sentences long, n_removed long")
