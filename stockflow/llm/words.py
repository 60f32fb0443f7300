"""Words of whole texts as arrays of hashes, one Arrow batch at a time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PORTION_BYTES = 1 << 20
_MARKS = re.compile(r"[\W_]+")


def portions(batches: Iterable[pa.RecordBatch], column: str = "text",
             limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most `limit` bytes of text, or one row.

    The arrays that a part needs are several times its text, so this bounds a
    task's memory whatever the length of the documents.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def plain(run: str) -> str:
    """A run of characters as a word: lower case, letters and digits only."""
    run = run.lower()
    return run if run.isalnum() else _MARKS.sub("", run)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Offsets and codes of the words of every text, and the words that the codes stand for.

    Text i has the words `codes[offsets[i]:offsets[i + 1]]`. A run between
    white space is a word if a letter or digit is left in it; null texts have none.
    """
    runs = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = runs.flatten().dictionary_encode()
    words = [plain(run) for run in coded.dictionary.to_pylist()]
    codes = np.asarray(coded.indices)
    is_word = np.fromiter(map(bool, words), bool, len(words))[codes]
    offsets = np.concatenate([[0], np.cumsum(is_word)])[np.asarray(runs.offsets)]
    return offsets, codes[is_word], words


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and 64-bit hashes of the words of every text."""
    offsets, codes, words = word_codes(texts)
    return offsets, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[codes]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of the input."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def spans(offsets: np.ndarray, hashes: np.ndarray, picks: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at `picks` after each position, and the end of each position's text.

    Words past a text's end are left out, so a value near the end covers fewer words.
    """
    ends = np.repeat(offsets[1:], np.diff(offsets))
    total = np.zeros(len(hashes), np.uint64)
    for k in picks:
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * k + 3)) & 0xFFFFFFFFFFFFFFFF | 1)
        n = len(hashes) - k
        if n > 0:
            inside = np.arange(k, len(hashes)) < ends[:n]
            total[:n] += np.where(inside, mixed(hashes[k:]) * factor, np.uint64(0))
    return mixed(total), ends


def shingles(offsets: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of `size` words; a shorter text is one run."""
    values, ends = spans(offsets, hashes, tuple(range(size)))
    at = np.arange(len(hashes))
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = (at + size <= ends) | (at == offsets[texts])
    return texts[whole], values[whole]
