"""Secrets in text: known token shapes, and passwords judged by what it costs to guess them.

A value that stands where a credential would is split into dictionary words,
dates, repeats, keyboard walks and characters to be tried one by one, in the way
that needs the fewest guesses. If even that takes many guesses, the value was made
to be secret; `password: example` was not.
"""

from __future__ import annotations

import functools
import json
import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockflow.llm.tables import texts_of
from stockflow.llm.words import portions
from stockflow.session import ship_package

KINDS = ("assign", "access", "hex", "password")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Before a colon or an equals sign the key word may be part of a name, as in DB_PASSWORD or secret_access_key.
CREDENTIAL = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|credential|login|passwort|contraseña|mot de passe)"""
    r"""(?:[\w-]{0,40}["']?\s{0,3}[:=]|(?<=\w)s?\b["']?\s{0,3}is\b)\s{0,3}["']?([^\s"'<>]{6,})""", re.IGNORECASE)
# Texts without any of these have nothing to find.
LIKELY = (r"(?i)AKIA[A-Z0-9]|[0-9a-f]{16}|password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|credential|login"
          r"|passwort|contraseña|mot de passe")
MIN_BITS = 40.0
LONGEST_PART = 24
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.]?[01]\d[-/.]?(?:19|20)?\d\d")
DATE_BITS = math.log2(365 * 120)
PART_BITS = 1.0


@functools.lru_cache(maxsize=2)
def ranked_words(vocabulary: str) -> dict[str, int]:
    """Whole words of a tokenizer's vocabulary file, ranked as it learnt them: the commonest first."""
    with open(vocabulary, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    words = sorted((i, t.removesuffix("</w>")) for t, i in ids.items() if t.endswith("</w>"))
    return {word: rank for rank, (_, word) in enumerate((w for w in words if len(w[1]) > 2 and w[1].isalpha()), 1)}


def _char_bits(char: str) -> float:
    return math.log2(10 if char.isdigit() else 26 if char.islower() else 52 if char.isalpha() else 95)


def _pattern_bits(part: str, words: dict[str, int]) -> float | None:
    """Bits to guess a part of two or more characters by a pattern; None if it follows none."""
    low, options = part.lower(), []
    if low in words:
        options.append(math.log2(words[low]) + (low != part))
    if DATE.fullmatch(part):
        options.append(DATE_BITS)
    if len(part) > 2 and any(low in row or low in row[::-1] for row in KEY_ROWS):
        options.append(math.log2(2 * sum(map(len, KEY_ROWS)) * len(part)))
    for size in range(1, len(part) // 2 + 1):
        if len(part) % size == 0 and part == part[:size] * (len(part) // size):
            unit = sum(map(_char_bits, part[:size]))
            options.append(min(unit, _pattern_bits(part[:size], words) or unit) + math.log2(len(part) // size))
            break
    return min(options, default=None)


def guess_bits(value: str, words: dict[str, int], enough: float = math.inf) -> float:
    """log2 of the guesses that the cheapest split of value needs; stops early where all splits need `enough`."""
    best = [0.0]
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + _char_bits(value[end - 1])
        for start in range(max(0, end - LONGEST_PART), end - 1):
            if best[start] < cost and (bits := _pattern_bits(value[start:end], words)) is not None:
                cost = min(cost, best[start] + bits + PART_BITS)
        best.append(cost)
        if min(best[-LONGEST_PART:]) >= enough:
            return enough
    return best[-1]


def find_spans(text: str, words: dict[str, int]) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret in text, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    held = list(found)
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CREDENTIAL.finditer(text):
        start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:)!?"))
        known = any(a <= start < b for a, _, b in held)
        if not known and end - start >= 6 and guess_bits(text[start:end], words, MIN_BITS) >= MIN_BITS:
            found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Secrets of every row of docs (doc_id, text): doc_id and a list of spans (kind, start, end).

    Kinds: assign (a key word with a value of 12 or more characters), access (cloud
    access key ids), hex (16 or more hexadecimal digits) and password (other values
    in a credential's place that take 2^MIN_BITS guesses or more). Positions
    count characters from 0, ends are exclusive. `vocabulary` is a tokenizer file
    whose words serve as the guesser's dictionary. Null text has no spans.
    """
    ship_package(docs.sparkSession)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches):
        words = ranked_words(vocabulary)
        for part in portions(batches):
            texts = pc.fill_null(part.column("text"), "")
            likely = pc.match_substring_regex(texts, LIKELY).to_pylist()
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(texts[i].as_py(), words)] if hit else []
                     for i, hit in enumerate(likely)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(kind))], names=["doc_id", "spans"])

    return texts_of(docs).mapInArrow(search, "doc_id long, spans array<struct<kind string, start int, end int>>")
