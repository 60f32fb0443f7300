"""Token ids of whole texts, encoding each distinct word once per task."""

from __future__ import annotations

import functools
import itertools
import os
import re
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
CACHED_RUNS = 600_000  # about 150 MB
JOINED_WORDS = 100  # the tokenizer takes longer for each word of a long text
# Without apostrophes, which may belong to the word, and the marks that special tokens are written with.
PUNCTUATION_BEHIND_WORD = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:;=?@\[-`{}~]+)(\s|$)"
PLAIN_WORDS = re.compile("[a-z ]*")


class _Known:
    """Runs encoded of late: the place of each, and by place how many ids it has and those of all in a row.

    The first entry isn't a run, but the end of a text.
    """

    def __init__(self):
        self.places: dict[str | None, int] = {None: 0}
        self.ids = np.array([END_ID], "<u4")
        self.lengths = np.ones(1, np.int64)
        self.used = np.ones(1, bool)

    def add(self, runs: list[str], coded: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.places.update(zip(runs, itertools.count(len(self.places))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in coded)])
        self.lengths = np.concatenate([self.lengths, *(lengths for _, lengths in coded)])
        self.used = np.concatenate([self.used, np.zeros(len(runs), bool)])

    def forget_unused(self) -> None:
        """Keep only what came again since the last time."""
        kept = self.used
        kept[0] = True
        self.places = dict(zip(itertools.compress(self.places, kept), itertools.count()))
        self.ids, self.lengths = self.ids[np.repeat(kept, self.lengths)], self.lengths[kept]
        self.used = np.zeros(len(self.places), bool)


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer, one for plain words, whether each id ends a word, whether A-Z count as a-z, and the runs encoded of late.

    Plain words need only the model, without normalizing and patterns, unless that gives other ids.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    ends_word[[k for token, k in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = WhitespaceSplit()
    letters = " ".join([*ascii_lowercase, ascii_lowercase])
    ids, upper, alone = (one.encode(text, add_special_tokens=False).ids
                         for one, text in ((tokenizer, letters), (tokenizer, letters.upper()), (plain, letters)))
    return tokenizer, plain if alone == ids else tokenizer, ends_word, upper == ids, _Known()


def _encode(runs: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all runs in a row, and how many each has."""
    tokenizer, plain, *_ = _tokenizer(path)
    if all(map(PLAIN_WORDS.fullmatch, runs)):
        tokenizer = plain
    found = [one.ids for one in tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
    return np.fromiter(itertools.chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found))


def _encode_words(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The same for runs of letters alone, many of which are encoded as one text.

    That is faster than one by one. Each of them is one word, so their ids are told apart by where
    words end; should the number of words differ, they are encoded apart after all.
    """
    ids, _ = _encode([" ".join(words[k:k + JOINED_WORDS]) for k in range(0, len(words), JOINED_WORDS)], path)
    ends = np.flatnonzero(_tokenizer(path)[2][ids]) + 1
    return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else _encode(words, path)


def _places(runs: pa.Array, path: str) -> tuple[np.ndarray, _Known]:
    """Where each of some distinct runs of characters stands among the known ones, after encoding those that are new."""
    *_, ignores_case, known = _tokenizer(path)
    if len(known.places) > CACHED_RUNS:
        known.forget_unused()
    if ignores_case:
        runs = pc.if_else(pc.ascii_is_alpha(runs), pc.ascii_lower(runs), runs)
    runs = runs.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
    places = np.fromiter(map(known.places.get, runs, itertools.repeat(-1)), np.int64, len(runs))
    known.used[places[places >= 0]] = True
    missing = np.flatnonzero(places < 0).tolist()
    plain, words, others = [], [], []
    for run in dict.fromkeys(map(runs.__getitem__, missing)):
        (others if not run.isalpha() else plain if run.isascii() else words).append(run)
    known.add(plain + words + others, [encode(kind[k:k + 10_000], path)
                                       for kind, encode in ((plain, _encode_words), (words, _encode_words), (others, _encode))
                                       for k in range(0, len(kind), 10_000)])
    places[missing] = [known.places[runs[k]] for k in missing]
    return places, known


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, END_ID after each, and the place where each text's ids end.

    The tokenizer at `path` must treat white space as a boundary that leaves no
    token, and cut between a letter and punctuation: then each distinct run of other
    characters is encoded once, punctuation behind a word apart from it, and the
    ids are the same as for the whole text. Null text counts as empty.
    """
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), PUNCTUATION_BEHIND_WORD, r"\1 \2\3")
    runs = pc.ascii_split_whitespace(apart)
    coded = runs.flatten().dictionary_encode()
    places, known = _places(coded.dictionary.cast(pa.string()), path)
    starts = np.cumsum(known.lengths) - known.lengths
    codes = np.insert(places[np.asarray(coded.indices)], np.asarray(runs.offsets)[1:], 0)
    n = known.lengths[codes]
    ends = np.cumsum(n)
    ids = known.ids[np.arange(ends[-1]) - np.repeat(ends - n - starts[codes], n)]
    return ids, ends[np.asarray(runs.offsets)[1:] + np.arange(len(texts))]
