"""Compressed token files: exact round trips, slices and odd rows."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest

from stockflow.llm import pair_grammar
from stockflow.llm.pair_grammar import compress, decode
from tests.llm.rows import ODD, documents, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no tokenizer")


@pytest.mark.parametrize("kinds", [1, 2, 9, 20])
def test_grammar_round_trip_keeps_documents_apart(kinds):
    rng = np.random.default_rng(kinds)
    ids = rng.integers(0, kinds, 20_000).astype("<u4")
    ends = np.append(np.unique(rng.integers(1, len(ids), 300)), len(ids))
    symbols, cuts, first_rule, rules = compress(ids, ends)
    assert len(symbols) < len(ids) and len(rules)
    assert np.array_equal(decode(symbols, first_rule, rules), ids)
    lengths = [len(decode(part, first_rule, rules)) for part in np.split(symbols, cuts[:-1])]
    assert lengths == np.diff(ends, prepend=0).tolist()


def test_ids_without_frequent_pairs_stay():
    ids = np.arange(50, dtype="<u4")
    symbols, cuts, first_rule, rules = compress(ids, np.array([20, 50]))
    assert np.array_equal(symbols, ids) and cuts.tolist() == [20, 50] and not len(rules)
    assert np.array_equal(decode(symbols, first_rule, rules), ids)


@needs_tokenizer
def test_files_give_back_the_ids_of_all_documents(spark, scratch_dir):
    from tokenizers import Tokenizer

    texts = [*(prose(k % 7, 90) for k in range(40)), *ODD, "again", "again"]
    docs = documents(spark, texts)
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    pair_grammar.write_token_files(docs, folder, TOKENIZER, shard_tokens=500)
    assert spark.read.parquet(folder).count() > 4
    rows = sorted(pair_grammar.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoded = {(r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])) for r in docs.collect()}
    found = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert len(found) == len(texts) and set(found) == encoded
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    whole = dict(found)[5]
    for first, count in [(0, 3), (17, 40), (len(whole) - 2, 10), (len(whole), 5), (0, 10_000)]:
        assert [r.ids for r in pair_grammar.read_slice(spark, folder, 5, first, count).collect()] == [list(whole[first:first + count])]
    assert pair_grammar.read_slice(spark, folder, 10_000, 0, 5).count() == 0


@needs_tokenizer
def test_files_of_an_empty_table(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    pair_grammar.write_token_files(documents(spark, []), folder, TOKENIZER)
    assert pair_grammar.read_token_files(spark, folder).count() == 0


@needs_tokenizer
def test_ids_equal_those_of_whole_texts(monkeypatch):
    import random

    import pyarrow as pa
    from tokenizers import Tokenizer

    from stockflow.llm import token_ids

    monkeypatch.setattr(token_ids, "CACHED_RUNS", 100)
    rng = random.Random(1)
    parts = [*"abZ'’é́ .,;:!?()[]<>|@#_-=~`\"0\n\t", "<|endoftext|>", "'re", "s'", "word", "İ", "각"]
    texts = [None, *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for start in range(0, len(texts), 500):
        part = texts[start:start + 500]
        ids, ends = token_ids.encode_texts(pa.array(part), TOKENIZER)
        found = [one.tolist() for one in np.split(ids, ends[:-1])]
        assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in part]


@needs_tokenizer
def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    import pyarrow as pa

    from stockflow.llm import token_ids

    # Made-up words: numbers written with letters.
    words = [f"{k:06d}".translate(str.maketrans("0123456789", "abcdeiourt")) for k in range(240_000)]
    texts = [pa.array([" ".join(words[k:k + 60_000])]) for k in range(0, len(words), 60_000)]
    token_ids._tokenizer.cache_clear()
    first = [token_ids.encode_texts(text, TOKENIZER)[0].tolist() for text in texts]
    encoded, encode = [], token_ids._encode
    monkeypatch.setattr(token_ids, "_encode", lambda runs, path: encoded.extend(runs) or encode(runs, path))
    assert [token_ids.encode_texts(text, TOKENIZER)[0].tolist() for text in texts] == first
    assert not [run for run in encoded if run]


@needs_tokenizer
def test_ids_of_capitals_accents_and_marks_equal_those_of_whole_texts():
    import random

    import pyarrow as pa
    from tokenizers import Tokenizer

    from stockflow.llm import token_ids

    rng = random.Random(2)
    # Made-up texts. Some marks join small letters only, and only small letters make a special token.
    parts = [*"aHJKTWY éÉßÿ×ñ,.!-' \n", "̱", "̌", "́", "̸", "K", "THE", "The", "<|ENDOFTEXT|>", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    ids, ends = token_ids.encode_texts(pa.array(texts), TOKENIZER)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = [one.tolist() for one in np.split(ids, ends[:-1])]
    assert found == [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]


@needs_tokenizer
def test_a_word_is_encoded_once_whatever_its_case_and_the_punctuation_behind_it(monkeypatch):
    import pyarrow as pa

    from stockflow.llm import token_ids

    token_ids._tokenizer.cache_clear()
    encoded, encode = [], token_ids._encode
    monkeypatch.setattr(token_ids, "_encode", lambda runs, path: encoded.extend(runs) or encode(runs, path))
    token_ids.encode_texts(pa.array(["Stock stock STOCK, sToCk.", "café, café. café"]), TOKENIZER)
    token_ids.encode_texts(pa.array(["STock; café!"]), TOKENIZER)
    assert sorted(" ".join(encoded).split()) == ["!", ",", ".", ";", "café", "stock"]
