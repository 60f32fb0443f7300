"""Token ids of documents in compressed files that can be read from any place.

Documents lie in the files in ascending doc_id order, a bounded number of tokens
to a shard. A shard is compressed by a grammar: frequent pairs of neighbouring ids
become new symbols, again and again, so a symbol stands for a run of ids of known
length. No symbol spans two documents, so any part of one can be decoded alone.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import texts_of
from stockflow.llm.token_ids import encode_texts
from stockflow.llm.words import PORTION_BYTES, portions
from stockflow.session import ship_package

SHARD_TOKENS = 1_000_000
TEXT_BYTES = 2 * PORTION_BYTES  # encoded at once: a word that comes again in them is looked up once
LEAST_USES = 16      # a rule that replaces fewer pairs isn't worth its place
LEAST_GAIN = 0.05    # stop when a pass would shorten the shard by less than this share
ROW_GROUP_BYTES = 16 << 20

# One row per shard. `part` and `start` place it in the corpus; `ends` holds where each
# document's symbols end; symbols from `first_rule` on stand for the pairs in `rules`.
SHARD_SCHEMA = """part int, start long, n_tokens long, first_doc long, last_doc long, doc_ids array<long>,
    n_ids array<long>, ends array<long>, first_rule long, symbols binary, rules binary, rule_lengths binary"""
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Symbols, where each document's symbols end, the first rule's symbol, and the pair of each rule.

    `ends` says where each document's ids end. Every pass counts all pairs and
    gives each frequent one a symbol; where two overlap, the more frequent wins.
    """
    symbols, first_rule = ids.astype(np.int64), int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    n_rules = 0
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        pairs[ends[:-1] - 1] = -1
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        uses = np.diff(np.append(starts, len(ordered)))
        frequent = (uses >= LEAST_USES) & (ordered[starts] >= 0)
        known = ordered[starts[frequent]][np.argsort(uses[frequent], kind="stable")]
        if not len(known):
            break
        # Ranks of the known pairs in a hash table; of two in one place the more frequent stays for this pass.
        bits = np.uint64(64 - len(known).bit_length() - 2)
        table = np.zeros(1 << (64 - int(bits)), np.int32)
        table[known.view(np.uint64) * _MULTIPLIER >> bits] = np.arange(1, len(known) + 1)
        rank = table[pairs.view(np.uint64) * _MULTIPLIER >> bits]
        rank = np.where(np.append(-2, known)[rank] == pairs, rank, 0)
        around = np.pad(rank, 1)
        at = np.flatnonzero((rank > 0) & (rank >= around[:-2]) & (rank >= around[2:]))
        # Places in a row hold the same pair, as in a run of one id: take every second.
        runs = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
        at = at[(at - runs) % 2 == 0]
        worth = np.bincount(rank[at], minlength=len(known) + 1) >= LEAST_USES
        at = at[worth[rank[at]]]
        if len(at) < LEAST_GAIN * len(symbols):
            break
        symbols[at] = (np.cumsum(worth) - 1 + first_rule + n_rules)[rank[at]]
        rules.append(known[worth[1:]])
        n_rules += len(rules[-1])
        ends = ends - np.searchsorted(at, ends)
        symbols = np.delete(symbols, at + 1)
    pairs = np.concatenate([np.zeros(0, np.int64), *rules])
    return symbols, ends, first_rule, np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)


def expansions(first_rule: int, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that all rules stand for, one after another, and the number of ids of each."""
    ids, owner = rules.ravel(), np.repeat(np.arange(len(rules)), 2)
    while (ids >= first_rule).any():
        n = np.where(ids >= first_rule, 2, 1)
        left = np.cumsum(n) - n
        inner = np.flatnonzero(n == 2)
        pairs = rules[ids[inner] - first_rule]
        ids, owner = np.repeat(ids, n), np.repeat(owner, n)
        ids[left[inner]], ids[left[inner] + 1] = pairs[:, 0], pairs[:, 1]
    return ids, np.bincount(owner, minlength=len(rules))


def decode(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for."""
    ids, lengths = expansions(first_rule, rules)
    ids = np.concatenate([np.arange(first_rule), ids])
    lengths = np.concatenate([np.ones(first_rule, np.int64), lengths])
    starts = np.cumsum(lengths) - lengths
    n = lengths[symbols]
    before = np.cumsum(n) - n
    return ids[np.repeat(starts[symbols] - before, n) + np.arange(n.sum())].astype("<u4")


def _shard(part: int, start: int, held: list[tuple]) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([docs for docs, _, _ in held])
    ids = np.concatenate([found for _, found, _ in held])
    n_ids = np.concatenate([np.diff(ends, prepend=0) for _, _, ends in held])
    symbols, ends, first_rule, rules = compress(ids, np.cumsum(n_ids))
    lengths = expansions(first_rule, rules)[1]
    row = {
        "part": part, "start": start, "n_tokens": len(ids), "first_doc": doc_ids[0], "last_doc": doc_ids[-1],
        "doc_ids": doc_ids, "n_ids": n_ids, "ends": ends, "first_rule": first_rule,
        "symbols": symbols.astype("<u4").tobytes(), "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": lengths.astype("<u4").tobytes(),
    }
    types = {"part": pa.int32(), "symbols": pa.binary(), "rules": pa.binary(), "rule_lengths": pa.binary(),
             **dict.fromkeys(("doc_ids", "n_ids", "ends"), pa.list_(pa.int64()))}
    return pa.RecordBatch.from_arrays([pa.array([value], types.get(name, pa.int64())) for name, value in row.items()], names=list(row))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every document (doc_id, text) and write the ids to a new folder in ascending doc_id order.

    Each document's ids end with END_ID; null and empty texts have only that.
    Repeated rows are kept, each with its own ids, and rows without a doc_id come
    first. A shard closes once it holds `shard_tokens`, so it is larger only by the last
    portion of text or by one very long document.
    """
    ship_package(docs.sparkSession)

    def shards(batches):
        part, start, count, held = TaskContext.get().partitionId(), 0, 0, []
        for batch in portions(batches, limit=min(TEXT_BYTES, shard_tokens)):
            ids, ends = encode_texts(batch.column("text"), tokenizer_path)
            held.append((batch.column("doc_id"), ids, ends))
            count += len(ids)
            if count >= shard_tokens:
                yield _shard(part, start, held)
                start, count, held = start + count, 0, []
        if held:
            yield _shard(part, start, held)

    order = [F.col("doc_id"), F.xxhash64("text")]
    in_order = texts_of(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(shards, SHARD_SCHEMA).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)


def _arrays(shard: dict) -> tuple[np.ndarray, int, np.ndarray]:
    rules = np.frombuffer(shard["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    return np.frombuffer(shard["symbols"], "<u4"), shard["first_rule"], rules


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder: doc_id, start (ids of all documents before it), n_tokens and ids.

    `ids` holds little-endian 32-bit ids. Only one sum per written partition passes the driver.
    """
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    totals = {row.part: row.n for row in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before = [0, *accumulate(totals.get(part, 0) for part in range(max(totals, default=0)))]

    def documents(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch.slice(k, 1).to_pylist()[0]
                ids = decode(*_arrays(shard))
                n = np.array(shard["n_ids"])
                ends = np.cumsum(n)
                bounds = pa.py_buffer(np.append(0, ends * 4).astype("<i4"))
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard["doc_ids"], pa.int64()), pa.array(before[shard["part"]] + shard["start"] + ends - n), pa.array(n),
                    pa.Array.from_buffers(pa.binary(), len(n), [None, bounds, pa.py_buffer(ids)]),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_slice(spark: SparkSession, folder: str, doc_id: int, first: int, count: int) -> DataFrame:
    """Up to `count` ids of one document from its id number `first` on, as rows (doc_id, ids).

    Only shards whose doc_id range holds the document are read, and only the symbols
    that the slice touches are decoded. A doc_id that several rows have gives a row for each.
    """
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder).filter(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))

    def slices(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                symbols, first_rule, rules = _arrays(shard)
                lengths = np.append(np.ones(first_rule, np.int64), np.frombuffer(shard["rule_lengths"], "<u4"))
                for k in [k for k, found in enumerate(shard["doc_ids"]) if found == doc_id]:
                    own = symbols[shard["ends"][k - 1] if k else 0:shard["ends"][k]]
                    stops = np.cumsum(lengths[own])
                    low, high = np.searchsorted(stops, first, side="right"), np.searchsorted(stops, first + count) + 1
                    skipped = int(stops[low - 1]) if low else 0
                    ids = decode(own[low:high], first_rule, rules)[first - skipped:first - skipped + count]
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id]), pa.array([ids.tolist()], pa.list_(pa.int64()))], names=["doc_id", "ids"])

    return shards.mapInArrow(slices, "doc_id long, ids array<long>")
