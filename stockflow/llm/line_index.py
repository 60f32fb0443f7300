"""Lines that repeat across documents, in an index that can also forget documents.

An index is a folder with three tables. `references` holds which document has
which line, `counts` the number of documents of each line and the latest of
them. `filters` holds cuckoo filters over the lines that many documents share,
one chain of them per shard; they tell most lines apart without a look at the
exact tables, and a line that is no longer shared can be taken out again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.tables import stored, texts_of
from stockflow.llm.words import mixed, portions
from stockflow.session import ship_package

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARDS = 64
SENT_FILTER_BYTES = 32 << 20
BLANKS = " \t\n\v\f\r"
SLOTS = 4


class CuckooFilter:
    """Approximate set of 64-bit hashes: no false negatives, few false positives, removals allowed."""

    def __init__(self, table: np.ndarray):
        self.table = table  # rows of SLOTS fingerprints, 0 where free; a power of two of rows

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        """A filter that is at most half full with n hashes."""
        return cls(np.zeros((1 << max(4, int(n * 2 / SLOTS).bit_length()), SLOTS), np.uint16))

    def _homes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.maximum(marks, 1), (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return rows ^ (mixed(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, rows = self._homes(hashes)
        found = (self.table[rows] == marks[:, None]).any(axis=1)
        return found | (self.table[self._other(marks, rows)] == marks[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray, turns: int = 500) -> bool:
        """Add all hashes, or none if they don't fit."""
        table = self.table.copy()
        marks, rows = self._homes(hashes)
        for turn in range(turns):
            order = np.argsort(rows, kind="stable")
            marks, rows = marks[order], rows[order]
            nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
            free = np.cumsum(table[rows] == 0, axis=1)
            fits = free[:, -1] > nth
            slot = (free == nth[:, None] + 1).argmax(axis=1)
            table[rows[fits], slot[fits]] = marks[fits]
            marks, rows = marks[~fits], rows[~fits]
            if not len(rows):
                self.table = table
                return True
            if turn:  # in full rows, one newcomer each takes the place of another mark
                first = np.unique(rows, return_index=True)[1]
                slot = (marks[first] + turn) % SLOTS
                marks[first], table[rows[first], slot] = table[rows[first], slot], marks[first]
            rows = self._other(marks, rows)
        return False

    def remove(self, value: np.uint64) -> bool:
        """Remove one hash that was added; False if it isn't here."""
        marks, rows = self._homes(np.array([value], np.uint64))
        for row in (rows[0], self._other(marks, rows)[0]):
            slots = np.flatnonzero(self.table[row] == marks[0])
            if len(slots):
                self.table[row, slots[0]] = 0
                return True
        return False


def _loaded(blob: bytes) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(blob, np.uint16).reshape(-1, SLOTS).copy())


def _hashes(keys) -> np.ndarray:
    """The first eight bytes of each key."""
    return np.frombuffer(b"".join(key[:8] for key in keys), np.uint64)


def _lines(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Row, line number and key of every line that is long enough to count."""
    lines = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
    plain = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=BLANKS))
    long = np.flatnonzero(np.asarray(pc.greater_equal(pc.utf8_length(plain), MIN_CHARS)))
    offsets = np.asarray(lines.offsets)
    row = np.searchsorted(offsets, long, side="right") - 1
    return row, long - offsets[row], [xxhash.xxh3_128_digest(x) for x in plain.take(pa.array(long)).to_pylist()]


def _references(batches):
    for part in portions(batches):
        row, _, keys = _lines(part)
        pairs = list(dict.fromkeys(zip(row.tolist(), keys, strict=True)))
        ids = part.column("doc_id").take(pa.array([r for r, _ in pairs], pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([k for _, k in pairs], pa.binary()), ids], names=["line", "doc_id"])


def _update_filters(shard: tuple, filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The shard's chain of filters after some lines became shared and others ceased to be."""
    chain = [_loaded(blob) for blob in filters.sort_values("place")["slots"]]
    for value in _hashes(changes.loc[~changes["shared"], "line"]):
        any(f.remove(value) for f in chain)
    new = _hashes(changes.loc[changes["shared"], "line"])
    room = len(new)
    while len(new) and not (chain and _half_full(chain[-1], len(new)) and chain[-1].add(new)):
        chain.append(CuckooFilter.sized(room))
        room *= 2
    return pd.DataFrame({"shard": shard[0], "place": range(len(chain)), "slots": [f.table.tobytes() for f in chain]})


def _half_full(known: CuckooFilter, more: int) -> bool:
    return np.count_nonzero(known.table) + more <= 0.8 * known.table.size


def _write(spark: SparkSession, references: DataFrame, old: str | None, new: str) -> str:
    """Write an index over the references; filters change only where a line became shared or ceased to be."""
    references = stored(references, f"{new}/references")
    counts = stored(references.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("latest")), f"{new}/counts")
    shared = counts.filter(F.col("n_docs") >= MIN_DOCUMENTS).select("line")
    if old:
        before = spark.read.parquet(f"{old}/counts").filter(F.col("n_docs") >= MIN_DOCUMENTS).select("line")
        filters = spark.read.parquet(f"{old}/filters")
        changes = shared.join(before, "line", "left_anti").withColumn("shared", F.lit(True)).unionByName(
            before.join(shared, "line", "left_anti").withColumn("shared", F.lit(False)))
    else:
        filters = spark.createDataFrame([], "shard int, place int, slots binary")
        changes = shared.withColumn("shared", F.lit(True))
    changes = changes.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(SHARDS)).cast("int"))
    stored(filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
        _update_filters, "shard int, place int, slots binary"), f"{new}/filters")
    return new


def insert_documents(docs: DataFrame, old: str | None, new: str) -> str:
    """Write to folder `new` the index `old` (None: an empty one) with docs (doc_id, text) added.

    A document that is in the index already keeps its old lines as well. Rows that
    repeat a doc_id are one document; those without one are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    references = texts_of(docs).filter("doc_id IS NOT NULL").mapInArrow(_references, "line binary, doc_id long").distinct()
    if old:
        known = spark.read.parquet(f"{old}/references")
        references = known.unionByName(references.join(known, ["line", "doc_id"], "left_anti"))
    return _write(spark, references, old, new)


def delete_documents(spark: SparkSession, doc_ids: DataFrame, old: str, new: str) -> str:
    """Write to folder `new` the index `old` without the documents in doc_ids (doc_id).

    The result equals an index that never held them.
    """
    ship_package(spark)
    return _write(spark, spark.read.parquet(f"{old}/references").join(doc_ids.select("doc_id"), "doc_id", "left_anti"), old, new)


def _shared_lines(spark: SparkSession, index: str):
    """A function for batches of documents that finds the lines the filters take for shared.

    The filters are sent to all executors if they fit in SENT_FILTER_BYTES;
    else every line goes on to the exact table, which decides either way.
    """
    filters = spark.read.parquet(f"{index}/filters")
    size = filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
    sent = None
    if size <= SENT_FILTER_BYTES:
        sent = spark.sparkContext.broadcast([bytes(row.slots) for row in filters.select("slots").toLocalIterator()])

    def find(batches):
        chain = [_loaded(blob) for blob in sent.value] if sent else []
        for part in portions(batches):
            row, number, keys = _lines(part)
            if sent and len(keys):
                hashes = _hashes(keys)
                likely = np.flatnonzero(np.any([f.contains(hashes) for f in chain], axis=0)) if chain else []
                row, number, keys = row[likely], number[likely], [keys[k] for k in likely]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), pa.array(keys, pa.binary())],
                names=["doc_id", "number", "line"])

    return find


def _without(batches):
    for part in portions(batches):
        dropped = part.column("dropped").to_pylist()
        kept, counts = [], []
        for text, gone in zip(part.column("text").to_pylist(), dropped, strict=True):
            lines = (text or "").split("\n")
            counts.append(len(lines))
            if gone:
                gone = set(gone)
                text = "\n".join(line for k, line in enumerate(lines) if k not in gone)
            kept.append(text)
        arrays = [part.column(name) for name in part.schema.names if name not in ("text", "dropped")]
        names = [name for name in part.schema.names if name not in ("text", "dropped")]
        yield pa.RecordBatch.from_arrays(
            [*arrays, pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array([len(x or ()) for x in dropped], pa.int64())],
            names=[*names, "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, index: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents (doc_id, text) without the lines that an index finds in MIN_DOCUMENTS or more documents.

    Lines compare without blanks at their ends and with A-Z in lower case; those
    of fewer than MIN_CHARS characters always stay. The latest document (largest
    doc_id) that holds a line keeps it, as often as it has it. Returns doc_id, the
    columns named in carry, text, n_lines (before) and n_dropped. Null text stays
    null and counts as one empty line.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = texts_of(docs)
    shared = spark.read.parquet(f"{index}/counts").filter(F.col("n_docs") >= MIN_DOCUMENTS)
    found = texts.mapInArrow(_shared_lines(spark, index), "doc_id long, number int, line binary")
    gone = found.join(shared, "line").filter(F.col("doc_id") != F.col("latest"))
    gone = gone.groupBy("doc_id").agg(F.collect_set("number").alias("dropped"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carry, F.col("text").cast("string").alias("text"))
    schema = T.StructType([*rows.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return rows.join(gone, "doc_id", "left").mapInArrow(_without, schema)
