"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut only where they exceed a sequence. The pieces are placed by
best fit, then a local search moves pieces and swaps them one for one or two for
one between sequences that have room left. Each change raises the sum of squared
fills, so room gathers in few sequences until some are empty.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.tables import stored, texts_of
from stockflow.llm.token_ids import encode_texts
from stockflow.llm.words import portions
from stockflow.session import ship_package

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 40_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document (doc_id, text), an end id after each, cut into pieces of `size`.

    Null text counts as empty and gives one piece with the end id alone. `ids`
    holds little-endian 32-bit ids.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        for part in portions(batches):
            ids, last = encode_texts(part.column("text"), tokenizer_path)
            first = np.concatenate([[0], last[:-1]])
            pieces = -(-(last - first) // size)
            doc = np.repeat(np.arange(part.num_rows), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = first[doc] + piece * size
            bounds = np.append(begin, last[-1]) * 4
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * size),
                pa.array(np.diff(bounds) // 4),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype("<i4")), pa.py_buffer(ids)]),
            ], names=["doc_id", "piece", "start", "length", "ids"])

    return texts_of(docs).mapInArrow(encode, PIECE_SCHEMA)


class Bins:
    """Sequences of one group, found by the room they have left."""

    def __init__(self, size: int):
        self.size = size
        self.pieces: list[list[tuple[int, int]]] = []  # (length, piece number), ascending
        self.room: list[int] = []
        self.by_room: list[set[int]] = [set() for _ in range(size + 1)]
        self.rooms = 0  # bit r is set while a sequence has room r

    def _moved(self, b: int, room: int) -> None:
        old = self.room[b]
        self.by_room[old].discard(b)
        if not self.by_room[old]:
            self.rooms &= ~(1 << old)
        self.room[b] = room
        self.by_room[room].add(b)
        self.rooms |= 1 << room

    def best(self, length: int, other_than: int = -1) -> int | None:
        """The fullest sequence with room for `length`."""
        rest = self.rooms >> length
        while rest:
            room = length + (rest & -rest).bit_length() - 1
            found = next((b for b in self.by_room[room] if b != other_than), None)
            if found is not None:
                return found
            rest = self.rooms >> (room + 1)
            length = room + 1
        return None

    def put(self, b: int, piece: tuple[int, int]) -> None:
        items = self.pieces[b]
        items.insert(bisect_left(items, piece), piece)
        self._moved(b, self.room[b] - piece[0])

    def take(self, b: int, piece: tuple[int, int]) -> None:
        self.pieces[b].remove(piece)
        self._moved(b, self.room[b] + piece[0])

    def place(self, piece: tuple[int, int]) -> None:
        """Best fit, or a new sequence."""
        b = self.best(piece[0])
        if b is None:
            b = len(self.pieces)
            self.pieces.append([])
            self.room.append(self.size)
            self.by_room[self.size].add(b)
            self.rooms |= 1 << self.size
        self.put(b, piece)

    def _shift(self, piece: tuple[int, int], source: int, target: int) -> None:
        self.take(source, piece)
        self.put(target, piece)
        self.holder[self.number[piece]] = target
        self.left[[source, target]] = self.room[source], self.room[target]

    def _swap(self, source: int) -> bool:
        """Give one or two pieces of source for a smaller one of any other sequence, if that gains."""
        room, items = self.room[source], self.pieces[source]
        left = self.left[self.holder]
        # A piece can be had for `least` to `left` tokens more than it has.
        least = np.maximum(1, left - room + 1)
        others = np.flatnonzero((least <= left) & (self.holder != source))
        length, least, left = self.length[others], least[others], left[others]
        opened = np.bincount(length + least, minlength=self.size + 2)
        closed = np.bincount(length + left + 1, minlength=self.size + 2)
        wanted = np.cumsum(opened - closed) > 0
        own = np.array([n for n, _ in items])
        give = np.flatnonzero(wanted[own])[-1:].tolist()
        if not give:
            first, second = np.triu_indices(len(own), 1)
            totals = own[first] + own[second]
            fits = np.flatnonzero(wanted[totals])
            if not len(fits):
                return False
            best = fits[totals[fits].argmax()]
            give = [first[best], second[best]]
        given = [items[k] for k in give]
        more = sum(n for n, _ in given) - length
        gain = np.where((more >= least) & (more <= left), more * (more + room - left), 0)
        k = others[gain.argmax()]
        target = int(self.holder[k])
        back = self.all[k]
        self.take(target, back)
        for piece in given:
            self._shift(piece, source, target)
        self.put(source, back)
        self.holder[k] = source
        self.left[source] = self.room[source]
        return True

    def _improve(self, source: int) -> bool:
        """One change that takes tokens from source and raises the sum of squared fills, if there is any."""
        for piece in self.pieces[source][::-1]:
            b = self.best(piece[0], other_than=source)
            if b is not None and piece[0] > self.room[b] - self.room[source]:
                self._shift(piece, source, b)
                return True
        return self._swap(source)

    def search(self) -> None:
        """Change places until no change gains or fewer sequences are impossible."""
        fewest = fewest_sequences([n for items in self.pieces for n, _ in items], self.size)
        if len(self.pieces) - len(self.by_room[self.size]) <= fewest:
            return
        self.all = [piece for items in self.pieces for piece in items]
        self.number = {piece: k for k, piece in enumerate(self.all)}
        self.length = np.array([n for n, _ in self.all])
        self.holder = np.repeat(np.arange(len(self.pieces)), [len(items) for items in self.pieces])
        self.left = np.array(self.room)
        changed = True
        while changed:
            changed = False
            for b in [b for room in range(self.size - 1, 0, -1) for b in self.by_room[room]]:
                while 0 < self.room[b] < self.size and self._improve(b):
                    changed = True
                    if len(self.pieces) - len(self.by_room[self.size]) <= fewest:
                        return


def fewest_sequences(lengths: list[int], size: int) -> int:
    """A number of sequences that no packing can go below.

    For each limit up to half a sequence: pieces of more than half never share one,
    and of the pieces from the limit to half, what doesn't fit beside those needs
    more. Pieces of more than the sequence less the limit leave no room for them.
    """
    found = np.sort(np.array(lengths, np.int64))
    total = np.concatenate([[0], np.cumsum(found)])
    half = np.searchsorted(found, size // 2, side="right")
    limits = np.unique(np.append(found[:half], 0))
    low = np.searchsorted(found, limits)
    alone = np.maximum(half, np.searchsorted(found, size - limits, side="right"))
    room = (alone - half) * size - (total[alone] - total[half])
    extra = np.maximum(0, -(-(total[half] - total[low] - room) // size))
    return int((len(found) - half + extra).max())


def pack_lengths(lengths: list[int], size: int) -> list[list[int]]:
    """Piece numbers of each sequence, for pieces of the given lengths."""
    bins = Bins(size)
    for piece in sorted(((n, k) for k, n in enumerate(lengths)), key=lambda p: (-p[0], p[1])):
        bins.place(piece)
    bins.search()
    return [[k for _, k in items] for items in bins.pieces if items]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces (doc_id, piece, length, ...) in sequences of at most `size` tokens.

    Returns them, with all their columns, and sequence_id and offset. Pieces are packed in groups of a
    bounded number; what the groups leave in underfull sequences is packed again in
    fewer groups, until one is left. Repeated pieces are each placed.
    """
    ship_package(pieces.sparkSession)
    rest, count = pieces, pieces.count()
    placed_schema = T.StructType([*pieces.schema.fields, *T.StructType.fromDDL("part long, sequence_id long, offset long, fill long")])
    done = None
    for turn in itertools.count():
        groups = max(1, math.ceil(count / GROUP_PIECES))

        def place(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["doc_id", "piece"], ignore_index=True)
            sequences = pack_lengths(frame["length"].tolist(), size)
            order = np.fromiter(itertools.chain.from_iterable(sequences), np.int64, len(frame))
            number = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
            frame = frame.iloc[order].reset_index(drop=True)
            before = frame["length"].cumsum() - frame["length"]
            frame["offset"] = before - before.groupby(number).transform("min")
            frame["sequence_id"] = (turn << 56) + frame["part"] * (1 << 24) + number
            frame["fill"] = frame["length"].groupby(number).transform("sum")
            return frame

        part = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups))
        placed = stored(rest.withColumn("part", part).groupBy("part").applyInPandas(
            place, placed_schema))
        is_full = F.col("fill") >= int(size * 0.99)
        loose = placed.filter(~is_full).count() if groups > 1 else 0
        # Where most pieces are loose, their lengths and not the grouping keep sequences underfull.
        last = groups == 1 or loose > count / 2
        kept = (placed if last else placed.filter(is_full)).drop("part", "fill")
        done = kept if done is None else done.unionByName(kept)
        if last:
            return done
        rest, count = placed.filter(~is_full).select(*pieces.columns), loose
