"""Packing of tokenised documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces and a shorter first
one. Full pieces are sequences by themselves. The others are dealt into groups
of bounded size, and each group is packed by best fit and then improved by local
search: documents move, or are exchanged one for one or two for one, between
sequences that aren't full, such that the sum of squared fills grows. Fuller
sequences fill up at the expense of emptier ones until those vanish.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.llm import bpe
from tabletrek.llm.session import cut

#: Pieces a group has on average.
GROUP = 4000


class Packing:
    """Assignment of pieces to sequences, open to best-fit placing and local search."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.members: list[set[int]] = []
        self.fill: list[int] = []
        self.of: list[int] = [-1] * len(lengths)
        for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            self._place(item)

    def _place(self, item: int) -> None:
        """Put an item where the least room is left, or in a new sequence."""
        if not self.members:
            self.with_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
            self.rooms = 0  # bit r: some sequence has r free places
        size = self.lengths[item]
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            to = self.with_room[room].pop()
            if not self.with_room[room]:
                self.rooms ^= 1 << room
        else:
            room, to = self.capacity, len(self.members)
            self.members.append(set())
            self.fill.append(0)
        self.members[to].add(item)
        self.fill[to] += size
        self.of[item] = to
        self.with_room[room - size].append(to)
        self.rooms |= 1 << (room - size)

    def sequences(self) -> int:
        return sum(f > 0 for f in self.fill)

    def improve(self) -> None:
        """Local search over the sequences that aren't full, till none can gain or the count is least possible."""
        least = -(-sum(self.lengths) // self.capacity)
        self.by_length: dict[int, set[int]] = {}
        self.present = 0  # bit n: some underfull sequence holds an item of length n
        for to, fill in enumerate(self.fill):
            if fill < self.capacity:
                for item in self.members[to]:
                    self._list(item)
        count, gained = self.sequences(), True
        while gained and count > least:
            gained = False
            for to in sorted((s for s, f in enumerate(self.fill) if 0 < f < self.capacity), key=lambda s: -self.fill[s]):
                while 0 < self.fill[to] < self.capacity and (change := self._best_change(to)):
                    self._apply(to, *change)
                    gained = True
            count = self.sequences()

    def _list(self, item: int) -> None:
        size = self.lengths[item]
        self.by_length.setdefault(size, set()).add(item)
        self.present |= 1 << size

    def _unlist(self, item: int) -> None:
        size = self.lengths[item]
        self.by_length[size].discard(item)
        if not self.by_length[size]:
            self.present &= ~(1 << size)

    def _best_change(self, to: int) -> tuple[int, tuple[int, ...]] | None:
        """The item to take in and those to give for it that fill ``to`` up most."""
        best, change, free = 0, None, self.capacity - self.fill[to]
        own = {self.lengths[i]: i for i in self.members[to]}
        pairs = [p for p in combinations(own.values(), 2)]
        for given in [(), *((i,) for i in own.values()), *pairs]:
            size = sum(self.lengths[i] for i in given)
            wanted = self.present & ((1 << (size + free + 1)) - 1) & ~((1 << (size + best + 1)) - 1)
            while wanted:
                taken = wanted.bit_length() - 1
                gain = taken - size
                source = next((i for i in self.by_length[taken] if self.of[i] != to and self.fill[self.of[i]] < self.fill[to] + gain), None)
                if source is not None:
                    best, change = gain, (source, given)
                    break
                wanted ^= 1 << taken
            if best == free:
                break
        return change

    def _apply(self, to: int, taken: int, given: tuple[int, ...]) -> None:
        source = self.of[taken]
        for items, old, new in (((taken,), source, to), (given, to, source)):
            for item in items:
                self.members[old].discard(item)
                self.members[new].add(item)
                self.fill[old] -= self.lengths[item]
                self.fill[new] += self.lengths[item]
                self.of[item] = new
        if self.fill[to] == self.capacity:
            for item in self.members[to]:
                self._unlist(item)


def pack_group(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of one group."""
    packing = Packing(lengths, capacity)
    packing.improve()
    offsets = np.zeros(len(lengths), dtype=np.int64)
    for members in packing.members:
        at = 0
        for item in sorted(members):
            offsets[item] = at
            at += lengths[item]
    return np.array(packing.of, dtype=np.int64), offsets


def pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces each document is cut into, with a checksum of their token ids."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = bpe.load(path)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(bpe.encode(encoding, text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity)
                rows += ((row, k, start := max(0, end - (capacity if k else first)), end - start, zlib.crc32(ids[start:end])) for k, end in enumerate(ends))
            row, *rest = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(rest[0], pa.int32()), *map(pa.array, rest[1:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut_up, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into few sequences.

    A document's tokens are those of the byte-level BPE file at ``path``, followed
    by ``end_id``; a null or empty text has that one alone. Returns a row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` in the sequence. Repeated rows are packed as
    often as they occur. An empty table gives an empty result.
    """
    table = cut(pieces(docs, path, capacity, end_id))
    short = table.filter(F.col("length") < capacity)
    groups = max(1, round(short.count() / GROUP))
    # Full pieces have their own numbers, above those of all groups.
    base = groups * (1 << 32)
    full = table.filter(F.col("length") == capacity).withColumns({"sequence_id": F.monotonically_increasing_id() + base, "offset": F.lit(0).cast("long")})

    def pack_table(part: pa.Table) -> pa.Table:
        part = part.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = pack_group(part["length"].to_pylist(), capacity)
        sequence += part["group"][0].as_py() * (1 << 32)
        return part.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    packed = short.select("*", group).groupBy("group").applyInArrow(pack_table, full.schema)
    return packed.union(full)
