"""Removal of long passages that occur more than once anywhere in a corpus, by suffix arrays.

Equal strings of ``LENGTH`` bytes meet without comparing all texts: each is filed
under the smallest hash of the ``GRAM``-byte strings in it. Neighbouring strings
mostly share that one, and stay together as a stretch of text. A stretch that occurs
twice is repeated as a whole, and only different stretches under one hash are
compared. A task joins many of them to one text, sorts its suffixes in two stages and
finds repeated strings as neighbours with a common prefix of ``LENGTH`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.llm.hash_set import HashSet
from tabletrek.llm.session import cut

LENGTH, GRAM = 400, 200
#: Bytes of a text that are filed at once, and of stretches that are sorted together.
SLICE, BLOCK = 1 << 20, 1 << 18
#: Different stretches under one hash that are compared in one task.
TOGETHER = 500
#: An odd number whose powers tell bytes' places apart.
BASE = 0x9E3779B97F4A7C15

WHERE = "text_id binary, start long, strings long, gram long, stretch long"


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS, INVERSES = _powers(BASE, SLICE + LENGTH), _powers(pow(BASE, -1, 1 << 64), SLICE + LENGTH)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every string of ``length`` bytes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[:len(data)])])
    hashes = (sums[length:] - sums[:-length]) * INVERSES[:len(data) - length + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First string, number of strings and gram hash of every stretch of a text."""
    for offset in range(0, len(text) - LENGTH + 1, SLICE):
        grams = string_hashes(np.frombuffer(text, np.uint8, min(SLICE + LENGTH - 1, len(text) - offset), offset), GRAM)
        # The place in the low bits makes the first of equal hashes the smallest.
        least = grams >> np.uint64(21) << np.uint64(21) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= LENGTH - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - GRAM + 1 - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        at = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        yield first + offset, np.diff(first, append=len(at)), grams[at[first]]


def stretch_ids(text: bytes, start: np.ndarray, strings: np.ndarray) -> np.ndarray:
    ends = start + strings + LENGTH - 1
    return np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), ends.tolist())], np.uint64)


def texts_in(column: pa.Array) -> Iterator[bytes]:
    """The texts of a batch one by one, so that only one is held twice."""
    return (text.as_py() for text in column.cast(pa.binary()))


def repeated_grams(docs: DataFrame) -> HashSet:
    """Hashes under which more than one stretch is filed, and possibly some others."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [grams for text in texts_in(batch.column(0)) for _, _, grams in stretches(text)]
            gram, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(times)], names=["gram", "times"])

    counts = docs.filter(F.octet_length("text") >= LENGTH).select("text").mapInArrow(listed, "gram long, times long")
    return HashSet(counts.groupBy("gram").agg(F.sum("times").alias("times")).filter("times > 1"), F.col("gram"))


def file_texts(docs: DataFrame, wanted: HashSet) -> DataFrame:
    """The stretches of every different text of ``docs`` whose gram is in ``wanted``, and the rows that have it (``copies``)."""

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, columns = [], [[np.zeros(0, np.int64)] for _ in range(4)]
            for text in texts_in(batch.column(0)):
                for found in stretches(text):
                    start, strings, grams = (column[wanted.has(found[2])] for column in found)
                    ids += [hashlib.md5(text).digest()] * len(start)
                    for column, values in zip(columns, (start, strings, grams, stretch_ids(text, start, strings))):
                        column.append(values.astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), *(pa.array(np.concatenate(c)) for c in columns)], names=[c.split()[0] for c in WHERE.split(", ")])

    found = docs.filter(F.octet_length("text") >= LENGTH).select("text").mapInArrow(filed, WHERE)
    return found.groupBy("text_id", "start", "strings", "gram", "stretch").agg(F.count("*").alias("copies"))


def texts_of(docs: DataFrame, wanted: HashSet) -> DataFrame:
    """The bytes of stretches in ``wanted``, and possibly of some others, each once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, bytes] = {}
            for text in texts_in(batch.column(0)):
                for start, strings, _ in stretches(text):
                    ids = stretch_ids(text, start, strings)
                    for i in np.flatnonzero(wanted.has(ids)).tolist():
                        found[ids[i].astype(np.int64).item()] = text[start[i]:start[i] + strings[i] + LENGTH - 1]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], names=["stretch", "bytes"])

    return docs.filter(F.octet_length("text") >= LENGTH).select("text").mapInArrow(read, "stretch long, bytes binary").dropDuplicates(["stretch"])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The text's suffixes in the order of their first ``LENGTH`` bytes at least, sorted in two stages.

    Suffixes smaller than their successors are sorted directly. The others follow
    from these: going through the buckets of first bytes in order, each suffix puts
    the one before it into that one's bucket.
    """
    size, raw = len(text), text.tobytes()
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    # In a run of equal bytes, the change after it decides.
    change = np.where(step != 0, np.arange(size), size)
    smaller = step[np.minimum.accumulate(change[::-1])[::-1]] > 0
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i:i + LENGTH]), np.int64)
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))
    order = []
    for byte in range(256):
        before = []
        new = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(new):
            order.append(new)
            new = new[new > 0] - 1
            new = new[~smaller[new]]
            before.append(new[text[new] > byte])
            new = new[text[new] == byte]
        order.append(direct[byte])
        new = direct[byte][direct[byte] > 0] - 1
        before.append(new[~smaller[new]])
        new = np.concatenate(before)
        new = new[np.argsort(text[new], kind="stable")]
        bytes_, at = np.unique(text[new], return_index=True)
        for first, part in zip(bytes_.tolist(), np.split(new, at[1:])):
            induced[first].append(part)
    return np.concatenate(order)


def same_as_next(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each suffix has ``LENGTH`` bytes in common with the next in order."""
    padded = np.concatenate([text, np.zeros(LENGTH + 8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(text) + LENGTH, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    pairs = np.arange(len(order) - 1)
    for at in range(0, LENGTH, 8):
        pairs = pairs[words[order[pairs] + at] == words[order[pairs + 1] + at]]
    same = np.zeros(len(order), bool)
    same[pairs] = True
    return same


def repeated_strings(parts: list[bytes], copies: list[int]) -> list[np.ndarray]:
    """Which strings of each stretch occur again, in it, in its copies or in another."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    strings = [len(p) - LENGTH + 1 for p in parts]
    # Strings that reach from one stretch into the next weigh nothing.
    weight = np.concatenate([np.repeat([n, 0], [s, LENGTH - 1]) for n, s in zip(copies, strings)])
    order = suffix_array(text)
    run = np.cumsum(~same_as_next(text, order))
    run = np.concatenate([[0], run[:-1]])
    again = np.zeros(len(text), bool)
    again[order] = np.bincount(run, weight[order])[run] > 1
    return [again[end - len(p):end - LENGTH + 1] for p, end in zip(parts, np.cumsum([len(p) for p in parts]).tolist())]


def ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true marks."""
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def compare(rows: DataFrame) -> DataFrame:
    """Repeated strings (``stretch``, ``low`` and ``high``, excluded) among the stretches of each gram."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        block, size = [], 0
        for _, group in groupby((r for b in batches for r in b.to_pylist()), key=lambda r: r["gram"]):
            block += group
            size = sum(len(r["bytes"]) for r in block)
            if size >= BLOCK:
                yield block
                block = []
        if block:
            yield block

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = repeated_strings([r["bytes"] for r in block], [r["copies"] for r in block])
            rows = [(r["stretch"], low, high) for r, marks in zip(block, found) for low, high in zip(*(x.tolist() for x in ranges(marks)))]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3, names=["stretch", "low", "high"])

    placed = rows.repartition("gram").sortWithinPartitions("gram", "stretch")
    return placed.select("gram", "stretch", "bytes", "copies").mapInArrow(compared, "stretch long, low long, high long")


def compare_many(rows: DataFrame) -> DataFrame:
    """The same for grams with more stretches than one task compares: by their strings' checksums, over all tasks."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                strings = len(r["bytes"]) - LENGTH + 1
                ids = [xxhash.xxh3_128_digest(r["bytes"][i:i + LENGTH]) for i in range(strings)]
                yield pa.RecordBatch.from_arrays([pa.array([r["stretch"]] * strings), pa.array(range(strings), pa.int64()), pa.array([r["copies"]] * strings), pa.array(ids, pa.binary())], names=["stretch", "low", "copies", "id"])

    strings = cut(rows.select("stretch", "bytes", "copies").mapInArrow(listed, "stretch long, low long, copies long, id binary"))
    again = strings.groupBy("id").agg(F.sum("copies").alias("n")).filter("n > 1")
    return strings.join(again, "id", "left_semi").select("stretch", "low", (F.col("low") + 1).alias("high"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per ``text_id``, the ``spans`` of bytes (start, end) that repeated strings cover, unmerged."""
    filed = cut(file_texts(docs, repeated_grams(docs)))
    different = cut(filed.groupBy("gram", "stretch").agg(F.sum("copies").alias("copies"), F.first("strings").alias("strings")))
    groups = different.groupBy("gram").agg(F.count("*").alias("stretches")).filter("stretches > 1")
    open_ = cut(different.join(groups, "gram"))
    texts = cut(open_.join(texts_of(docs, HashSet(open_, F.col("stretch"))), "stretch"))
    parts = compare(texts.filter(F.col("stretches") <= TOGETHER)).union(compare_many(texts.filter(F.col("stretches") > TOGETHER)))
    whole = different.filter("copies > 1").select("stretch", F.lit(0).cast("long").alias("low"), F.col("strings").alias("high"))
    found = filed.join(whole.union(parts), "stretch")
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + LENGTH - 1).alias("end"))
    return found.groupBy("text_id").agg(F.collect_set(span).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a repeated string of 400 bytes covers from all texts of ``docs`` (``doc_id``, ``text``).

    Strings are repeated if they start anywhere else, in the same text too; they
    are judged on the texts as given, and no occurrence stays. Texts are UTF-8
    bytes; null and shorter ones lose nothing. Returns a row per row of ``docs``:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (start and end of each
    removed run) and ``kept``, the bytes that stay, which may begin or end within a
    character.
    """

    columns = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = cut(repeated_spans(docs))
    # Only texts that may lose something are moved to where their spans are.
    losing = HashSet(spans, F.xxhash64("text_id"))

    def choose(loses: bool) -> DataFrame:
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.filter(pa.array(losing.has(batch.column("hash").to_numpy().astype(np.uint64)) == loses)) for batch in batches)

        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.unhex(F.md5("text")))
        return texts.withColumn("hash", F.xxhash64("text_id")).mapInArrow(chosen, f"doc_id {kind}, text string, text_id binary, hash long")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                rows = [cut_out(text, spans.as_py() or []) for text, spans in zip(texts_in(some.column("text")), some.column("spans"))]
                types = pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *map(pa.array, zip(*rows), types)], names=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    shorter = choose(True).join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(removed, f"doc_id {kind}, {columns}")
    size, none = F.octet_length("text").cast("long"), shorter.schema["removed"].dataType
    whole = choose(False).select("doc_id", size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.array().cast(none).alias("removed"), F.col("text").cast("binary").alias("kept"))
    return whole.union(shorter)


def cut_out(text: bytes, spans: list[dict]) -> tuple[int, int, list[dict], bytes]:
    """Bytes of the text and of the spans in it, these merged into runs, and what stays."""
    runs, kept, at = [], [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if runs and span["start"] <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], span["end"])
        else:
            runs.append(span)
    for run in runs:
        kept.append(text[at:run["start"]])
        at = run["end"]
    rest = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(rest), runs, rest
