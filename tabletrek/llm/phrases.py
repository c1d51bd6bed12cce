"""Phrases whose words occur together far more often than apart, by Toivonen's method.

A sample of the documents proposes phrases. One pass over all documents counts
these and their negative border: phrases that aren't proposed, but whose parts
without the last and without the first word are. If a border phrase turns out to
be frequent, the sample missed it, and further passes count the longer phrases
that may be frequent because of it, until none is missing. Every count is exact;
the sample affects the work alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletrek.llm.hash_set import HashSet
from tabletrek.llm.session import cut

#: Words of the longest phrases.
LONGEST = 5
#: Share of the documents that proposes phrases.
SAMPLE = 0.03
#: Bytes of text that are counted together, about.
BLOCK = 3_000_000
#: Phrases sent to Spark at once.
SENT = 50_000

WORD, BLANK, MARK = range(3)
#: What every byte is, and its lower-case form. Marks end a piece of text.
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = MARK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
GAP = re.compile(rb"[ \t.,;:!?\n-\r]")
#: An odd number whose powers tell places apart.
BASE = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, phrase string, n long"


def extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are longer by one word; hashes of no words are those of their languages."""
    return (hashes + words) * BASE


def lang_hashes(langs: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang.encode()) for lang in langs], np.uint64)


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """Hashes of words, none of which is empty."""
    if not len(words):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    powers = np.multiply.accumulate(np.full(place.max() + 1, BASE, np.uint64))
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], offsets[:-1])
    return (sums ^ sums >> np.uint64(31)) * BASE


@F.arrow_udf(T.LongType())
def phrase_hash(langs: pa.Array, phrases: pa.Array) -> pa.Array:
    words = pc.split_pattern(phrases, " ")
    sizes, hashes, of_words = words.value_lengths().to_numpy(), lang_hashes(langs.to_pylist()), word_hashes(words.flatten())
    first = np.cumsum(sizes) - sizes
    for i in range(max(sizes, default=0)):
        longer = np.flatnonzero(sizes > i)
        hashes[longer] = extend(hashes[longer], of_words[first[longer] + i])
    return pa.array(hashes.astype(np.int64))


def phrase_set(phrases: DataFrame) -> HashSet:
    return HashSet(phrases.select(phrase_hash("lang", "phrase").alias("hash")), F.col("hash"))


@dataclass
class Part:
    """A text or part of one. Words that begin before the byte ``new`` are counted with the part before."""

    lang: str
    text: bytes
    new: int = 0


def parts(lang: str, text: bytes) -> Iterator[Part]:
    """The whole text, or overlapping parts of a text longer than a block."""
    start = new = 0
    while len(text) - new > BLOCK and (gap := GAP.search(text, new + BLOCK)):
        yield Part(lang, text[start:gap.start()], new - start)
        words = 0
        # The next part's first phrases begin up to four words before it.
        for start in range(gap.start() - 1, -1, -1):
            words += not GAP.match(text, start) and (start == 0 or GAP.match(text, start - 1) is not None)
            if words == LONGEST - 1:
                break
        new = gap.start()
    yield Part(lang, text[start:], new - start)


def count_phrases(block: list[Part], proposed: HashSet | None, frequent: HashSet | None) -> Iterator[pa.RecordBatch]:
    """Occurrences of phrases in a block of texts.

    Without sets, all phrases are counted. With ``proposed`` alone, those whose
    parts are in it. With both, those that this left out and whose parts may all be
    frequent.
    """
    langs = list(dict.fromkeys(part.lang for part in block))
    data = LOWER[np.frombuffer(b"".join(part.text + b"\n" for part in block), np.uint8)]
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
    start, size_of = edges[::2], edges[1::2] - edges[::2]
    piece = np.cumsum(kinds == MARK, dtype=np.int32)[start]
    begins = np.cumsum([0] + [len(part.text) + 1 for part in block[:-1]])
    part_of = np.searchsorted(begins, start, "right") - 1
    new = start >= (begins + [part.new for part in block])[part_of]
    lang = np.array([langs.index(part.lang) for part in block])[part_of]
    offsets = np.concatenate([[0], np.cumsum(size_of)]).astype(np.int32)
    coded = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[kinds == WORD])).dictionary_encode()
    ids, words, of_langs = coded.indices.to_numpy().astype(np.int64), coded.dictionary, pa.array(langs)
    hashes = word_hashes(words)
    del data, kinds, edges, start, part_of, coded

    def rows(lang_ids: np.ndarray, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([of_langs.take(pa.array(lang_ids)), phrases, pa.array(times.astype(np.int64))], names=["lang", "phrase", "n"])

    def told(times: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        found = np.flatnonzero(times)
        for some in np.split(found, range(SENT, len(found), SENT)):
            at = first[some]
            yield rows(lang[at], pc.binary_join_element_wise(*(words.take(pa.array(ids[at + i])) for i in range(size)), " "), times[some])

    yield rows(np.arange(len(langs)), pa.array([""] * len(langs)), np.bincount(lang[new], minlength=len(langs)))
    group, hash_of = lang, lang_hashes(langs)[lang]
    # By a phrase's first word: whether longer ones are worth counting, and were when only proposed ones were counted.
    open_ = was_open = np.ones(len(ids), bool)
    for size in range(1, LONGEST + 1):
        last = len(ids) - size + 1
        if last < 1:
            return
        at = np.flatnonzero((open_[:last] & open_[min(size - 1, 1):][:last]) & (piece[:last] == piece[size - 1:]))
        _, first, which = np.unique(group[at] << 32 | ids[at + size - 1], return_index=True, return_inverse=True)
        first = at[first]
        found = extend(hash_of[first], hashes[ids[first + size - 1]])
        was = was_open[first] & was_open[first + min(size - 1, 1)]
        now = np.where(was, (frequent or proposed).has(found), True) if proposed else np.ones(len(first), bool)
        times = np.bincount(which[new[at + size - 1]], minlength=len(first))
        if frequent:
            times[was] = 0
        yield from told(times, size)
        group, hash_of = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.uint64)
        group[at], hash_of[at] = which, found[which]
        still = was & proposed.has(found) if proposed else was
        open_, was_open = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        open_[at], was_open[at] = now[which], still[which]


def phrase_counts(docs: DataFrame, least: int, proposed: HashSet | None = None, frequent: HashSet | None = None) -> DataFrame:
    """Phrases that :func:`count_phrases` counts and that occur ``least`` times, per language.

    The empty phrase has the number of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                for part in parts(lang.as_py(), text.as_py()):
                    block.append(part)
                    size += len(part.text)
                    if size >= BLOCK:
                        yield from count_phrases(block, proposed, frequent)
                        block, size = [], 0
        if block:
            yield from count_phrases(block, proposed, frequent)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= least) | (F.col("phrase") == "") & (F.col("n") > 0))


def words_in(phrase: str) -> Column:
    return F.when(F.col(phrase) == "", 0).otherwise(F.size(F.split(phrase, " ")))


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``n``) of all phrases of up to five words that occur ``least`` times."""
    # A phrase that the sample misses costs less than one it wrongly proposes, whose border is counted for nothing.
    sample = phrase_counts(docs.sample(SAMPLE, seed=11), max(2, round(1.6 * least * SAMPLE))).filter("phrase <> ''")
    sample = cut(sample.select("lang", "phrase"))
    proposed = phrase_set(sample)
    found = cut(phrase_counts(docs, least, proposed))
    missed = found.filter((F.col("phrase") != "") & (words_in("phrase") < LONGEST)).join(sample, ["lang", "phrase"], "left_anti")
    if missed.isEmpty():
        return found
    # This pass also counts phrases whose parts it counts itself, so that none is left for another.
    more = phrase_counts(docs, least, proposed, phrase_set(found.filter("phrase <> ''").select("lang", "phrase")))
    return found.union(cut(more.filter("phrase <> ''")))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two to five words that stick together most, per language.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``, a null
    text as empty. A-Z are lower-cased, phrases don't reach across punctuation or
    line ends, and repeated rows count as often as they occur. A phrase that occurs
    ``a`` times is cut in two where that gives the lowest score ``1000 * a * n / (l * r)``,
    rounded down: its parts occur ``l`` and ``r`` times among ``n`` words. Phrases
    that occur only within one longer phrase are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the
    more frequent phrase, then to the first in byte order.
    """
    counts = cut(frequent_phrases(docs, least))
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words_in("phrase").alias("size")).filter("size > 1")
    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    inner = F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))
    within = phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a").drop("longer")

    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    times = lambda phrase, name: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(name))
    words = counts.filter("phrase = ''").select("lang", "n")
    cuts = cuts.join(times("first", "l"), ["lang", "first"]).join(times("rest", "r"), ["lang", "rest"]).join(words, "lang")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumns({"above": exact("a") * 1000 * exact("n"), "below": exact("l") * exact("r")}).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Each language's best are found within parts of it first, so that no task has all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    rows = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    return best(best(rows, "part"))\
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
