"""Benchmark decontamination by spaced seeds.

A seed mask picks some words of a window and ignores the others. Windows of a
benchmark item and of a document that agree in the picked words hash alike, even
if ignored ones were replaced. Hits with the same shift between item and document
belong to one overlap. There the whole item is laid beside the document and compared
word by word, so an overlap may have replaced words anywhere.

Everything runs as built-in expressions. Only hashes meet in the join, and only
texts with a hit are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrek.llm.session import cut

#: Words a window picks (1) and ignores (0). Each mask picks five.
MASKS = ("11111", "1101011", "11001011")


def hashed_words(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, lower-cased."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def window_hashes(words: Column, mask: str) -> Column:
    """Hash of the picked words of every window, in text order; empty if the text is shorter."""
    picked = [i for i, bit in enumerate(mask) if bit == "1"]
    starts = F.when(F.size(words) >= len(mask), F.sequence(F.lit(0), F.size(words) - len(mask))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(mask), *(F.get(words, i + p) for p in picked)))


def sized(table: DataFrame, most_rows: int) -> DataFrame:
    """``table``, marked to be sent to all executors if it has ``most_rows`` or fewer; otherwise joins shuffle."""
    return F.broadcast(table) if table.count() <= most_rows else table


def seed_windows(texts: DataFrame) -> DataFrame:
    """A row for each window of ``words``: its ``seed``, first word ``at`` and ``width``; other columns stay."""
    seeds = F.concat(*(window_hashes(F.col("words"), m) for m in MASKS))
    rest = [c for c in texts.columns if c != "words"]
    # Exploding a column that is already computed keeps the loop over windows tight.
    rows = texts.select(*rest, F.size("words").alias("n_words"), seeds.alias("seeds")).select(*rest, "n_words", F.posexplode_outer("seeds").alias("n", "seed"))
    # The masks' windows follow each other in one list; a window's number gives its mask and place.
    at = width = F.lit(None).cast("int")
    before = F.lit(0)
    for mask in MASKS:
        own = F.greatest(F.col("n_words") - len(mask) + 1, F.lit(0))
        here = (F.col("n") >= before) & (F.col("n") < before + own)
        at, width = F.when(here, F.col("n") - before).otherwise(at), F.when(here, len(mask)).otherwise(width)
        before = before + own
    return rows.filter("seed is not null").select(*rest, "n_words", "seed", at.alias("at"), width.alias("width"))


def most_in_a_stretch(same: Column, width: Column) -> Column:
    """The most true values among any ``width`` in a row of an array of booleans."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(same) - width, F.lit(0)))
    return F.array_max(F.transform(starts, lambda i: F.size(F.filter(F.slice(same, i + 1, width), lambda s: s))))


def leaks(docs: DataFrame, benchmark: DataFrame, stretch: int = 20, similarity: float = 0.8, broadcast_rows: int = 300_000) -> DataFrame:
    """Benchmark items that occur in documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An item leaks into a document if ``stretch`` of its words in a row
    (all of them if it is shorter) stand there with at least the given share
    equal, place by place, and some window matches. Case, punctuation and spacing
    don't count. Returns one row per pair: ``doc_id``, ``text_hash``, ``item_id``,
    ``similarity`` of its best stretch and ``first_word``, where in the document
    its first matching window begins.

    Tables of windows or overlaps with up to ``broadcast_rows`` rows, of some 50
    bytes each, are sent to all executors; larger ones are shuffled. The results are
    the same.

    Items of fewer words than a mask picks can't be told from common phrases and
    are never found. Null and empty texts hold nothing. Repeated rows give one
    row, and leaks of a row with a null ``doc_id`` are reported under null.
    """
    items = benchmark.select("item_id", hashed_words(F.col("text")).alias("words")).distinct()
    key = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    windows = seed_windows(items).select("seed", "item_id", F.col("n_words").alias("item_words"), F.col("at").alias("item_at"), F.col("width").alias("item_width"))
    hits = seed_windows(texts.select(*key, hashed_words(F.col("text")).alias("words"))).join(sized(windows, broadcast_rows), "seed")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    needed = F.least(F.lit(stretch), F.col("item_words"))
    overlaps = cut(hits.groupBy(*key, "item_id", "item_words", shift).agg(F.min("item_at").alias("first")))
    same_text = F.col("o.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("o.text_hash") == F.col("t.text_hash"))
    both = texts.alias("t").join(sized(overlaps, broadcast_rows).alias("o"), same_text).join(items.alias("i"), F.col("o.item_id").eqNullSafe(F.col("i.item_id")) & (F.size("i.words") == F.col("item_words")))
    # The item's words before the document's first one have no counterpart.
    outside = F.greatest(-F.col("shift"), F.lit(0))
    there = F.slice(hashed_words(F.col("t.text")), F.greatest(F.col("shift"), F.lit(0)) + 1, F.col("item_words") - outside)
    same = F.zip_with(there, F.slice("i.words", outside + 1, F.size(there)), lambda a, b: a == b)
    checked = both.select("o.doc_id", "o.text_hash", "o.item_id", (F.col("shift") + F.col("first")).alias("first_word"), needed.alias("needed"), same.alias("same"))
    checked = checked.withColumn("similarity", most_in_a_stretch(F.col("same"), F.col("needed")) / F.col("needed"))
    return checked.filter(F.col("similarity") >= similarity).groupBy(*key, "item_id").agg(F.max("similarity").alias("similarity"), F.min("first_word").alias("first_word"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = 300_000) -> DataFrame:
    """``docs`` without the rows into which a benchmark item leaks; all columns stay."""
    leaked = leaks(docs, benchmark, broadcast_rows=broadcast_rows).select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct()
    leaked = sized(cut(leaked), broadcast_rows)
    return docs.join(leaked, docs.doc_id.eqNullSafe(leaked.leaked_id) & (F.xxhash64(docs.text) == leaked.leaked_hash), "left_anti")
