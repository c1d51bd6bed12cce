"""Exact token counts of whole texts without encoding the texts.

Byte-level BPE never merges across a single space between two visible
characters, so a text's tokens are the sum over its space-separated pieces, and
most pieces are words seen before. Their token counts come from two tables: one
of the corpus's frequent pieces, sent to all workers, and a cache in each worker
for the rest. No piece is ever shuffled.
"""

from __future__ import annotations

import math

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrek.llm import bpe

#: Pieces that a worker's cache holds at most; it starts anew when full.
CACHED = 400_000
#: Characters of the longest pieces that are remembered. Longer ones, such as lines of a language without blanks, are counted each time.
SHORT = 50
#: Groups of tasks whose sketches are merged before they meet in one task.
MEETINGS = 32


def frequent_pieces(docs: DataFrame, path: str, size: int = 10_000) -> dict[str, float]:
    """Token counts of about the ``size`` most frequent pieces of all texts.

    Each task sums its pieces up in a sketch of fixed size, and only sketches
    meet: first within ``MEETINGS`` groups of tasks, then those groups' sums. What
    the table holds affects speed alone, never a count.
    """
    tracked = F.lit(4 * size)
    pieces = docs.select(F.explode(F.split("text", " ")).alias("piece"), (F.spark_partition_id() % MEETINGS).alias("meeting")).filter(F.length("piece") <= SHORT)
    sums = pieces.groupBy("meeting").agg(F.call_function("approx_top_k_accumulate", "piece", tracked).alias("sum"))
    whole = sums.groupBy(F.lit("all")).agg(F.call_function("approx_top_k_combine", "sum", tracked).alias("sum"))
    top = whole.select(F.call_function("approx_top_k_estimate", "sum", F.lit(size)).alias("top")).first()
    encoding = bpe.load(path)
    return {row.item: piece_tokens(encoding, row.item) for row in (top.top if top else ())}


def piece_tokens(encoding: tiktoken.Encoding, piece: str) -> float:
    """Tokens of a piece after a space; NaN if they depend on what stands around it."""
    if not piece or piece[0].isspace() or piece[-1].isspace():
        return math.nan
    return bpe.count(encoding, " " + piece)


class PieceCache(dict):
    """Token counts by piece; encodes what it lacks."""

    def __init__(self, encoding: tiktoken.Encoding, frequent: dict[str, float]) -> None:
        super().__init__(frequent)
        self.encoding, self.frequent = encoding, frequent

    def __missing__(self, piece: str) -> float:
        if len(self) >= len(self.frequent) + CACHED:
            self.clear()
            self.update(self.frequent)
        count = piece_tokens(self.encoding, piece)
        if len(piece) <= SHORT:
            self[piece] = count
        return count

    def tokens(self, text: str) -> int:
        """Tokens of a whole text, as the tokenizer's library counts them."""
        first, *rest = text.split(" ")
        total = math.nan if first[-1:].isspace() or any(s in text for s in self.encoding.special_tokens_set) else sum(map(self.__getitem__, rest))
        if math.isnan(total):
            return len(bpe.encode(self.encoding, text))
        return bpe.count(self.encoding, first) + total


_caches: dict[str, PieceCache] = {}


def token_count(text: Column, path: str, frequent: dict[str, float]) -> Column:
    """Number of tokens of a text column under the byte-level BPE file at ``path``.

    Null and empty texts have none. No begin or end tokens are added; a special
    token's string within a text counts as that token. Texts of any length are
    counted whole. ``frequent`` comes from :func:`frequent_pieces`, or is empty.
    """

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        if path not in _caches:
            _caches[path] = PieceCache(bpe.load(path), frequent)
        return pa.array([_caches[path].tokens(t.as_py() or "") for t in texts], pa.int64())

    return of_batch(text)
