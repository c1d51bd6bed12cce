"""Quality rules on how much of a text repeats itself.

A suffix array over a text's words puts equal passages next to each other. The
common prefixes of neighbours are its maximal repeated passages; their spans,
joined where they overlap, give the share of the text that is repeated.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
#: Texts are searched together up to so many words; a longer text by itself.
BLOCK_WORDS = 1_000_000

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_covered_words": "long", "longest_repeat": "long",
}


class RepeatIndex:
    """Suffix order of a sequence of numbered words, as far as it holds repeats.

    ``ranks[k]`` numbers the runs of ``2 ** k`` words: equal runs share a number,
    and numbers follow the order of the runs. Each level sorts only what the one
    before left tied.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.n = len(words)
        sizes = np.bincount(words) if self.n else np.zeros(0, dtype=np.int64)
        rank = (np.cumsum(sizes) - sizes)[words]
        self.ranks, self.tied = [rank], [np.flatnonzero(sizes[words] > 1)]
        while len(tied := self.tied[-1]):
            width = 1 << (len(self.ranks) - 1)
            key = rank[tied] * (self.n + 1) + self._after(rank, tied, width)
            order = np.argsort(key, kind="stable")
            tied, key = tied[order], key[order]
            new = np.r_[True, key[1:] != key[:-1]]
            old = rank[tied]
            starts = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            rank = rank.copy()
            rank[tied] = old + first - starts[np.searchsorted(starts, np.arange(len(old)), side="right") - 1]
            again = np.r_[~new[1:], False] | ~new
            self.ranks.append(rank)
            self.tied.append(tied[again])

    def _after(self, rank: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank of what follows ``width`` words on, from 1; 0 past the end."""
        inside = at + width < self.n
        return np.where(inside, rank[np.minimum(at + width, self.n - 1)] + 1, 0)

    def in_repeated_triples(self) -> np.ndarray:
        """Whether each word lies in a run of three words that occurs more than once."""
        marked = np.zeros(self.n + 2, dtype=bool)
        if len(self.tied) > 1 and len(at := self.tied[1]):
            key = self.ranks[1][at] * (self.n + 1) + self._after(self.ranks[0], at, 2)
            _, inverse, sizes = np.unique(key, return_inverse=True, return_counts=True)
            at = at[sizes[inverse] > 1]
            for i in range(3):
                marked[at + i] = True
        return marked[: self.n]

    def longest_repeats(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of repeated passages of ``least`` words or more, and each one's greatest length."""
        level = min(least.bit_length() - 1, len(self.tied) - 1)
        at = self.tied[level]
        at = at[np.argsort(self.ranks[-1][at])]
        common = np.zeros(max(0, len(at) - 1), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = at[:-1] + common, at[1:] + common
            inside = np.maximum(a, b) < self.n
            same = inside & (self.ranks[k][np.minimum(a, self.n - 1)] == self.ranks[k][np.minimum(b, self.n - 1)])
            common[same] += 1 << k
        longest = np.maximum(np.r_[common, 0], np.r_[0, common])[: len(at)]
        return at[longest >= least], longest[longest >= least]


def measure(texts: list[str | None], least: int) -> np.ndarray:
    """A row of :data:`MEASURES` for each text; repeats count from ``least`` words on."""
    rows = np.zeros((len(texts), len(MEASURES)), dtype=np.int64)
    words: list[np.ndarray] = []
    numbers = count()
    for row, text in zip(rows, texts):
        data = (text or "").encode()
        found = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        row[:4] = (
            len(found), len(text or "") - len(data) + len(data.translate(None, BLANKS)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
        )
        # Each text numbers its words anew, so that no passage is shared between texts.
        known: defaultdict[bytes, int] = defaultdict(numbers.__next__)
        words.append(np.fromiter(map(known.__getitem__, found), dtype=np.int64, count=len(found)))
    index = RepeatIndex(np.concatenate(words or [np.zeros(0, dtype=np.int64)]))
    ends = np.cumsum(rows[:, 0])
    upto = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][np.r_[0, ends]])
    rows[:, 4] = upto(index.in_repeated_triples())
    starts, lengths = index.longest_repeats(least)
    edges = np.bincount(starts, minlength=index.n + 1) - np.bincount(starts + lengths, minlength=index.n + 1)
    rows[:, 5] = upto(np.cumsum(edges)[: index.n] > 0)
    np.maximum.at(rows[:, 6], np.searchsorted(ends, starts, side="right"), lengths)
    return rows


def repetition(text: Column, least: int = 5) -> Column:
    """Struct of :data:`MEASURES` for a text column, over whole texts.

    Words are runs of anything but ASCII blanks. ``word_chars`` are their
    characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier one, and ``n_repeat_words`` the words in
    runs of three that occur twice or more. ``n_covered_words`` lie in repeated
    passages of ``least`` words or more, of which ``longest_repeat`` is the
    longest. A null or empty text has zeros.
    """

    @F.arrow_udf(", ".join(f"{k} {v}" for k, v in MEASURES.items()))
    def of_batch(texts: pa.Array) -> pa.Array:
        rows, block, size = [np.zeros((0, len(MEASURES)), dtype=np.int64)], [], 0
        for text in texts:
            block.append(t := text.as_py())
            size += len(t or "") // 4
            if size >= BLOCK_WORDS:
                rows.append(measure(block, least))
                block, size = [], 0
        rows.append(measure(block, least))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(rows).T], names=list(MEASURES))

    return of_batch(text)


def repeats_little(measures: Column, most_covered: float = 0.4, longest: int = 100) -> Column:
    """Whether repeated passages cover at most a share of the words and none is longer than ``longest`` words."""
    return (measures.n_covered_words <= most_covered * measures.n_words) & (measures.longest_repeat <= longest)
