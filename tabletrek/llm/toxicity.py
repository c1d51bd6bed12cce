"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all terms of the examples. A term weighs the more,
the rarer it is in the corpus and the more its frequency differs between toxic and
other examples. A text's exact nearest examples by cosine vote, nearer ones more,
and the vote is calibrated to a probability. The examples are kept in an inverted
index in blocks. Terms that many examples have are scored first, for many texts at
once; each other term's greatest weight in a block bounds what the block's examples
can still reach, so blocks that can't matter are never searched and the result is
exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64
#: Blocks scored first, to learn what the others must reach.
FIRST_BLOCKS = 4
#: A term is frequent if one in so many examples has it.
FREQUENT = 20
#: Texts whose frequent terms are scored together.
TOGETHER = 64
NO_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words of letters."""
    return (text or "").lower().encode().translate(NO_LETTERS).split()


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + sizes[i] - 1`` for every ``i``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(first - before, sizes) + np.arange(sizes.sum())


def unit_vector(terms: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms in ascending order and their weights, scaled to length one; terms that weigh nothing are left out."""
    order = np.argsort(terms)
    order = order[weight[terms[order]] > 0]
    at = terms[order].astype(np.int64)
    weights = (1 + np.log(counts[order])) * weight[at]
    return at, weights / (np.linalg.norm(weights) or 1)


@dataclass
class ExampleIndex:
    """Labelled examples in blocks, with each term's postings and greatest weight by block.

    ``vectors`` holds each example's term numbers, ascending, and their weights.
    """

    vocabulary: dict[bytes, int]
    weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    vectors: list[tuple[np.ndarray, np.ndarray]]
    base_rate: float
    slope: tuple[float, float] = (0.0, 0.0)
    posting_example: np.ndarray = field(init=False)
    posting_weight: np.ndarray = field(init=False)
    #: By frequent term, its weight in every example.
    frequent: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        term = np.concatenate([at for at, _ in self.vectors] or [np.zeros(0, dtype=np.int64)])
        example = np.repeat(np.arange(len(self.vectors)), [len(at) for at, _ in self.vectors])
        weights = np.concatenate([w for _, w in self.vectors] or [np.zeros(0)]).astype(np.float32)
        often = np.bincount(term, minlength=len(self.vocabulary)) * FREQUENT >= max(1, len(self.vectors))
        #: A frequent term's row in ``frequent``, -1 for the others.
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        self.frequent = np.zeros((often.sum(), len(self.vectors)), dtype=np.float32)
        self.frequent[self.row[term[often[term]]], example[often[term]]] = weights[often[term]]
        term, example, weights = (part[~often[term]] for part in (term, example, weights))
        order = np.lexsort((example, term))
        term, self.posting_example, self.posting_weight = term[order], example[order].astype(np.int32), weights[order]
        # A run is the postings of one term in one block.
        block = self.posting_example // BLOCK
        starts = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(block) != 0)]) if len(term) else np.zeros(0, dtype=np.int64)
        self.run_start, self.run_size, self.run_block = starts, np.diff(np.r_[starts, len(term)]), block[starts]
        self.run_most = np.maximum.reduceat(self.posting_weight, starts) if len(term) else np.zeros(0, dtype=np.float32)
        self.term_runs = np.searchsorted(term[starts], np.arange(len(self.vocabulary) + 1))
        self.vectors = []

    def vector(self, found: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of a text's known terms, as a unit vector, from its words' counts."""
        at = np.fromiter((self.vocabulary.get(word, -1) for word in found), np.int64, len(found))
        counts = np.fromiter(found.values(), np.int64, len(found))
        return unit_vector(at[at >= 0], counts[at >= 0], self.weight)

    def by_frequent_terms(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What frequent terms add to each vector's cosine with every example."""
        wanted = np.zeros((len(vectors), len(self.frequent)), dtype=np.float32)
        for i, (at, weights) in enumerate(vectors):
            rows = self.row[at]
            wanted[i, rows[rows >= 0]] = weights[rows >= 0]
        return wanted @ self.frequent

    def nearest_of_all(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int, themselves: bool = False) -> Iterator[list[tuple[float, int]]]:
        """:meth:`nearest` of each vector; if they are the examples ``themselves``, none is its own neighbour."""
        for first in range(0, len(vectors), TOGETHER):
            some = vectors[first : first + TOGETHER]
            for i, (vector, cosine) in enumerate(zip(some, self.by_frequent_terms(some)), first):
                yield self.nearest(*vector, k, i if themselves else -1, cosine)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int, but: int = -1, cosine: np.ndarray | None = None) -> list[tuple[float, int]]:
        """The ``k`` examples of greatest cosine above zero, without example ``but``.

        ``cosine`` is the vector's row of :meth:`by_frequent_terms`, if it is known.
        """
        if not len(at) or not len(self.ids):
            return []
        cosine = (self.by_frequent_terms([(at, weights)])[0] if cosine is None else cosine).astype(np.float64)
        if 0 <= but:
            cosine[but] = -1
        sizes = self.term_runs[at + 1] - self.term_runs[at]
        runs, of_term = ranges(self.term_runs[at], sizes), np.repeat(weights, sizes)
        blocks = self.run_block[runs]
        reached = np.maximum.reduceat(cosine, np.arange(0, len(cosine), BLOCK))
        bound = reached + np.bincount(blocks, of_term * self.run_most[runs], len(reached)) + 1e-6
        chosen = np.zeros(len(bound), dtype=bool)
        chosen[first := np.argsort(-bound, kind="stable")[: FIRST_BLOCKS + k // BLOCK]] = True
        for _ in range(2):
            inside = chosen[blocks]
            lengths = self.run_size[runs[inside]]
            postings = ranges(self.run_start[runs[inside]], lengths)
            cosine += np.bincount(self.posting_example[postings], np.repeat(of_term[inside], lengths) * self.posting_weight[postings], len(cosine))
            if 0 <= but:
                cosine[but] = -1
            # Only blocks that may hold one of the nearest are searched too.
            least = np.partition(cosine, -k)[-k] if len(cosine) > k else 0.0
            chosen = bound >= least
            chosen[first] = False
            if not chosen.any():
                break
        near = np.flatnonzero(cosine > max(1e-9, least - 1e-12))
        return [(float(cosine[i]), int(i)) for i in near[np.lexsort((near, -cosine[near]))][:k]]

    def vote(self, near: list[tuple[float, int]], k: int) -> float:
        """Share of toxic votes, weighted by cosine; missing neighbours vote at the base rate."""
        missing = (k - len(near)) * 0.05 + 0.05
        return (sum(c for c, i in near if self.toxic[i]) + missing * self.base_rate) / (sum(c for c, _ in near) + missing)

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope[0] * (vote - 0.5) + self.slope[1], -30, 30))))


def documents_with(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """In how many of all documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                n[[i for word in set(words(text.as_py())) if (i := vocabulary.get(word)) is not None]] += 1
        there = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(n[there])], names=["term", "n"])

    total = np.zeros(len(vocabulary), dtype=np.int64)
    # One row per known term, so their number is bounded as the examples' is.
    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return total


def label_gain(toxic: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of terms in ``n`` examples, ``toxic`` of them toxic, against the examples' share of toxic ones."""
    part = lambda k, rate: np.where(k > 0, k * np.log(np.maximum(k, 1) / (n * max(rate, 1e-9))), 0.0)
    return np.maximum(2 * (part(toxic, share) + part(n - toxic, 1 - share)), 0.0)


def fit(docs: DataFrame, labels: DataFrame, k: int = 15, examples: int = 4000) -> ExampleIndex:
    """Index about ``examples`` labelled texts, half of them toxic where there are as many.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1); rows with a null in either are left out. Examples are picked by a
    hash of their ids, which bounds the fit at any corpus size. All their terms are
    kept. How rare a term is, is counted over all of ``docs``.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null").distinct()
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    base_rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity examples")), F.lit(1 << 30)) / (1 << 30)
    picked = labels.filter(F.when(F.col("toxic") == 1, draw < examples / 2 / max(1, sizes.get(1, 0))).otherwise(draw < examples / 2 / max(1, sizes.get(0, 0))))

    @F.arrow_udf("struct<words array<binary>, counts array<int>>")
    def word_counts(texts: pa.Array) -> pa.Array:
        counted = [Counter(words(t.as_py())) for t in texts]
        lists = [pa.array([list(c) for c in counted], pa.list_(pa.binary())), pa.array([list(c.values()) for c in counted], pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(lists, names=["words", "counts"])

    # The examples' number is bounded, so they can be sent to where the texts are, and their words to the driver.
    texts = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(picked), "doc_id")
    found = texts.select("doc_id", "toxic", F.xxhash64("text").alias("text_hash"), word_counts("text").alias("w")).select("doc_id", "toxic", "text_hash", "w.*").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("text_hash", "ascending"), ("toxic", "ascending")]).combine_chunks()
    ids, toxic = np.array(found["doc_id"].to_pylist(), dtype=object), found["toxic"].to_numpy() == 1
    ends = np.cumsum(pc.list_value_length(found["words"]).to_numpy()).astype(np.int64)
    flat = pc.list_flatten(found["words"])
    known = pc.unique(flat).sort()
    term, counts = pc.index_in(flat, known).to_numpy(), pc.list_flatten(found["counts"]).to_numpy()
    vocabulary = {word: i for i, word in enumerate(known.to_pylist())}
    in_toxic = np.repeat(toxic, np.diff(ends, prepend=0))
    n, bad = np.bincount(term, minlength=len(vocabulary)), np.bincount(term[in_toxic], minlength=len(vocabulary))
    rarity = np.log((1 + docs.count()) / np.maximum(documents_with(docs, vocabulary), 1)) if vocabulary else np.zeros(0)
    weight = rarity * label_gain(bad, n, toxic.mean() if len(toxic) else 0.0)
    vectors = [unit_vector(term[a:b], counts[a:b], weight) for a, b in zip(np.r_[0, ends], ends)]
    # Alike examples side by side make the blocks' bounds tight.
    order = sorted(range(len(vectors)), key=lambda i: int(vectors[i][0][vectors[i][1].argmax()]) if len(vectors[i][0]) else -1)
    vectors = [vectors[i] for i in order]
    index = ExampleIndex(vocabulary, weight, ids[order], toxic[order], vectors, base_rate)
    votes = np.array([index.vote(near, k) for near in index.nearest_of_all(vectors, k, themselves=True)])
    index.slope = _calibrate(votes, index.toxic, base_rate)
    return index


def _calibrate(votes: np.ndarray, toxic: np.ndarray, base_rate: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to labels, as frequent as in the corpus."""
    odds = np.log((base_rate + 1e-6) / (1 - base_rate + 1e-6))
    if not 0 < toxic.sum() < len(toxic):
        return 0.0, float(odds)
    weight = np.where(toxic, base_rate / toxic.mean(), (1 - base_rate) / (1 - toxic.mean()))
    x, beta = np.stack([votes - 0.5, np.ones(len(votes))], axis=1), np.array([1.0, odds])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (weight * (toxic - p)) - 1e-2 * beta
        beta = beta + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), grad)
    return float(beta[0]), float(beta[1])


def toxicity(text: Column, index: ExampleIndex, k: int = 15) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples as text.

    The whole text is used. Null and empty texts, and those without a known
    term, score as texts without near examples do, and have no evidence.
    """

    @F.arrow_udf("score double, evidence array<string>")
    def of_batch(texts: pa.Array) -> pa.Array:
        vectors = [index.vector(Counter(words(text.as_py()))) for text in texts]
        keys = [at.tobytes() + weights.tobytes() for at, weights in vectors]
        different = dict(zip(keys, vectors))
        found = {key: (index.probability(index.vote(near, k)), [str(index.ids[i]) for _, i in near]) for key, near in zip(different, index.nearest_of_all(list(different.values()), k))}
        rows = [found[key] for key in keys]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.list_(pa.string()))], names=["score", "evidence"])

    return of_batch(text)
