"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For every bit a binary classifier over
byte n-grams tells the languages with a 1 from those with a 0. A text's margins
are compared with all codewords, and the nearest one wins: a single classifier
that errs on a text is outvoted by the others. Bits that separate a language
badly in training count less in its distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed n-gram counts a text is described by.
DIMS = 4096
#: n-gram lengths in bytes, each with the odd multipliers that hash it.
NGRAMS = ((40503, 60493), (30011, 52711, 44497), (21089, 33391, 57649, 48679))
UNKNOWN = "und"
NO_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed n-gram counts of the whole text's letters."""
    data = b" " + b" ".join(text.lower().encode().translate(NO_LETTERS).split()) + b"    "
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(DIMS)
    n = len(codes) - 3
    for factors in NGRAMS:
        mixed = sum(codes[i : n + i] * np.uint32(f) for i, f in enumerate(factors)) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(20), minlength=DIMS)
    return (np.sqrt(counts) / np.sqrt(counts.sum())).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A -1/1 codeword row for each of ``n`` classes, with both values in every column.

    Up to five classes get all distinct splits in two. More get the code with
    the largest least distance among random ones of about ``10 * log2(n)`` bits.
    """
    if n <= 5:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest], dtype=int).reshape(-1, n).T
    random, best, most = np.random.default_rng(1), None, -1
    for _ in range(200):
        code = random.choice((-1, 1), size=(n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        alike = code @ code.T - code.shape[1] * np.eye(n, dtype=int) * 2
        if (least := (code.shape[1] - alike.max()) // 2) > most:
            best, most = code, least
    return best


@dataclass
class LanguageModel:
    """Codewords, their bits' classifiers and the weight of each bit for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    offset: np.ndarray
    trust: np.ndarray
    sharpness: float

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Loss-weighted distance of each row of margins from each codeword."""
        loss = np.log1p(np.exp(-2 * margins[:, None, :] * self.code[None]))
        return (loss * self.trust[None]).sum(axis=2)

    def shares(self, distances: np.ndarray) -> np.ndarray:
        """Probabilities of the languages, from their distances."""
        lead = np.exp(-self.sharpness * (distances - distances.min(axis=1, keepdims=True)))
        return lead / lead.sum(axis=1, keepdims=True)


def _without_bits(languages: list[str]) -> LanguageModel:
    """A model of no language or one, which takes no classifier."""
    n = len(languages)
    return LanguageModel(languages, np.zeros((n, 0)), np.zeros((DIMS, 0)), np.zeros(DIMS), np.zeros(0), np.zeros((n, 0)), 1.0)


def fit(docs: DataFrame, per_language: int = 600, ridge: float = 0.02) -> LanguageModel:
    """Fit the bits' classifiers on labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    About ``per_language`` rows of each language, picked by a hash of their ids,
    are used; that bounds the fit at any corpus size. Each sends a vector of
    fixed size to the driver, not its text. Rows without text or language are
    left out. Without any labelled row the model knows no language.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return _without_bits([])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).astype(np.float16).tobytes() for t in texts], pa.binary())

    rows = labelled.filter(draw < share[F.col("lang")]).select("lang", vectors("text").alias("v")).collect()
    rows = sorted((r.lang, bytes(r.v)) for r in rows)
    languages = sorted({lang for lang, _ in rows})
    if len(languages) < 2:
        return _without_bits(languages)
    truth = np.searchsorted(languages, [lang for lang, _ in rows])
    x = np.stack([np.frombuffer(v, dtype=np.float16) for _, v in rows]).astype(np.float32)
    centre = x.mean(axis=0)
    x -= centre
    code = codewords(len(languages))
    # The 1 stands for a constant feature, so that bits with uneven sides get their offset.
    inverse = np.linalg.inv((x @ x.T).astype(float) + 1 + ridge * np.eye(len(x)))
    solved = inverse @ code[truth]
    # What each row's margins would be had it not been in the sample.
    held_out = code[truth] - solved / np.diag(inverse)[:, None]
    right = held_out * code[truth] > 0
    trust = np.stack([right[truth == k].mean(axis=0) for k in range(len(languages))]) + 1e-3
    model = LanguageModel(languages, code, x.T @ solved, centre, solved.sum(axis=0), trust / trust.sum(axis=1, keepdims=True), 1.0)
    distances = model.distances(held_out)

    def surprise(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(model.shares(distances)[np.arange(len(truth)), truth] + 1e-9).mean()

    model.sharpness = min((1, 2, 4, 8, 16, 32, 64), key=surprise)
    return model


def predict(text: Column, model: LanguageModel, least_lead: float = 0.2) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``ambiguous`` for a text column.

    The whole text is used. ``score`` is the probability of the nearest codeword.
    A text is ambiguous if it leads the runner-up by less than ``least_lead``.
    Null texts and those without a letter give ``und``, score 0, not ambiguous,
    and so does every text if the model knows no language.
    """

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def of_batch(texts: pa.Array) -> pa.Array:
        names = np.full(len(texts), UNKNOWN, dtype=object)
        scores, unsure = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        for start in range(0, len(texts), 512):
            block = [(start + i, t) for i, x in enumerate(texts[start : start + 512]) if (t := x.as_py()) and any(map(str.isalpha, t))]
            if block and model.languages:
                margins = (np.stack([features(t) for _, t in block]) - model.centre) @ model.weights + model.offset
                shares = np.sort(p := model.shares(model.distances(margins)), axis=1)
                at = [i for i, _ in block]
                names[at] = np.array(model.languages, dtype=object)[p.argmax(axis=1)]
                scores[at] = shares[:, -1]
                unsure[at] = shares[:, -1] - shares[:, -2] < least_lead if len(model.languages) > 1 else False
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)], names=["lang_pred", "score", "ambiguous"])

    return of_batch(text)
