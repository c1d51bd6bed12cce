"""Token counts and packed pieces against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabletrek.llm import bpe, packing, token_counts

ODD = ["", " ", "  a  b ", "a\n b", "a \n\nb", "it's 's they'll", "<|endoftext|> hi<|endoftext|>", "日本語 \U0001f600 a\tb", "\r\n\r\n", "é　 x", "١٢٣ ¼ a_b", "a\x1fb c\x85d", "a​ ‍b"]


def test_counts_equal_the_library(spark, odd_docs, vocabulary, small_tables):
    library = Tokenizer.from_file(vocabulary)
    length = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    cache = token_counts.PieceCache(bpe.load(vocabulary), {"a": 1})
    assert [cache.tokens(t) for t in ODD] == list(map(length, ODD))
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("text").unionAll(odd_docs.select("text"))
    frequent = token_counts.frequent_pieces(docs, vocabulary)
    assert len(frequent) > 100
    for r in docs.select("text", token_counts.token_count(F.col("text"), vocabulary, frequent).alias("n")).collect():
        assert r.n == length(r.text)
    assert token_counts.frequent_pieces(docs.limit(0), vocabulary) == {}


def test_local_search_fills_what_best_fit_leaves():
    packed = packing.Packing([6, 5, 5, 4, 4, 3, 3], 15)
    assert packed.sequences() == 2
    random.seed(1)
    lengths = [random.randint(400, 1200) for _ in range(2000)]
    packed = packing.Packing(lengths, 2048)
    before = packed.sequences()
    packed.improve()
    assert packed.sequences() < before
    sums = defaultdict(int)
    for item, to in enumerate(packed.of):
        sums[to] += lengths[item]
    assert max(sums.values()) <= 2048 and {k: v for k, v in enumerate(packed.fill) if v} == dict(sums)


def test_pieces_are_whole_documents_in_gapless_sequences(odd_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = odd_docs.filter("doc_id is not null").distinct()
    rows = packing.pack(docs, vocabulary, capacity=64, end_id=0).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc in docs.collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted(by_doc[doc.doc_id], key=lambda r: r.piece)
        assert sum(p.length for p in pieces) == len(ids) and all(p.length == 64 for p in pieces[1:])
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(odd_docs, vocabulary).count() == packing.pieces(odd_docs, vocabulary, 2048, 0).count()
    assert packing.pack(odd_docs.limit(0), vocabulary).count() == 0


def test_texts_of_millions_of_blanks(vocabulary):
    library, encoding = Tokenizer.from_file(vocabulary), bpe.load(vocabulary)
    for text in ("word" + " " * 2_000_000 + "word", "a " + "\n" * 1_200_000 + "b c"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(encoding, text).tolist() == ids
        assert token_counts.PieceCache(encoding, {}).tokens(text) == len(ids)
