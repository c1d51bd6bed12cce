"""Fingerprints and their components against plain comparisons of everything with everything."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tabletrek.llm import components, simhash


def reference_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] if len(words) > 2 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_components(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_fingerprints(odd_docs):
    for row in odd_docs.collect():
        if len(row.text or "") < 1000:
            assert simhash.fingerprint(row.text, 3) == reference_print(row.text)


def test_near_links_connect_what_all_pairs_connect(spark):
    random.seed(5)
    prints = {random.getrandbits(64) for _ in range(60)}
    for p in list(prints):  # near copies, chains of them, and one dense group
        for _ in range(random.choice((0, 1, 3))):
            p ^= sum({1 << random.randrange(64) for _ in range(random.randint(1, 4))})
            prints.add(p)
    prints |= {0xFF00FF << 20 ^ i for i in range(300)}
    prints = sorted(prints)
    nodes = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fp long, id long")
    for radius in (0, 1, 2, 3):
        got = reference_components([tuple(r) for r in simhash.near_links(nodes, radius).collect()], range(len(prints)))
        pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= radius]
        assert got == reference_components(pairs, range(len(prints)))


def test_bit_planes_find_exactly_the_near_pairs():
    random.seed(6)
    sizes = np.array([1, 70, 2, 130, 64])
    prints = np.array([random.getrandbits(4) << 60 | random.getrandbits(3) << 30 for _ in range(sizes.sum())], dtype=np.uint64)
    starts = np.cumsum(sizes) - sizes
    want = {(i, j) for s, n in zip(starts, sizes) for i in range(s, s + n) for j in range(i + 1, s + n) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}
    assert {(int(a), int(b)) for a, b in zip(*simhash.linked_in_groups(prints, sizes, 2))} == want


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in components.component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    want = reference_components(links, {n for link in links for n in link})
    assert got == {n: c for n, c in want.items() if n != 200}


def test_odd_documents(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs, 3, 2).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: r for r in rows}
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == "0" * 16
    assert {found[i].component_id for i in (3, 4, 5)} == {3}
    assert found[None].component_id is None
    assert simhash.near_duplicates(odd_docs.limit(0), 3, 2).count() == 0
