"""Near duplicates by SimHash fingerprints.

Every text gets a 64-bit fingerprint in which each bit is the majority vote of
its word shingles' hashes. Two texts are linked if their fingerprints differ in
at most ``radius`` bits, and a component is everything reachable over links.

Finding the links takes no comparison of everything with everything:

* Equal fingerprints are one node, whatever the number of copies.
* Fingerprints at most ``radius`` bits apart differ in at most ``radius`` of
  their eight bytes, so they agree in all bytes outside some choice of
  ``radius`` bytes. Each fingerprint is filed once per choice, under its other
  bytes. A file holds at most ``256 ** radius`` fingerprints, however large the
  corpus and however many near copies it has.
* Within a file, distances come from bit planes: plane ``b`` holds bit ``b`` of
  64 fingerprints in one machine word, and carry-save counters add up 64
  distances with a few bitwise operations per plane.
* A file reports only who belongs together, one row per fingerprint at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrek.llm.components import component_labels
from tabletrek.llm.session import cut

HASH_SEED = 42
#: Shingles whose votes are unpacked at once: 64 bytes each.
VOTE_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote of the shingles' XXH64 hashes; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), VOTE_BLOCK):
        bits = np.unpackbits(hashes[i : i + VOTE_BLOCK].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """:func:`fingerprint` of a text column, as a signed long with the same bits."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(prints.view(np.int64))

    return of_batch(text)


def linked_in_groups(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` with ``a < b`` of all pairs within ``radius`` inside each group.

    ``prints`` holds the groups' members one group after the other. All groups
    are searched together: in turn ``k``, member ``k`` of every group that has
    one is compared with its group's later members. A group fills whole words of
    64 members, so a word never mixes groups.
    """
    by_size = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[by_size]
    sizes = sizes[by_size]
    words = (sizes + 63) // 64
    first_word = np.cumsum(words) - words
    group_of_word = np.repeat(np.arange(len(sizes)), words)
    word_in_group = np.arange(len(group_of_word)) - first_word[group_of_word]
    # Where in `prints` each of a word's 64 lanes comes from; lanes past the end are masked out.
    lanes = word_in_group[:, None] * 64 + np.arange(64)
    used = lanes < sizes[group_of_word][:, None]
    source = np.where(used, starts[group_of_word][:, None] + lanes, 0)
    pack = lambda bits: np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    valid = pack(used)
    members = prints[source]
    planes = [pack((members >> np.uint64(b)) & np.uint64(1) == 1) for b in range(64)]
    left, right = [], []
    for k in range(int(sizes[0]) - 1 if len(sizes) else 0):
        groups = int(np.searchsorted(-sizes, -(k + 1), side="left"))  # those with a member after k
        at = np.arange(int(first_word[groups - 1] + words[groups - 1]))
        at = at[word_in_group[at] >= k // 64]
        asked = starts[group_of_word[at]] + k
        query = prints[asked]
        later = valid[at] & np.where(word_in_group[at] == k // 64, ~np.uint64((2 << (k % 64)) - 1), ~np.uint64(0))
        ones, twos, fours = (np.zeros(len(at), dtype=np.uint64) for _ in range(3))
        for b in range(64):
            differs = planes[b][at] ^ (np.uint64(0) - ((query >> np.uint64(b)) & np.uint64(1)))
            carry = ones & differs
            ones = ones ^ differs
            fours |= twos & carry
            twos = twos ^ carry
            if b % 16 == 15:  # abandon words in which every distance exceeds the radius
                near = later & ~(fours | (ones | twos, twos, twos & ones, np.uint64(0))[radius])
                live = near != 0
                if not live.all():
                    at, asked, query, later, near = at[live], asked[live], query[live], later[live], near[live]
                    ones, twos, fours = ones[live], twos[live], fours[live]
                if not len(at):
                    break
        if len(at):
            word, lane = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left.append(asked[word])
            right.append(source[at[word], lane])
    none = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the least position reachable over the pairs."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, least[a], low)
        np.minimum.at(new, least[b], low)
        new = new[new]
        if np.array_equal(new, least):
            return least
        least = new


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between ids that connect fingerprints as all near pairs would.

    ``nodes`` has one row per distinct fingerprint: ``fp`` and ``id``, which
    isn't null. ``radius`` is from 0 to 3 bits.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be from 0 to 3 bits")
    kept = [0xFFFFFFFFFFFFFFFF ^ sum(0xFF << (8 * i) for i in chosen) for chosen in combinations(range(8), radius)]
    kept = [m - (1 << 64) if m >> 63 else m for m in kept]
    files = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(kept)))
    filed = (
        nodes.select("fp", "id", F.explode(files).alias("file"))
        .groupBy("file.choice", "file.bytes")
        .agg(F.collect_list(F.struct("id", "fp")).alias("members"))
        .filter(F.size("members") > 1)
        .select(F.array_sort("members").alias("members"))
    )

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ids, prints = members.flatten().flatten()
            sizes = members.value_lengths().to_numpy().astype(np.int64)
            a, b = linked_in_groups(prints.to_numpy().view(np.uint64), sizes, radius)
            least = least_reachable(len(ids), a, b)
            linked = np.flatnonzero(least != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(least[linked]))], names=["a", "b"])

    kind = nodes.schema["id"].dataType.simpleString()
    return filed.mapInArrow(connect, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever
    their names. Returns one row per input row: ``doc_id``, ``fingerprint`` (16
    hex digits), ``component_id``, the smallest ``doc_id`` reachable over links,
    and ``text_hash``, which tells rows with one id apart. Null, empty and blank texts have fingerprint zero and are linked like
    any other. Repeated rows stay repeated, and texts that share an id count as
    linked. A row with a null id belongs to its exact copies' component, and has
    a null ``component_id`` if none of them has an id. An empty table gives an
    empty result.
    """
    prints = cut(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle_words).alias("fp")))
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    parts = component_labels(near_links(nodes.filter("id is not null"), radius))
    named = nodes.join(parts, nodes.id == parts.node, "left").select(F.col("fp").alias("node_fp"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, prints.fp == named.node_fp, "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "text_hash"
    )
