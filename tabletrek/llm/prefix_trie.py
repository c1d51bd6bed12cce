"""A trie of conversations: which of them begin with the same turns, and how much text that repeats.

Conversations are sorted by their turns over all tasks. Neighbours in that order
are linked by the number of turns they begin with in common, and a union-find takes
up these links from the deepest on: sets that meet at a depth have their branching
node there, and every turn between two such nodes is a node with one child. Each
task does so for its own stretch of conversations. Only nodes that hold the first
or the last conversation of a stretch can have members in others. What hangs below
them is contracted into those two conversations' paths, and the paths of all
stretches, two for each, are merged by the same union-find in one more task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.llm.session import cut

COUNTS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: Nodes of a stretch. Open ones, on its first or last path, have a turn, and ``ends`` in words instead of hashed.
PARTS = f"{COUNTS}, ends string, open boolean, path long, turn binary, size long"
#: Nodes merged over stretches, with the paths they were parts of.
MERGED = f"{COUNTS}, paths array<long>"


@dataclass
class Load:
    """What is known of a node: members that end in it or in finished nodes below, and these nodes."""

    members: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)

    def add(self, other: Load) -> None:
        self.members += other.members
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends += other.ends


@dataclass
class Tree:
    """Neighbouring rows that share their first ``depth`` turns. At first, one row with all of its turns."""

    first: int
    last: int
    turns: list[bytes]
    sizes: list[int]
    loads: dict[int, Load]
    depth: int = -1
    #: Finished nodes that don't know their parent yet.
    orphans: list[dict] = field(default_factory=list)

    def rise(self, depth: int, finish: Callable[[Tree, Load], Load]) -> None:
        """Finish the nodes below ``depth``, each after its children."""
        while self.depth > depth:
            above = finish(self, self.loads.pop(self.depth, None) or Load())
            self.depth -= 1
            self.loads.setdefault(self.depth, Load()).add(above)

    def absorb(self, other: Tree) -> None:
        """Take in the next tree, which has reached the same depth."""
        self.last = other.last
        self.orphans += other.orphans
        for depth, load in other.loads.items():
            self.loads.setdefault(depth, Load()).add(load)


def common(a: list[bytes], b: list[bytes]) -> int:
    """Number of turns that both begin with."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def link(trees: list[Tree], finish: Callable[[Tree, Load], Load]) -> None:
    """Merge sorted rows up to the root, and finish every node once."""
    for tree in trees:
        tree.depth = len(tree.turns)
    links = sorted(((common(a.turns, b.turns), i) for i, (a, b) in enumerate(zip(trees, trees[1:]))), key=lambda x: -x[0])
    into = list(range(len(trees)))

    def find(i: int) -> int:
        while into[i] != i:
            into[i] = i = into[into[i]]
        return i

    for depth, i in links:
        one, other = find(i), find(i + 1)
        for tree in (trees[one], trees[other]):
            tree.rise(depth, finish)
        trees[one].absorb(trees[other])
        into[other] = one
    if trees:
        trees[find(0)].rise(-1, finish)


def finished(tree: Tree, load: Load, nodes: list[dict]) -> Load:
    """Add the tree's node to ``nodes``; return what its parent has to know."""
    size = tree.sizes[tree.depth - 1] if tree.depth else 0
    saved, leaves = load.saved + (load.members - 1) * size, load.leaves or 1
    for child in tree.orphans:
        child["parent_conv_id"] = load.least
    node = {"conv_id": load.least, "depth": tree.depth, "n_convs": load.members, "n_children": load.children, "n_leaves": leaves, "saved_tokens": saved}
    nodes.append(node)
    tree.orphans = [node]
    return Load(load.members, load.least, 1, leaves, saved)


def stretch(number: int, rows: list[dict]) -> list[dict]:
    """Nodes of one task's sorted conversations: finished ones, and open ones on the first and last path."""
    trees = [Tree(i, i, r["turns"], r["sizes"], {len(r["turns"]): Load(1, r["conv_id"], ends=[r["conv_id"]])}) for i, r in enumerate(rows)]
    nodes: list[dict] = []
    paths = [(2 * number, rows[0])] + [(2 * number + 1, rows[-1])] * (len(rows) > 1)
    open_nodes = {(path, depth): {"depth": depth, "path": path, "open": True, "turn": row["turns"][depth - 1] if depth else None, "size": row["sizes"][depth - 1] if depth else 0}
                  for path, row in paths for depth in range(len(row["turns"]) + 1)}

    def finish(tree: Tree, load: Load) -> Load:
        ends = ",".join(map(str, load.ends))
        if tree.first > 0 and tree.last < len(rows) - 1:
            above = finished(tree, load, nodes)
            nodes[-1] |= {"ends": hashlib.sha256(ends.encode()).hexdigest(), "open": False}
            return above
        path = 2 * number + (tree.first > 0)
        open_nodes[path, tree.depth] |= {"conv_id": load.least, "n_convs": load.members, "n_children": load.children, "n_leaves": load.leaves, "saved_tokens": load.saved, "ends": ends}
        for child in tree.orphans:
            child["path"] = path
        tree.orphans = []
        return Load()

    link(trees, finish)
    return nodes + list(open_nodes.values())


def merge(rows: Iterator[dict]) -> list[dict]:
    """Nodes on the paths of all stretches, from their parts in the order of path and depth."""
    trees, nodes = [], []
    for i, (path, parts) in enumerate(groupby(rows, key=lambda r: r["path"])):
        parts = list(parts)
        loads = {r["depth"]: Load(r["n_convs"], r["conv_id"], r["n_children"], r["n_leaves"], r["saved_tokens"], [path]) for r in parts if r["n_convs"] is not None}
        trees.append(Tree(i, i, [r["turn"] for r in parts[1:]], [r["size"] for r in parts[1:]], loads))

    def finish(tree: Tree, load: Load) -> Load:
        above = finished(tree, load, nodes)
        nodes[-1]["paths"] = load.ends
        return above

    link(trees, finish)
    return nodes


ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _batches(rows: list[dict], columns: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, ARROW[kind]) for name, kind in (column.split(" ") for column in columns.split(", "))])
    yield from pa.Table.from_pylist(rows, schema=schema).to_batches(max_chunksize=10_000)


def hash_ends(parts: DataFrame) -> DataFrame:
    """SHA-256 by ``node`` of its parts' ``ends`` in the order of their paths, comma-joined; parts are read one by one."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        for node, parts in groupby(rows, key=lambda r: r["node"]):
            digest = hashlib.sha256(next(parts)["ends"].encode())
            for part in parts:
                digest.update(("," + part["ends"]).encode())
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])

    return parts.repartition("node").sortWithinPartitions("node", "path").select("node", "ends").mapInArrow(hashed, "node string, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row for every distinct beginning of ``conversations``, the empty one included.

    ``conversations`` has ``conv_id`` (a number, one row each) and ``turns``, an
    array of structs of a ``turn`` (its digest) and its ``size``, as
    :func:`turns_by_conversation` returns them; it may be empty. Returns, per node:
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    smallest member, null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without a child from here down), ``saved_tokens`` (size of
    the turns from here down that need not be repeated) and ``ends_sha256`` (of the
    comma-joined ids of members that end here). No conversations, no nodes. A task
    holds whole conversations, at 24 bytes and an object for each turn.
    """
    rows = conversations.select("conv_id", F.col("turns.turn").alias("turns"), F.col("turns.size").alias("sizes"))
    # With the id in the order, even equal conversations spread over many tasks.
    rows = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").withColumn("number", F.spark_partition_id())

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        if rows:
            yield from _batches(stretch(rows[0]["number"], rows), PARTS)

    found = cut(rows.mapInArrow(parts_of, PARTS))
    paths = found.filter("open").drop("ends", "open", "parent_conv_id").repartition(1).sortWithinPartitions("path", "depth")
    merged = cut(paths.mapInArrow(lambda batches: _batches(merge(r for b in batches for r in b.to_pylist()), MERGED), MERGED))
    node = F.concat_ws(":", "depth", F.col("paths")[0]).alias("node")
    of_path = merged.select(node, F.col("conv_id").alias("merged_id"), F.col("depth").alias("at"), F.explode("paths").alias("of_path"))

    open_ends = found.filter("open AND ends <> ''").join(of_path, F.expr("path = of_path AND depth = at")).select("node", "path", "ends")
    outer = merged.withColumn("node", node).join(hash_ends(open_ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    inner = found.filter("NOT open").withColumnRenamed("ends", "ends_sha256")
    below = inner.filter("path IS NOT NULL").join(of_path, F.expr("path = of_path AND depth = at + 1")).withColumn("parent_conv_id", F.col("merged_id"))
    columns = [*(c.split()[0] for c in COUNTS.split(", ")), "ends_sha256"]
    return inner.filter("path IS NULL").select(columns).union(below.select(columns)).union(outer.select(columns))


def turns_by_conversation(table: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number, null first; turns of one number follow in an
    arbitrary but fixed order. A null role or text is empty. Rows without a
    ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").alias("number"), digest.alias("turn"), F.octet_length(text).cast("long").alias("size"))
    grouped = table.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t.turn.alias("turn"), t.size.alias("size"))))
