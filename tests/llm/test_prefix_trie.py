"""The trie of conversations against one built by listing all beginnings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabletrek.llm import prefix_trie


def expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else -1
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows)


@pytest.mark.parametrize("tasks", [1, 7, 40])
def test_the_same_nodes_however_the_conversations_are_spread(spark, monkeypatch, tasks):
    dice = random.Random(tasks)
    conversations = {i: tuple((dice.choice(["user", "bot"]), dice.choice(["é", "no", ""])) for _ in range(dice.randrange(6))) for i in range(-3, 120)}
    conversations |= {1000 + i: (("user", "hello"),) * 3 for i in range(60)}
    rows = [(c, t, role, text, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", 0)]
    dice.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    present = {c: turns for c, turns in conversations.items() if turns}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    try:
        got = prefix_trie.prefix_trie(prefix_trie.turns_by_conversation(table)).na.fill(-1, ["parent_conv_id"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(tuple(r) for r in got) == expected(present)


def test_nulls_repeated_turns_and_turnless_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 5, "user", "a"), (2, 5, "user", "a")]
    turns = prefix_trie.turns_by_conversation(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    empty = turns.limit(1).select(F.lit(9).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    got = prefix_trie.prefix_trie(turns.union(empty)).na.fill(-1, ["parent_conv_id"]).collect()
    first = (("", ""), ("user", "a"))
    assert sorted(tuple(r) for r in got) == expected({1: first, 2: (*first, first[1]), 9: ()})
    assert prefix_trie.prefix_trie(turns.limit(0)).isEmpty()
