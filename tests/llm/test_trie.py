"""The tree of shared beginnings against one that is built from sets of conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from aerosift.llm.trie import conversation_trie


def _expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                 leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def test_matches_plain_tree(spark):
    # Made-up turns: short words from a small set, so that many conversations begin alike.
    rnd = random.Random(11)
    said = lambda: (rnd.choice(["user", "assistant"]), rnd.choice(["a", "bé", ""]))
    conversations = {i: [said() for _ in range(rnd.randint(0, 6))] for i in range(150)}
    conversations |= {200 + i: [("user", "hello")] for i in range(40)}
    conversations[300] = [said() for _ in range(90)]  # a long chain
    conversations[301] = conversations[300][:60] + [("user", "other")]
    rows = [(c, None if n == 0 else n, r or None, t or None, "x", 1) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, key string, parent int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = conversation_trie(turns, ids).collect()
    assert len(got) == len(_expected(conversations)) and set(map(tuple, got)) == _expected(conversations)


def test_rows_without_sense(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0
    repeated = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a")], schema)
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in conversation_trie(repeated).collect()) == [(0, 2, 1), (1, 2, 1), (2, 1, 1)]
