"""The prefix trie against one built in memory; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from civicflow.llm import conversation_trie
from civicflow.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, DEPTH string"


def plain_trie(rows, ids):
    convs = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        found = [below[c] for c in children[node]]
        below[node] = (sum(x[0] for x in found) or 1, own + sum(x[1] for x in found))
    return sorted(
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), *below[n],
            hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest(),
        )
        for n in members
    )


def found(frame):
    return sorted(tuple(-1 if x is None else x for x in r) for r in frame.collect())


def test_trie_equals_one_built_in_memory(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
    rng = random.Random(7)
    rows = []
    for conv in range(-3, 60):
        turns = [(rng.choice(["user", None, ""]), rng.choice(["a", "é", "", None])) for _ in range(rng.randint(1, 5))]
        rows += [(conv, None if place == 0 else place, *turn, "x") for place, turn in enumerate(turns)]
    rows += [(conv, place, "user", f"long {place}", "x") for conv in (100, 101, 5) for place in range(60)]
    rows += [(200, 1, "user", "a", "x")] * 3
    ids = [*{r[0] for r in rows}, 300, 301]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    assert found(prefix_trie(turns, listed)) == plain_trie(rows, ids)


def test_few_conversations(spark):
    one = [(4, 1, "user", "hello", "x"), (4, 2, "user", "there", "x")]
    assert found(prefix_trie(spark.createDataFrame(one, SCHEMA))) == plain_trie(one, [])
    copies = one + [(5, *r[1:]) for r in one] + [(None, 1, "user", "lost", "x")]
    assert found(prefix_trie(spark.createDataFrame(copies, SCHEMA))) == plain_trie(copies[:-1], [])
    assert found(prefix_trie(spark.createDataFrame([], SCHEMA))) == []
