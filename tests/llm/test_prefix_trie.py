"""The tree of common conversation beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from foilwatch.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    kids, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
            leaves[node[:depth]] += node not in kids
    return {
        (min(c), len(n), min(members[n[:-1]]) if n else None, len(c), kids[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, c in members.items()
    }


def test_equals_a_tree_in_memory(spark, monkeypatch):
    # Chat turns made up for the test: short ones that often agree, and one conversation of 150 turns.
    monkeypatch.setattr(prefix_trie, "STRETCH", 16)
    draw = random.Random(5)
    talks = {c: [("user", draw.choice(["hé", "no", ""])) for _ in range(draw.randint(1, 7))] for c in range(60)}
    talks[60] = [("user" if k % 2 else "assistant", f"turn {k // 40}") for k in range(150)]
    talks[61] = talks[60][:70] + [("user", "other")]
    talks[62] = []
    rows = [(c, k + 5, r, t or None, "x", 1) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "x", 1)]
    draw.shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), listed)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected(talks), key=str)


def test_missing_numbers_repeated_turns_and_no_rows(spark):
    rows = [(1, None, None, "first", "", 0), (1, 3, "user", "then", "", 0), (1, 3, "user", "then", "", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    expected = _expected({1: [("", "first"), ("user", "then"), ("user", "then")]})
    assert set(map(tuple, prefix_trie.prefix_trie(turns).collect())) == expected
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
