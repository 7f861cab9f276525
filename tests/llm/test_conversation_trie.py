"""The trie of conversations against one built turn by turn.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from bizlens.llm.conversation_trie import BLOCK, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, path int"


def expected(conversations: dict[int, list[tuple[str, str]]]):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + ((len(own) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, conversations, extra=()):
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows + list(extra), SCHEMA), listed).collect()
    assert sorted((tuple(row) for row in found), key=str) == expected(conversations)


def test_shared_beginnings(spark):
    own = random.Random(3)
    conversations = {}
    for c in range(200):
        turns = list(conversations[own.randrange(c)]) if c and own.random() < 0.8 else []
        turns = turns[:own.randrange(len(turns) + 1)]
        conversations[c] = turns + [(own.choice(["user", "assistant"]), own.choice(["hi", "hé", "", "no\nyes"])) for _ in range(own.randrange(2 * BLOCK))]
    check(spark, conversations)


def test_copies_long_and_empty_conversations(spark):
    long = [("user", f"turn {i}") for i in range(500)]
    check(spark, {1: long, 2: long, 3: long[:BLOCK], 4: long[:BLOCK - 1], 5: [], 6: [], 70_000: long, 200_000: long, 9: [("", "")]})
    check(spark, {5: [], 3: []})


def test_null_turns_roles_and_texts_and_repeated_rows(spark):
    rows = [(1, 4, None, "b", "x", 1), (1, None, "user", None, "x", 1), (2, 0, "", "b", "x", 1), (2, 0, "", "b", "x", 1), (None, 1, "user", "lost", "x", 1)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = expected({1: [("user", ""), ("", "b")], 2: [("", "b"), ("", "b")]})
    assert sorted((tuple(row) for row in found), key=str) == want


def test_role_and_text_are_kept_apart(spark):
    check(spark, {1: [("user", "x")], 2: [("use", "rx")], 3: [("", "userx")]})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
