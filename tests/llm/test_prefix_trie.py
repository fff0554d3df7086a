"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from farescope.llm import prefix_trie
from farescope.llm.queries import conversation_prefixes


def test_closing_parentheses():
    rng = random.Random(3)
    text = ""
    while len(text) < 30_000:  # runs of different depth, so that some pairs span many blocks
        run = rng.choice([1, 2, 40, 700])
        text += "(" * run + "()" * rng.randrange(90) + ")" * run
    text = f"({text})"
    stack, close = [], {}
    for place, one in enumerate(text):
        if one == "(":
            stack.append(place)
        else:
            close[stack.pop()] = place
    places = np.array(sorted(close))
    found = prefix_trie.Parentheses(np.array([one == "(" for one in text])).closing(places)
    assert found.tolist() == [close[place] for place in places]


def expected_nodes(conversations):
    """All columns of every node, from conv_id -> [(role, text)]."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, leaves, saved = (dict.fromkeys(members, 0) for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return sorted((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), children[node], leaves[node],
                   saved[node], digest(node)) for node in members)


def _found(table):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in table.collect())


def _table(spark, conversations):
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size int, path string")
    return turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_random_conversations(spark, shards):
    """Conversations made up of few different turns, so that prefixes meet, in many shards."""
    rng = random.Random(shards)
    conversations = {}
    for conv_id in rng.sample(range(-50, 5000), 400):
        start = rng.choice([[], [("user", "é")], [("user", "hello"), ("assistant", "")]])
        conversations[conv_id] = start + [(rng.choice("ua"), rng.choice(["", "a", "bb", "ü"])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
    long = [("user", str(i)) for i in range(600)]
    conversations |= {6000: long, 6001: long[:500], 6002: long[:500] + long[:3], 6003: long}
    kept = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _found(conversation_prefixes(*_table(spark, conversations))) == expected_nodes(conversations)
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (None, 1, "user", "lost"), (3, 1, "user", "b"), (3, -1, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")], 3: [("", ""), ("user", "b")], 4: []}
    assert _found(conversation_prefixes(turns, spark.createDataFrame([(4,), (4,), (1,), (2,), (3,)], "conv_id long"))) == expected_nodes(expected)
    expected.pop(4)
    assert _found(conversation_prefixes(turns)) == expected_nodes(expected)
    assert conversation_prefixes(turns.limit(0)).count() == 0
    assert _found(conversation_prefixes(turns.limit(0), spark.range(2).toDF("conv_id"))) == expected_nodes({0: [], 1: []})
