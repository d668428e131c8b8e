"""The tree of shared beginnings against one built turn by turn. All conversations are made up for the test."""

import hashlib
import random

import pytest

from millrace.llm.prefix_trie import member_digests, prefix_trie


def plain_tree(conversations):
    """``(conv_id, depth) -> (parent, members, children, leaves, saved)`` from all beginnings."""
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    parents = {node[:-1] for node in members if node}

    def saved(node):
        return (len(members[node]) - 1) * len((node[-1][1] or "").encode()) if node else 0

    return {(min(keys), len(node)): (
        min(members[node[:-1]]) if node else None, len(keys), sum(len(other) == len(node) + 1 for other in below[node]),
        sum(other not in parents for other in below[node]), sum(map(saved, below[node])),
        sorted(key for key in keys if len(conversations[key]) == len(node))) for node, keys in members.items()}


def tree_of(nodes, members):
    digests = {row.sequence: row.digest for row in member_digests(members).collect()}
    return {(row.conv_id, row.depth): (row.parent_conv_id, row.n_convs, row.n_children, row.n_leaves, row.saved_tokens,
                                       digests.get(row.sequence)) for row in nodes.collect()}


def digest(keys):
    return hashlib.sha256(",".join(map(str, keys)).encode()).hexdigest() if keys else None


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_tree_equals_plain_one(spark, partitions):
    rng = random.Random(partitions)
    conversations = {}
    for key in range(400):
        base = conversations[rng.randrange(key)] if key else []
        own = [(rng.choice(["user", "assistant"]), "né" * rng.randint(0, 3)) for _ in range(rng.randint(0, 3))]
        conversations[key] = base[:rng.randint(0, 12)] + own
    for key in range(400, 600):  # one conversation many times over, and one very long
        conversations[key] = [("user", "hello"), ("assistant", "hi")]
    conversations[600] = [("user", str(i % 7)) for i in range(300)]
    rows = [(key, place, *turn) for key, turns in conversations.items() for place, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = tree_of(*prefix_trie(turns, every))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {node: (*own[:-1], digest(own[-1])) for node, own in plain_tree(conversations).items()}


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0), (1, 5, "user", "x", 0), (2, 7, "", "", 0), (2, 8, "user", "x", 1), (None, 1, "user", "x", 0),
            (3, 1, "us", "erx", 0), (4, 1, "user", "x", 0), (4, 1, "user", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    nodes, members = prefix_trie(turns)
    want = plain_tree({1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x")], 3: [("us", "erx")], 4: [("user", "x")] * 2})
    assert tree_of(nodes, members) == {node: (*own[:-1], digest(own[-1])) for node, own in want.items()}
    nodes, members = prefix_trie(turns.limit(0))
    assert nodes.count() == 0 and members.count() == 0
