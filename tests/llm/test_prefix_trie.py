"""The tree of conversation openings against one built with dictionaries."""

import hashlib
import random

import pytest

from cardlens.llm.prefix_trie import prefix_trie, turn_digests


def expected_nodes(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    ends = lambda node: ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), leaves[node],
                   saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items())


def found_nodes(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@pytest.fixture(scope="module")
def conversations():
    """Made up: random openings from few texts, many identical conversations, a long one and copies of its start."""
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "grün", ""]))
    all_ = {i: [turn() for _ in range(rng.randrange(1, 7))] for i in range(400)}
    all_ |= {i: [("user", "hello"), ("assistant", "hello"), ("user", "bye")] for i in range(1000, 3500)}
    long = [turn() for _ in range(300)]
    return all_ | {5000: long, 5001: long[:120], 5002: long[:120] + [("user", "end")], 12: [("", "")]}


@pytest.mark.parametrize("parts", [1, 7])
def test_equals_dictionaries_over_any_number_of_ranges(spark, conversations, parts):
    rows = [(i, at if at else None, role or None, text or None, 1) for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
        assert found_nodes(prefix_trie(turn_digests(table))) == expected_nodes(conversations)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_conversations_without_turns_end_in_the_root(spark):
    table = turn_digests(spark.createDataFrame([(3, 0, "user", "a"), (None, 0, "user", "a")], "conv_id long, turn long, role string, text string"))
    empty = table.selectExpr("conv_id + 1 AS conv_id", "slice(turns, 1, 0) AS turns")
    assert found_nodes(prefix_trie(table.union(empty))) == expected_nodes({3: [("user", "a")], 4: []})
    assert prefix_trie(table.where("false")).count() == 0
