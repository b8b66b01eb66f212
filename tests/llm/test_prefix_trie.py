"""The prefix trie of made-up conversations against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from keyflow.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def slow_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    found = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        found[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                                        leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return found


def got(df) -> dict[tuple[int, int], tuple]:
    rows = df.collect()
    found = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(params=[1, 4, 40])
def partitions(spark, request):
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equals_a_trie_built_turn_by_turn(spark, partitions):
    rng = random.Random(partitions)
    said = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "ünï"), ("system", "x" * 99)]
    conversations = {i: [said[min(rng.randrange(9), 4)] for _ in range(rng.choice([1, 2, 3, 4, 9]))] for i in range(5, 300)}
    conversations |= {i: list(conversations[5]) for i in range(300, 420)}
    conversations |= {i: conversations[6] * 40 + [said[i % 3]] for i in range(420, 430)}
    rows = [(c, t, role, text, "own", 7) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {3: [], 1000: []}
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert got(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)) == slow_trie(conversations)


def test_odd_rows_have_a_place(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (None, 1, "user", "lost"), (2, None, "", ""),
            (2, 5, "user", "b")]
    expected = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]}
    assert got(conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))) == slow_trie(expected)


def test_without_conversations_there_is_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
