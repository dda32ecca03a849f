"""The conversation trie against one that is built node by node."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skylag.llm.prefix_trie import gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_trie(rows):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].add(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, ids in members.items()
    )


def made_up(many):
    """Conversations of few different turns, so that most begin alike; a third are copies of one."""
    draw = random.Random(5)
    turn = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("assistant", None), (None, ""), ("userh", "i")]
    rows = [(i, [draw.choice(turn) for _ in range(draw.choice([0, 1, 2, 3, 5, 40]))]) for i in range(many)]
    return rows + [(many + i, [turn[0], turn[2], turn[1]]) for i in range(many // 2)]


@pytest.mark.parametrize("size", [{}, {"run_turns": 1, "run_paths": 4}, {"run_turns": 50, "run_paths": 10}])
def test_nodes_equal_a_plain_trie(spark, size):
    rows = made_up(400) + [(3, [("user", "hi")]), (7, None)]
    given = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, [("user", "no id")], "x")], SCHEMA)
    found = prefix_trie(given.repartition(7), **size).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == plain_trie(rows)


def test_single_and_missing_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    only = prefix_trie(spark.createDataFrame([(9, [], "x")], SCHEMA)).collect()
    assert [tuple(r) for r in only] == [(9, 0, None, 1, 0, 1, 0, hashlib.sha256(b"9").hexdigest())]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 2, "a", None), (1, 10, "c", "y"), (2, 1, "a", "z")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit(0)))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("", "first"), ("a", ""), ("b", "x"), ("c", "y")], 2: [("a", "z")]
    }
