"""The conversation trie against a trie of Python tuples. All turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

from margelle.llm.conversation_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def _nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * words
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def _check(spark, conversations, more=()):
    rows = [(c, i, *turn, "x", "y") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None
    assert sorted(map(tuple, build_trie(turns, ids).collect()), key=str) == _nodes(conversations | {c: () for c in more})


def test_shared_openings(spark):
    rng = random.Random(2)
    turn = [("user", "hello there"), ("assistant", "a b\tc\nd"), ("user", ""), ("", "ünder"), ("assistant", "one")]
    conversations = {k: tuple(rng.choices(turn, weights=[9, 3, 1, 1, 1], k=rng.randrange(1, 9))) for k in range(700)}
    # One conversation held thousands of times, spread over several ranges.
    conversations |= {k: (turn[0], turn[1]) for k in range(1000, 4500)}
    _check(spark, conversations, more=[5000, 5001])


def test_long_conversations_share_a_stretch(spark):
    long = tuple(("user", f"turn {k}") for k in range(90))
    conversations = {k: long[: 90 - k] + (("user", "end"),) * (k % 3) for k in range(80)}
    _check(spark, conversations)


def test_order_nulls_and_repeats(spark):
    rows = [(1, 2, "b", "2"), (1, None, "a", None), (1, 2, "b", "2"), (2, 0, "a", ""), (2, 7, "b", "2"), (None, 1, "a", "left out")]
    got = build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs, r.conv_id) for r in got) == [(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 1)]


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
