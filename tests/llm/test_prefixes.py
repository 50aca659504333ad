"""The tree of shared beginnings against one built in plain Python."""

import hashlib
import random
import re

import pytest

from docmart.llm import prefixes


def brute_tree(conversations):
    """``conversations`` maps an id to its turns in order, each a (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        followed = {m[:-1] for m in below if m}
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(m[:-1] == node and len(m) == len(node) + 1 for m in below), sum(m not in followed for m in below),
            saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up(seed, n):
    """Conversations of few different turns, so that many begin alike."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "", "a"]), rng.choice(["", "a", "one two", " three\u00a0x  y\n", "z " * 50]))
    long = [turn() for _ in range(60)]
    return {c: long[:rng.randrange(60)] if rng.random() < 0.2 else [turn() for _ in range(rng.randrange(6))] for c in range(-3, n)}


@pytest.mark.parametrize("shard_convs, queue_items", [(10_000, 1_000_000), (5, 3), (1, 1)])
def test_tree_equals_brute_force(spark, many_parts, shard_convs, queue_items):
    conversations = made_up(4, 150)
    rows = [(c, None if not i else i, r or None, t or None, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "a", "b", 1, "x")], "conv_id long, turn long, role string, text string, depth int, a string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefixes.prefix_tree(turns.repartition(7), ids, shard_convs=shard_convs, queue_items=queue_items).collect()
    assert sorted(map(tuple, got), key=str) == brute_tree(conversations)
    if shard_convs == 5:
        with_turns = {c: t for c, t in conversations.items() if t}
        assert sorted(map(tuple, prefixes.prefix_tree(turns).collect()), key=str) == brute_tree(with_turns)
        assert prefixes.prefix_tree(turns.limit(0)).count() == 0


def test_turns_of_equal_order_follow_by_their_contents(spark):
    rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 1, "a", "y"), (2, 2, "b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = prefixes.prefix_tree(turns).collect()
    assert sorted(map(tuple, got), key=str) == brute_tree({c: [("a", "y"), ("a", "y"), ("b", "x")] for c in (1, 2)})
