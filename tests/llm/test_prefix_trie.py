"""The prefix trie against a plain Python version, on small made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}, in the operator's columns."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(m), len(v), min(members[v[:-1]]) if v else None, len(m), children[v], leaves[v], saved[v],
                   hashlib.sha256(",".join(map(str, sorted(ends[v]))).encode()).hexdigest())
                  for v, m in members.items())


def trie_rows(spark, conversations):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS), everyone).collect())


def test_equals_a_plain_trie(spark):
    rng = random.Random(5)
    made = {c: [(rng.choice("ua"), rng.choice(["", "hi", "дом", "a\nb"])) for _ in range(rng.randint(0, 11))] for c in range(200)}
    # The boundary between role and text matters.
    made |= {900: [("ab", "c")], 901: [("a", "bc")], 902: [], 903: [("u", "x" * 100_000)] * 2}
    assert trie_rows(spark, made) == plain_trie(made)


def test_long_conversations_continue_over_many_blocks(spark):
    rng = random.Random(6)
    stem = [("u", f"turn {i}") for i in range(150)]
    made = {c: stem[:rng.choice([7, 8, 9, 16, 40, 64, 65, 150])] + [("a", f"end {c % 3}")] * (c % 4) for c in range(60)}
    assert trie_rows(spark, made) == plain_trie(made)


def test_one_conversation_repeated_very_often(spark):
    made = {c: [("u", "hello"), ("a", "hello")] for c in range(25_000)} | {30_000: [("u", "hello")]}
    assert trie_rows(spark, made) == plain_trie(made)


def test_nulls_repeated_turns_and_no_rows(spark):
    rows = [(1, 0, "u", "b", "x"), (1, None, None, None, "x"), (1, 0, "u", "b", "x"), (2, 5, "", "", "x"), (None, 0, "u", "b", "x")]
    got = {(r.depth, r.conv_id): (r.n_convs, r.n_children, r.n_leaves) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(0, 1): (3, 2, 2), (1, 1): (2, 1, 1), (2, 1): (1, 1, 1), (3, 1): (1, 0, 1), (1, None): (1, 0, 1)}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("block_turns", [8, 16])
def test_conversation_that_fills_its_blocks_exactly(spark, block_turns):
    made = {1: [("u", str(i)) for i in range(block_turns)], 2: [("u", str(i)) for i in range(block_turns + 1)]}
    assert trie_rows(spark, made) == plain_trie(made)
