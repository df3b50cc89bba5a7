"""The source mix: flow against exhaustive and linear checks, targets and whole-document choice on small rows."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from quarry.llm.source_mix import capped_shares, mix_sources, repeating, routed_words

DOCS = "doc_id long, text string, sources array<string>, size string"


def test_shares_stop_at_three_times_the_size():
    assert capped_shares([100, 100, 100], [5, 2, 1], 300) == [187.5, 75.0, 37.5]
    # 5/8 of 1110 would be above 3 * 10; the rest goes to the others by weight until none is above.
    assert capped_shares([10, 100, 1000], [5, 2, 1], 1110) == [30.0, 300.0, 780.0]
    assert capped_shares([0, 5], [1, 1], 5) == [0.0, 5.0]
    assert capped_shares([], [], 0) == []


def most_words(sizes, sources, quotas, uses):
    """Words that fit at all, by the largest shortfall over every subset of sources."""
    worst = 0
    for k in range(len(quotas) + 1):
        for some in combinations(range(len(quotas)), k):
            reach = sum(uses * s for s, m in zip(sizes, sources) if set(m) & set(some))
            worst = max(worst, sum(quotas[i] for i in some) - reach)
    return sum(quotas) - worst


@pytest.mark.parametrize("seed", range(30))
def test_flow_fills_all_that_can_be_filled_at_the_least_cost(seed):
    rng = random.Random(seed)
    n_sources, n_sets = rng.randint(1, 5), rng.randint(1, 7)
    sources = [sorted(rng.sample(range(n_sources), rng.randint(1, n_sources))) for _ in range(n_sets)]
    sizes = [4 * rng.randint(0, 40) for _ in range(n_sets)]
    quotas = [rng.randint(0, 200) for _ in range(n_sources)]
    flow = routed_words(sizes, sources, quotas)
    used = [sum(f.values()) for f in flow]
    assert all(set(f) <= set(m) and min(f.values(), default=1) > 0 for f, m in zip(flow, sources))
    assert all(u <= 3 * s for u, s in zip(used, sizes))
    assert all(sum(f.get(i, 0) for f in flow) <= q for i, q in enumerate(quotas))
    assert sum(used) == most_words(sizes, sources, quotas, 3)
    # Uses up to each cost step carry as many words as could be carried with that many uses alone.
    for step in range(1, 13):
        cheap = sum(min(u, s * step // 4) for u, s in zip(used, sizes))
        assert cheap == most_words([s * step // 4 for s in sizes], sources, quotas, 1)


def text(n):
    return " ".join(["w"] * n)


def mixed(spark, rows, weights=(5, 2, 1)):
    docs = spark.createDataFrame([(i, t, s, "x") for i, t, s in rows], DOCS)
    taken, sources = mix_sources(docs, repeating(*weights))
    return taken.collect(), {r.source: r for r in sources.collect()}


def test_single_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, text(rng.choice([1, 2, 3, 5, 30, 31, 200, 999])), [rng.choice(["a", "b", "B", None, "é"])]) for i in range(800)]
    rows += [(1000, None, ["a"]), (1001, " \n", ["b"]), (1002, text(40_000), ["a"]), (None, text(3), ["a"]), (5, text(3), ["b"])]
    taken, sources = mixed(spark, rows)
    assert list(sorted(sources, key=lambda s: (s is None, s or ""))) == ["B", "a", "b", "é", None]
    words = defaultdict(int)
    for r in taken:
        assert r.taken == r.uses * r.size and 0 <= r.uses <= 3
        words[r.sources[0]] += r.taken
    assert len(taken) == len(rows)
    total = sum(len((t or "").split()) for _, t, _ in rows)
    assert sum(r.source_size for r in sources.values()) == total
    assert abs(sum(r.target for r in sources.values()) - total) < 1e-6
    for s, r in sources.items():
        assert abs(words[s] - r.target) <= 2, s
    assert sorted(mixed(spark, rows)[0], key=repr) == sorted(taken, key=repr)


def test_overlapping_sources_share_documents(spark):
    rows = [(i, text(10), ["a"]) for i in range(50)] + [(100 + i, text(10), ["b", "a", "b"]) for i in range(50)]
    rows += [(300, text(9), []), (301, text(9), None)]
    taken, sources = mixed(spark, rows, (1, 1))
    # 1000 words for two sources: both quotas can be met without any repeat.
    assert {s: (r.source_size, r.target, r.routed) for s, r in sources.items()} == {"a": (1000, 500.0, 500), "b": (500, 500.0, 500)}
    assert {(r.doc_id < 300, r.uses) for r in taken} == {(True, 1), (False, 0)}


def test_no_documents(spark):
    taken, sources = mixed(spark, [])
    assert not taken and not sources
