"""Default rates, merged embeddings and the backtest of interest."""

import numpy as np
import pytest
from quarry.operators.isotonic import falling_rates
from quarry.plans import backtest, credit_rates


def monotone_by_definition(points):
    """Least-squares falling fit by its min-max formula: {score: rate}."""
    values = sorted({s for s, _ in points})
    hits = np.array([sum(h for s, h in points if s == v) for v in values])
    n = np.array([sum(s == v for s, _ in points) for v in values])
    mean = lambda a, b: hits[a:b + 1].sum() / n[a:b + 1].sum()
    return {v: min(max(mean(a, b) for b in range(i, len(values))) for a in range(i + 1)) for i, v in enumerate(values)}


def test_falling_rates_equal_the_definition(spark):
    rng = np.random.default_rng(3)
    rows = [(name, float(s), int(rng.random() < 1 - s / 40)) for name in ("a", "b") for s in rng.integers(0, 40, 150)]
    rows += [("a", None, 1), ("b", float("nan"), 1), ("c", None, 0)]
    got = falling_rates(spark.createDataFrame(rows, "column_name string, score double, hit int").repartition(5)).collect()
    assert {r.column_name for r in got} == {"a", "b"}
    for name in ("a", "b"):
        rates = monotone_by_definition([(s, h) for c, s, h in rows if c == name and s is not None and s == s])
        blocks = sorted((r for r in got if r.column_name == name), key=lambda r: r.score_from)
        assert all(x.hits / x.n > y.hits / y.n for x, y in zip(blocks, blocks[1:]))
        found = {s: r.hits / r.n for r in blocks for s in rates if r.score_from <= s <= r.score_to}
        assert found == pytest.approx(rates)


def test_default_rates_cover_all_present_scores(spark, sf001):
    rows = credit_rates.default_rate_by_score(spark, sf001).collect()
    applicants = spark.read.parquet(f"{sf001}/applications.parquet").filter("target IN (0, 1)")
    for name in credit_rates.SCORES:
        own = sorted((r for r in rows if r.column_name == name), key=lambda r: r.block)
        assert [r.block for r in own] == list(range(1, len(own) + 1))
        assert all(x.rate > y.rate and x.score_to < y.score_from for x, y in zip(own, own[1:]))
        assert sum(r.n for r in own) == applicants.filter(f"{name} IS NOT NULL AND NOT isnan({name})").count()


def test_blocks_follow_each_other(spark):
    rows, sizes = backtest.in_blocks(spark.range(13).withColumnRenamed("id", "listing_id"), ["listing_id"], 5)
    assert sizes == [3, 3, 3, 2, 2]
    assert [r.block for r in rows.orderBy("listing_id").collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5]


def test_interest_model_beats_constant_shares(spark, sf001):
    rows = sorted(backtest.interest_backtest_job(spark, sf001, trees=30).collect())
    assert [r.block for r in rows] == [2, 3, 4, 5]
    assert all(later.n_train == r.n_train + r.n_test for r, later in zip(rows, rows[1:]))
    assert all(r.log_loss < r.prior_loss for r in rows if r.n_train >= 1000) and all(0 <= r.accuracy <= 1 for r in rows)
