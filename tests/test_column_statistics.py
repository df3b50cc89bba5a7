"""Association, drift and rule usage against plain versions, on made-up rows and whole tables."""

import math
import os
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.association import pair_association
from quarry.operators.drift import column_drift
from quarry.operators.rules import rule_usage
from quarry.plans.claim_terms import factor_association
from quarry.plans.credit import train_test_drift
from quarry.plans.rule_usage import rewrite_rule_usage


def cramers_v(a, b):
    table = pd.crosstab(a, b).to_numpy(float)
    if min(table.shape) == 1:
        return None
    expected = table.sum(1, keepdims=True) @ table.sum(0, keepdims=True) / table.sum()
    return math.sqrt(((table - expected) ** 2 / expected).sum() / table.sum() / (min(table.shape) - 1))


def test_association_equals_a_count_per_pair(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = {(r.col_a, r.col_b): (r.levels_a, r.levels_b, r.cramers_v) for r in factor_association(spark, base).collect()}
    claims = duckdb.sql(f"SELECT * FROM '{base}/claims.parquet'").df()
    assert len(got) == 6670
    for a, b in random.Random(1).sample(sorted(got), 150):
        assert int(a[3:]) < int(b[3:])
        assert got[a, b][:2] == (claims[a].nunique(), claims[b].nunique())
        assert got[a, b][2] == pytest.approx(cramers_v(claims[a], claims[b]), abs=1e-6)


def test_association_of_renamed_constant_and_independent_columns(spark):
    rows = [(x, x.upper(), y, "one") for x in "abc" for y in "pq" for _ in range(5)]
    got = {(r.col_a, r.col_b): r.cramers_v for r in pair_association(
        spark.createDataFrame(rows, "x string, renamed string, y string, same string"), ["x", "renamed", "y", "same"]).collect()}
    assert got == {("x", "renamed"): pytest.approx(1.0), ("x", "y"): 0.0, ("renamed", "y"): 0.0,
                   ("x", "same"): None, ("renamed", "same"): None, ("y", "same"): None}


def plain_drift(rows, column, numeric):
    """(psi, missing share in both parts) of one column by its definition."""
    sides = [[None if v is None or v != v else v for v in rows[column][keep]] for keep in (rows.target.isin([0, 1]), rows.target == -1)]
    group = {v: v for side in sides for v in side}
    if numeric:
        present = sorted(v for v in sides[0] if v is not None)
        cuts = {present[math.ceil(k * len(present) / 10) - 1] for k in range(1, 10)} if present else set()
        group = {v: None if v is None else sum(c < v for c in cuts) for v in group}
    psi = 0.0
    for g in set(group.values()):
        a, b = (max(sum(group[v] == g for v in side) / max(len(side), 1), 0.0001) for side in sides)
        psi += (b - a) * math.log(b / a)
    return psi, *[sum(v is None for v in side) / max(len(side), 1) for side in sides]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_equals_its_definition(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rows = duckdb.sql(f"SELECT * FROM '{base}/applications.parquet'").df().astype(object)
    rows = rows.where(rows.notna(), None)
    got = train_test_drift(spark, base).collect()
    assert {r.column_name for r in got} == set(rows.columns) - {"sk_id_curr", "target"}
    for r in got:
        expected = plain_drift(rows, r.column_name, r.kind == "numeric")
        assert (r.psi, r.missing_train, r.missing_test) == pytest.approx(expected, abs=1e-9), r.column_name


def test_drift_follows_the_columns_of_the_table(spark):
    df = spark.createDataFrame([(0, 1.0, "a"), (0, float("nan"), None), (-1, 2.0, "b")], "target int, brand_new double, other string")
    got = {r.column_name: (r.kind, r.missing_train, r.missing_test) for r in column_drift(
        df, F.col("target") == 0, F.col("target") == -1, ["target"]).collect()}
    assert got == {"brand_new": ("numeric", 0.5, 0.0), "other": ("text", 0.5, 0.0)}


def plain_usage(texts, rules):
    """{ord: (hits, texts, original)} by trying every rule on every text."""
    out = {r[0]: [0, 0, 0] for r in rules}
    for original in texts:
        for stage in {r[1] for r in rules}:
            text = original
            for ord_, _, pattern, replacement in sorted(r for r in rules if r[1] == stage):
                if pattern:
                    n = text.count(pattern)
                    out[ord_] = [out[ord_][0] + n, out[ord_][1] + (n > 0), out[ord_][2] + (pattern in original)]
                    text = text.replace(pattern, replacement)
    return {o: tuple(v) for o, v in out.items()}


def test_rule_usage_equals_trying_every_rule(spark, data_root):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abж ") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    rules = [(i, rng.choice("xy"), "".join(rng.choice("abж") for _ in range(rng.randint(0, 3))),
              "".join(rng.choice("abж") for _ in range(rng.randint(0, 3)))) for i in range(60)]
    got = rule_usage(spark.createDataFrame([(t,) for t in texts], "t string"), "t",
                     spark.createDataFrame(rules, "ord int, stage string, pattern string, replacement string")).collect()
    assert {r.ord: (r.n_hits, r.n_texts, r.n_original) for r in got} == plain_usage(texts, rules)
    base = os.path.join(data_root, "sf0.001")
    texts = [t for (t,) in duckdb.sql(f"SELECT any_value(question_text) FROM '{base}/questions.parquet' GROUP BY qid").fetchall()]
    rules = duckdb.sql(f"SELECT ord, stage, pattern, replacement FROM '{base}/rewrite_rules.parquet'").fetchall()
    got = rewrite_rule_usage(spark, base).collect()
    assert {r.ord: (r.n_hits, r.n_questions, r.n_original) for r in got} == plain_usage(texts, rules)
    assert all(r.shadowed == (r.n_original > 0 and r.n_hits == 0) for r in got)
