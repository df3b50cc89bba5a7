"""Whole jobs and models by what must hold for their results: keys, probabilities, and laws of the method."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import claims, question_models, questions


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def ids(base, sql):
    return sorted(r[0] for r in duckdb.sql(sql.format(base=base)).fetchall())


def probabilities_of_test_listings(rows, base, stays="TRUE"):
    assert sorted(r.listing_id for r in rows) == ids(
        base, f"SELECT DISTINCT listing_id FROM '{{base}}/listings.parquet' WHERE interest_level IS NULL AND {stays}")
    assert all(abs(r.high + r.medium + r.low - 1) < 1e-6 and min(r.high, r.medium, r.low) >= 0 for r in rows)


def test_trend_of_a_least_squares_fit(spark, sf001):
    rows = {r.series: r for r in claims.trend_line(spark, sf001).collect()}
    r2 = claims.linear_model(spark, sf001).first().r2
    # Fitted values of least squares explain the loss one to one, and nothing of what is left.
    assert (rows["actual"].slope, rows["actual"].r2) == pytest.approx((1, r2), abs=1e-6)
    assert rows["actual"].intercept == pytest.approx(0, abs=1e-2)
    assert (rows["residual"].slope, rows["residual"].r2) == pytest.approx((0, 0), abs=1e-6)


def test_density_equals_its_definition(spark, small):
    loss = duckdb.sql(f"SELECT ln(loss) AS y FROM '{small}/claims.parquet' WHERE loss > 0").df()["y"].to_numpy()
    low, high = np.quantile(loss, [0.25, 0.75])
    width = 0.9 * min(loss.std(ddof=1), (high - low) / 1.34) * len(loss) ** -0.2
    grid = np.linspace(loss.min() - 3 * width, loss.max() + 3 * width, 512)
    density = np.exp(-((grid[:, None] - loss) / width) ** 2 / 2).mean(axis=1) / (width * np.sqrt(2 * np.pi))
    got = sorted(claims.loss_density(spark, small).collect())
    assert [r.idx for r in got] == list(range(1, 513))
    assert np.allclose([r.x for r in got], grid) and np.allclose([r.density for r in got], density)


def test_claims_job_predicts_by_its_coefficients(spark, sf001):
    got = {r.id: r.predicted for r in claims.claims_regression_job(spark, sf001).collect()}
    estimate = {r.term: r.estimate or 0.0 for r in claims.linear_model(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT * FROM '{sf001}/claims.parquet'").df()
    rows["cont11_12"] = (rows["cont11"] + rows["cont12"]) / 2
    test = rows["loss"].isna()
    expected = np.full(int(test.sum()), estimate["(Intercept)"])
    for c in claims.MERGED_NUMERICS:
        expected += rows.loc[test, c].to_numpy() * estimate[c]
    for c in claims.CLAIM_FACTORS:
        level = rows[c].where(rows[c].map(rows[c].value_counts()) > 20, "Other")
        known = set(level[~test])
        fallback = "Other" if "Other" in known else min(known)
        expected += level[test].map(lambda v: estimate.get(c + (v if v in known else fallback), 0.0)).to_numpy()
    assert [got[i] for i in rows.loc[test, "id"]] == pytest.approx(expected.tolist(), rel=1e-6, abs=1e-3)
    assert len(got) == test.sum()


def test_coverage_report_starts_from_the_raw_texts(spark, small):
    rows = questions.coverage_report(spark, small).collect()
    assert len(rows) == len({(r.stage, r.source) for r in rows}) == 12
    assert all(0 <= r.vocab_share <= 1 and 0 <= r.text_share <= 1 for r in rows)
    raw = {r[0]: r[1:3] for r in questions.embedding_coverage(spark, small).collect()}
    assert {r.source: (r.vocab_share, r.text_share) for r in rows if r.stage == "raw"} == {s: pytest.approx(v) for s, v in raw.items()}


def test_cleaning_job_keeps_every_question(spark, small):
    rows = questions.corpus_cleaning_job(spark, small)
    assert sorted(r.qid for r in rows.select("qid").collect()) == ids(small, "SELECT DISTINCT qid FROM '{base}/questions.parquet'")


def test_question_classifier_scores_every_test_question(spark, small):
    rows = question_models.question_classifier_job(spark, small)
    assert sorted(r.qid for r in rows.collect()) == ids(small, "SELECT DISTINCT qid FROM '{base}/questions.parquet' WHERE target IS NULL")
    assert rows.filter(~F.col("p").between(0, 1)).count() == 0


@pytest.mark.parametrize("job", [questions.coverage_report, questions.corpus_cleaning_job])
def test_each_question_is_cleaned_once(spark, small, monkeypatch, job):
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def clean(text):
        cleaned.add(1)
        return text

    monkeypatch.setattr(questions, "clean_text_column", lambda text, rules: clean(text))
    job(spark, small).collect()
    assert cleaned.value == questions.questions_ingest(spark, small).count()
