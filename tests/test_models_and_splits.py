"""Laws of the sampling, encoding and model jobs on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F
from quarry.plans import credit, listings, question_models, questions


def test_stratified_folds_balanced_within_classes(spark, sf001):
    folds = credit.stratified_folds(spark, sf001).toPandas()
    assert folds["sk_id_curr"].is_unique and set(folds["fold"]) == {1, 2, 3, 4, 5}
    for _, part in folds.groupby("target"):
        sizes = part["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_stratified_split_and_repeats_exact_sizes(spark, sf001):
    rows = credit.labelled(spark, sf001).groupBy("target").count().toPandas().set_index("target")["count"]
    split = credit.stratified_split(spark, sf001).toPandas()
    for cls, n in rows.items():
        assert (split[(split.target == cls)].part == "train").sum() == 67 * n // 100
    reps = credit.repeated_splits(spark, sf001).toPandas()
    assert sorted(reps["repeat"].unique()) == list(range(1, 11))
    members = [frozenset(reps[(reps.repeat == r) & (reps.part == "train")].sk_id_curr) for r in (1, 2)]
    assert members[0] != members[1]
    assert len(members[0]) == sum(67 * n // 100 for n in rows)


def test_holdout_and_downsample_sizes(spark, sf001):
    hold = questions.holdout_split(spark, sf001, train_size=1000).toPandas()
    size_mode = hold[hold["mode"] == "size"]
    assert (size_mode.part == "train").sum() == min(1000, len(size_mode))
    frac = hold[hold["mode"] == "fraction"]
    assert 0.1 < (frac.part == "valid").mean() < 0.3
    kept = listings.downsample_majority(spark, sf001, keep=300).toPandas()
    counts = kept.interest_level.value_counts()
    labelled = listings._labelled(spark, sf001).groupBy("interest_level").count().toPandas()
    biggest = labelled.sort_values(["count", "interest_level"], ascending=[False, True]).iloc[0]
    assert counts[biggest.interest_level] == min(300, biggest["count"])
    assert kept.listing_id.is_unique


def test_class_weights_balance(spark, sf001):
    w = credit.class_weights(spark, sf001).join(credit.labelled(spark, sf001).select("sk_id_curr", "target"),
                                                 "sk_id_curr").toPandas()
    n = len(w)
    assert w.balanced.sum() == pytest.approx(n)
    for _, part in w.groupby("target"):
        assert part.balanced.sum() == pytest.approx(n / 2)
    assert set(w.positive) <= {1.0, 12.0}


def test_out_of_fold_noise_is_small(spark, sf001):
    labelled = listings._labelled(spark, sf001).select("listing_id", "manager_id", "interest_level")
    priors = listings.class_shares(labelled)
    folded = listings.stratified_folds(labelled, "listing_id", "interest_level")
    noisy = listings.out_of_fold_encoding(folded, "manager_id", "interest_level", ["high"], priors)
    clean = listings.out_of_fold_encoding(folded, "manager_id", "interest_level", ["high"], priors, noise=0.0)
    both = noisy.select("listing_id", F.col("enc_high").alias("a")).join(
        clean.select("listing_id", F.col("enc_high").alias("b")), "listing_id").toPandas()
    assert ((both.a - both.b).abs() <= 0.005 * both.b.abs() + 1e-12).all()


def test_embedding_matrix_random_rows_have_the_stated_spread(spark, sf001):
    m = questions.embedding_matrix(spark, sf001).toPandas()
    assert list(m.sort_values("id").id[:2]) == [0, 1]
    assert all(v == 0 for v in m[m.id == 0].vector.iloc[0])
    random = [x for v in m[~m.known & (m.id > 1)].vector for x in v]
    assert abs(sum(random) / len(random)) < 0.01
    sd = math.sqrt(sum(x * x for x in random) / len(random))
    assert abs(sd - 0.1) < 0.01


def test_sequences_have_fixed_width(spark, sf001):
    seqs = questions.question_sequences(spark, sf001).toPandas()
    assert seqs.ids.map(len).eq(30).all()


def test_compounds_come_back_whole(spark, sf001):
    rules = questions.mine_compounds(spark, sf001).toPandas()
    restored = questions.restore_compounds(spark, sf001).toPandas().set_index("qid")["text"]
    raw = questions._questions(spark, sf001).select("qid", "question_text").toPandas().set_index("qid")["question_text"]
    for word in rules.joined:
        for qid, text in raw.items():
            if f" {word} " in f" {text} ":
                assert f" {word} " in f" {restored[qid]} "


def test_text_classifier_gives_probabilities(spark, sf001):
    out = question_models.text_classifier(spark, sf001).toPandas()
    assert out.p.between(0, 1).all() and out.qid.is_unique


def test_data_version_follows_the_files(spark, tmp_path):
    from quarry.session import data_version
    spark.range(3).write.parquet(str(tmp_path / "a.parquet"))
    first = data_version(spark, [str(tmp_path)])
    assert data_version(spark, [str(tmp_path)]) == first
    spark.range(9).write.mode("overwrite").parquet(str(tmp_path / "a.parquet"))
    assert data_version(spark, [str(tmp_path)]) != first
