"""Operators on small hand-built rows, including odd ones (NULLs, ties, empty lists)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import text as tx
from quarry.operators import decisions, encode, linear
from quarry.operators.profile import entity_profile
from quarry.operators.rank import global_rank, prefix_sums, rank_in_groups
from quarry.plans import credit, listings


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id bigint, v {dtype}")


def texts(spark, fn, values):
    df = one_col(spark, values)
    return [r["o"] for r in df.select("id", fn("v").alias("o")).orderBy("id").collect()]


def test_profile_mean_and_sample_sd(spark):
    rows = [(1, "m1", "b", 1.0, 1, 10.0, None, [], []), (2, "m1", "b", 1.0, 1, 20.0, None, ["x"], []),
            (3, "m1", "c", 1.0, 1, 30.0, None, [], ["p"]), (4, "m2", "b", 1.0, 1, 5.0, None, [], [])]
    df = spark.createDataFrame(rows, "listing_id bigint, manager_id string, building_id string, bathrooms double, "
                                     "bedrooms int, price double, created timestamp_ntz, features array<string>, "
                                     "photos array<string>")
    out = {r["manager_id"]: r for r in entity_profile(df, "manager_id", "building_id", "n_buildings").collect()}
    assert out["m1"]["price_mean"] == 20.0 and out["m1"]["price_sd"] == pytest.approx(10.0)
    assert out["m2"]["price_sd"] is None and out["m1"]["n_buildings"] == 2 and out["m1"]["tags_sum"] == 1


def test_category_shares_count_nulls_in_denominator(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, None)], "k bigint, c string")
    out = {r["feature"]: (r["n"], r["share"]) for r in encode.category_shares(df, "k", ["c"]).collect()}
    assert out == {"c__a": (2, 0.5), "c__b": (1, 0.25)}


def test_guarded_ratios_zero_beds(spark):
    df = spark.createDataFrame([(1, 0, 1.0, 900.0, "")],
                               "listing_id bigint, bedrooms int, bathrooms double, price double, description string")
    r = listings.guarded_ratios(df).first()
    assert (r["price_per_bed"], r["price_per_bath"], r["bed_share"]) == (-1.0, 900.0, 0.0)


def test_score_statistics_skip_missing(spark):
    df = spark.createDataFrame([(1, 0.2, None, 0.6), (2, None, None, None)],
                               "k bigint, ext_source_1 double, ext_source_2 double, ext_source_3 double")
    rows = {r["k"]: r for r in df.select("k", *credit.score_statistics()).collect()}
    a = rows[1]
    assert (a["ext_min"], a["ext_max"], a["ext_sum"], a["n_present"]) == (0.2, 0.6, pytest.approx(0.8), 2)
    assert a["ext_mean"] == pytest.approx(0.4) and a["ext_median"] == pytest.approx(0.4)
    b = rows[2]
    assert (b["ext_sum"], b["ext_min"], b["ext_mean"], b["ext_median"], b["n_present"]) == (0.0, None, None, None, 0)


def test_word_counts_both_conventions(spark):
    assert texts(spark, C.space_piece_count, ["a  b ", ""]) == [4, 1]
    assert texts(spark, C.space_piece_count_dropping_final, ["a  b ", ""]) == [3, 0]


def test_lump_rare_keeps_levels_above_threshold(spark):
    df = spark.createDataFrame([("x",)] * 20 + [("y",)] * 21 + [(None,)], "c string")
    out = {r["c"]: r["n"] for r in encode.lump_rare(df, ["c"], 20).groupBy("c").agg(F.count("*").alias("n")).collect()}
    assert out == {"Other": 20, "y": 21, None: 1}


def test_smoothing_half_weight(spark):
    r = spark.range(1).select(listings.smoothed(F.lit(5), F.lit(0.8), F.lit(0.2)).alias("v"),
                              listings.smoothed(F.lit(0), F.lit(None).cast("double"), F.lit(0.2)).alias("w")).first()
    assert r["v"] == pytest.approx(0.5) and r["w"] == pytest.approx(0.2)


def test_min_max_scaling_applies_training_bounds(spark):
    train = one_col(spark, [10.0, 20.0], "double")
    lo, hi = encode.fit_min_max(train, ["v"])["v"]
    test = one_col(spark, [10.0, 20.0, 25.0, None], "double")
    got = [r["s"] for r in test.select("id", encode.min_max_scaled("v", lo, hi).alias("s")).orderBy("id").collect()]
    assert got == [0.0, 1.0, 1.5, None]


def test_number_normalisation(spark):
    assert texts(spark, tx.normalize_numbers, ["5kg on 3rd day 1,234,567"]) == ["5 kg on 3rd day 1234,567"]


def test_contractions_need_a_following_space(spark):
    assert texts(spark, tx.expand_contractions, ["we can't go, they can't", "it’s ok", "I'm"]) == \
        ["we can not go, they can't", "it is ok", "I'm"]


def test_rule_fold_cascades(spark):
    rules = spark.createDataFrame([(1, "a", "b"), (2, "b", "c"), (3, "", "zz")], "ord int, pattern string, replacement string")
    packed = tx.rule_array(rules).first()["rules"]
    df = spark.createDataFrame([("aab", packed)], "t string, rules array<struct<ord:int,pattern:string,replacement:string>>")
    assert df.select(tx.fold_rules("t", "rules")).first()[0] == "ccc"


def test_squeeze_repeats_letter_table(spark):
    assert texts(spark, tx.squeeze_repeats, ["sooooo baaad", "oOo", "qq vvv", "bbbb"]) == ["soo bad", "oo", "q v", "bbbb"]


def test_whitespace_is_idempotent_without_double_spaces(spark):
    raw = ["  a ​ b\t\tc 　", "", "x\ny"]
    once = texts(spark, tx.normalize_whitespace, raw)
    assert once == ["a b c", "", "x y"]
    assert texts(spark, tx.normalize_whitespace, once) == once


def test_diacritics(spark):
    out = texts(spark, tx.strip_diacritics, ["café Ørsted ø ⁻1", "привет 東京"])
    assert out == ["cafe Orsted o -1", "привет 東京"]
    assert texts(spark, tx.strip_diacritics, out) == out


def test_space_punctuation_keeps_dash_and_point(spark):
    assert texts(spark, tx.space_punctuation, ["??", "a-b.c", "x…y"]) == [" ?  ? ", "a-b.c", "x … y"]


def test_math_markup_backslash_first(spark):
    assert texts(spark, tx.replace_math_markup, ["[math]\\frac[/math]"]) == [" MATH  LaTeX frac MATH "]


def test_stratified_split_exact_sizes(spark):
    df = spark.createDataFrame([(i, 0 if i < 300 else 1) for i in range(310)], "k bigint, y int")
    out = credit.stratified_parts(df, "k", "y", 0.33, 7)
    sizes = {r["y"]: r["n"] for r in out.filter("part = 'train'").groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert sizes == {0: 201, 1: 6}


def test_decisions(spark):
    r = spark.range(1).select(decisions.cascade(F.lit(0.1), F.lit(0.7), F.lit(0.2)).alias("c"),
                              decisions.argmax(F.lit(0.1), F.lit(0.7), F.lit(0.2)).alias("a"),
                              decisions.argmax(F.lit(0.4), F.lit(0.2), F.lit(0.4)).alias("t")).first()
    assert (r["c"], r["a"], r["t"]) == ("low", "medium", "low")
    votes = F.array(*[F.lit(v) for v in ["high", "high", "medium", "medium"]])
    w, n = decisions.majority(votes)
    assert spark.range(1).select(w, n).first()[:] == ("medium", 2)


def test_global_rank_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), "id").repartition(13)
    ranked = global_rank(df, ["v", "id"], "r", partitions=7).toPandas().sort_values(["v", "id"])
    assert ranked["r"].tolist() == list(range(1, 5001))
    grouped = rank_in_groups(df.withColumn("g", F.col("id") % 3), ["g"], ["id"], "r").toPandas()
    for _, part in grouped.groupby("g"):
        assert sorted(part["r"]) == list(range(1, len(part) + 1))


def test_prefix_sums_match_cumsum(spark):
    df = spark.range(0, 3000).select((F.col("id") % 2).alias("g"), "id", (F.col("id") % 7).alias("x"))
    got = prefix_sums(df, ["g"], ["id"], ["x"]).toPandas().sort_values(["g", "id"])
    for _, part in got.groupby("g"):
        expected = part["x"].cumsum() - part["x"]
        assert part["x_before"].tolist() == expected.tolist()


def test_least_squares_matches_numpy_and_flags_aliased_terms(spark):
    rng = np.random.default_rng(3)
    x1 = rng.normal(size=200)
    x2 = rng.normal(size=200)
    y = 1.0 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))],
                               "id bigint, x1 double, x2 double, y double")
    terms = [("(Intercept)", F.lit(1.0)), ("x1", F.col("x1")), ("dup", F.col("x1") * 2), ("x2", F.col("x2"))]
    frame = linear.design_frame(df, terms, "y", ["id"])
    design = linear.column_design([t for t, _ in terms])
    fit = linear.fit_ols(frame, design)
    matrix = np.column_stack([np.ones(200), x1, x2])
    beta, *_ = np.linalg.lstsq(matrix, y, rcond=None)
    assert fit.estimate[2] is None
    assert [fit.estimate[i] for i in (0, 1, 3)] == pytest.approx(beta.tolist())
    diag = linear.diagnostics(frame, design, fit, "id").toPandas()
    hat = matrix @ np.linalg.inv(matrix.T @ matrix) @ matrix.T
    assert diag.sort_values("id")["leverage"].tolist() == pytest.approx(np.diag(hat).tolist())


def test_factor_design_matches_column_design(spark):
    df = spark.createDataFrame([(1, 0.5, "A", 1.0), (2, 1.5, "B", 2.0), (3, 2.5, "C", 2.5), (4, 0.1, "B", 0.7),
                                (5, 0.9, None, 1.1), (6, 3.0, "A", 3.2)], "id bigint, x double, f string, y double")
    factor = linear.factor_design(["x"], {"f": ["B", "C"]})
    terms = [("(Intercept)", F.lit(1.0)), ("x", F.col("x")), ("fB", (F.col("f") == "B").cast("double")),
             ("fC", (F.col("f") == "C").cast("double"))]
    terms = [(n, F.coalesce(e, F.lit(0.0))) for n, e in terms]
    a = linear.fit_ols(df.select("id", "f", "x", F.col("y").alias("_y")), factor)
    b = linear.fit_ols(linear.design_frame(df, terms, "y", ["id"]), linear.column_design([n for n, _ in terms]))
    assert factor.names == ["(Intercept)", "x", "fB", "fC"]
    assert a.estimate == pytest.approx(b.estimate)


def test_t_distribution_tail(spark):
    assert linear.t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, rel=1e-6)
    assert linear.t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_uniform_hash_is_stable_and_in_range(spark):
    df = spark.range(1000).select(C.uniform_hash("id", 42).alias("u"))
    vals = [r["u"] for r in df.collect()]
    assert all(0 <= v < 1 for v in vals) and abs(sum(vals) / len(vals) - 0.5) < 0.05
    again = [r["u"] for r in spark.range(1000).repartition(5).orderBy("id").select(C.uniform_hash("id", 42).alias("u")).collect()]
    assert vals == again and not math.isnan(vals[0])


def test_rule_paths_agree_on_all_questions(spark, sf001, monkeypatch):
    from quarry.plans import questions
    unrolled = {r["qid"]: r["text"] for r in questions.clean_text(spark, sf001).collect()}
    monkeypatch.setattr(tx, "UNROLL_LIMIT", 0)
    folded = {r["qid"]: r["text"] for r in questions.clean_text(spark, sf001).collect()}
    monkeypatch.setattr(questions, "LITERAL_RULE_LIMIT", 0)
    joined = {r["qid"]: r["text"] for r in questions.clean_text(spark, sf001).collect()}
    assert unrolled == folded == joined


def test_knn_matches_brute_force_with_a_crowded_cluster(spark):
    import random
    rnd = random.Random(5)
    ref = [(i, rnd.gauss(0.5, 0.001), rnd.gauss(0.5, 0.001)) for i in range(300)]  # a tight cluster
    ref += [(300 + i, rnd.random(), rnd.random()) for i in range(200)]
    ref += [(600 + i, 0.25, 0.75) for i in range(20)]  # repeated identical points
    queries = [(i, rnd.random(), rnd.random()) for i in range(40)] + [(99, 0.5, 0.5), (98, 0.25, 0.75)]
    from quarry.operators.neighbors import exact_knn
    r_df = spark.createDataFrame(ref, "r bigint, x double, y double")
    q_df = spark.createDataFrame(queries, "q bigint, x double, y double")
    got = exact_knn(q_df, r_df, "q", "r", ["x", "y"], 6, grid=["x", "y"], cell_capacity=50).toPandas()
    for q, qx, qy in queries:
        expected = sorted(ref, key=lambda p: (((p[1] - qx) ** 2 + (p[2] - qy) ** 2) ** 0.5, p[0]))[:6]
        mine = got[got.q == q].sort_values("nn_rank").r.tolist()
        assert mine == [p[0] for p in expected]


def test_knn_matches_brute_force_over_many_widening_rounds(spark):
    import random
    rnd = random.Random(11)
    ref = [(i, rnd.random() * 100, rnd.random() * 100, rnd.random()) for i in range(250)]
    ref += [(400 + i, 10.0, 90.0, 0.5) for i in range(8)]  # repeated identical points
    queries = [(i, rnd.random() * 100, rnd.random() * 100, rnd.random()) for i in range(40)] + [(77, 10.0, 90.0, 0.5)]
    from quarry.operators.neighbors import exact_knn
    r_df = spark.createDataFrame(ref, "r bigint, x double, y double, z double")
    q_df = spark.createDataFrame(queries, "q bigint, x double, y double, z double")
    # A tiny first width forces many widening rounds; z is not gridded, so the cell bound
    # covers only part of the distance.
    got = exact_knn(q_df, r_df, "q", "r", ["x", "y", "z"], 5, grid=["x", "y"], width=0.001).toPandas()
    for q, qx, qy, qz in queries:
        expected = sorted(ref, key=lambda p: (((p[1] - qx) ** 2 + (p[2] - qy) ** 2 + (p[3] - qz) ** 2) ** 0.5,
                                              p[0]))[:5]
        mine = got[got.q == q].sort_values("nn_rank").r.tolist()
        assert mine == [p[0] for p in expected]


def test_few_candidates_leave_a_crowded_cell(spark):
    from quarry.operators.neighbors import _candidates
    rng = np.random.default_rng(5)
    q = spark.createDataFrame([(i, 0, 0, *map(float, rng.random(2))) for i in range(40)], "_qid long, _level int, _c0 long, q_x double, q_y double")
    r = spark.createDataFrame([(i, 0, 0, *map(float, rng.random(2))) for i in range(3000)], "_rid long, _level int, _c0 long, r_x double, r_y double")
    assert _candidates(q, r, ["_level", "_c0"], ["x", "y"], 4, 3040).count() == 40 * 4


def test_nearest_neighbours_in_cells_split_over_tasks(spark, monkeypatch):
    from quarry.operators import neighbors
    monkeypatch.setattr(neighbors, "CELL_SHARE", 30)
    rng = np.random.default_rng(6)
    points = rng.integers(0, 9, (400, 2)) / 4.0
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, x double, y double")
    got = neighbors.exact_knn(df.withColumnRenamed("id", "q"), df.withColumnRenamed("id", "r"), "q", "r", ["x", "y"], 3, grid=["x", "y"], width=1.0)
    dist = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    want = {(q, int(r), n + 1) for q in range(400) for n, r in enumerate(np.lexsort((np.arange(400), dist[q]))[:3])}
    assert {(row.q, row.r, row.nn_rank) for row in got.collect()} == want


def test_each_query_meets_few_boxes_in_two_steps(spark, monkeypatch):
    from quarry.operators import neighbors
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.gamma(2.0, 0.05, (1500, 4)), rng.random((20, 4)) * 50])  # a dense region and distant points
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double, c double, d double")
    met, candidates = [], neighbors._candidates
    monkeypatch.setattr(neighbors, "_candidates", lambda q, *rest: met.append(q.count()) or candidates(q, *rest))
    got = neighbors.exact_knn(df.withColumnRenamed("id", "q"), df.withColumnRenamed("id", "r"), "q", "r", names, 3, cell_capacity=100).collect()
    dist = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    assert {(row.q, row.r, row.nn_rank) for row in got} == \
        {(q, int(r), n + 1) for q in range(len(points)) for n, r in enumerate(np.lexsort((np.arange(len(points)), dist[q]))[:3])}
    assert len(met) == 2 and sum(met) < 8 * len(points)
