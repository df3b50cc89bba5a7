"""The applicant table with repeated, unlabelled and childless applicants, and how often its tables are shuffled."""

import pytest

from quarry.plans.credit import applicant_features, credit_feature_table


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    # Made-up applicants: 2 comes twice with one target, 3 with two targets, 4 has no target; 9 is no applicant.
    folder = str(tmp_path_factory.mktemp("credit"))
    spark.createDataFrame([(1, 0, 10.0), (2, 1, 20.0), (2, 1, 21.0), (3, 0, 30.0), (3, -1, 31.0), (4, None, 40.0)],
                          "sk_id_curr long, target int, amt_credit double").write.parquet(f"{folder}/applications.parquet")
    spark.createDataFrame([(1, "a"), (1, "b"), (1, None), (1, "a"), (2, "a"), (4, "only 4"), (9, "only 9"), (None, "none"), (3, None)],
                          "sk_id_curr long, name_contract_status string").write.parquet(f"{folder}/prev_applications.parquet")
    spark.createDataFrame([], "sk_id_curr long, credit_type string").write.parquet(f"{folder}/bureau.parquet")
    return folder


def test_odd_applicants(spark, base):
    wide, names = applicant_features(spark, base)
    status = [n for n in names if n.startswith(("prev.", "bureau."))]
    assert status == [f"prev.name_contract_status__{level}_{kind}" for level in ("a", "b", "only 4") for kind in ("mean", "sum")]
    rows = sorted(tuple(r) for r in wide.select("sk_id_curr", "split", "amt_credit", *[f"`{n}`" for n in status]).collect())
    two, none = (1.0, 1.0, 0.0, 0.0, 0.0, 0.0), (0.0,) * 6
    assert rows == [(1, "train", 10.0, 0.5, 2.0, 0.25, 1.0, 0.0, 0.0), *[(2, "train", 20.0, *two)] * 2, *[(2, "train", 21.0, *two)] * 2,
                    (3, "test", 31.0, *none), (3, "train", 30.0, *none)]
    assert credit_feature_table(spark, base).count() == len(rows) * len(names)


def test_rows_are_shuffled_by_applicant_once(spark, base):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = credit_feature_table(spark, base)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Applications, their targets and previous applications; without records, the other child table is not needed.
    assert plan.count("Exchange hashpartitioning(sk_id_curr") == plan.count("Exchange") == 3
