"""Physical plans of the relational jobs: no row-at-a-time Python, no cartesian products,
and no window that gathers all rows into one partition."""

import re

import pytest

from quarry.plans import claims, credit, listings, questions

JOBS = [
    (listings, ["manager_profile", "building_profile", "listing_profile_features", "synonym_multi_hot",
                "frequent_multi_hot", "collapse_singletons", "repair_coordinates", "duplicate_coordinates",
                "top_prices_by_class", "decide_class", "target_encode_apply", "safe_ratios", "listings_ingest"]),
    (credit, ["applicant_row_stats", "prev_category_shares", "bureau_category_shares", "applicant_one_hot",
              "category_crosstab", "credit_feature_table", "naive_bayes", "average_ensemble"]),
    (questions, ["clean_text", "apply_rewrite_rules", "tokenize_lemmatize", "vocabulary_counts",
                 "normalize_whitespace", "strip_diacritics"]),
    (claims, ["lump_rare_levels", "merge_correlated", "log_loss_transform"]),
]
CASES = [(m, name) for m, names in JOBS for name in names]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in CASES])
def test_plan_shape(spark, sf001, module, name):
    plan = plan_text(getattr(module, name)(spark, sf001))
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF"
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Exchange SinglePartition" not in plan, "all rows gathered into one partition"


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = plan_text(listings.bad_coordinate_report(spark, sf001))
    assert "LessThan(latitude,1.0)" in plan
    read = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "description" not in read and "photos" not in read


def test_folds_and_splits_do_not_shuffle_rows_by_class(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (credit.stratified_folds, credit.stratified_split, credit.repeated_splits):
            plan = plan_text(job(spark, sf001))
            assert not re.search(r"hashpartitioning\([^)]*target", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
