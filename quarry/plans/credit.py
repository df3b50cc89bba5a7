"""Consumer-credit jobs: applicant features, child-table level shares, scaling,
audits, splits, class weights, score screens and simple ensembles.

``applications`` is the parent table (target -1 marks test applicants);
``prev_applications`` and ``bureau`` are child tables keyed by
``sk_id_curr``. Every function takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import array_median, array_sum, present_values, uniform_hash
from quarry.operators import encode
from quarry.operators.drift import column_drift
from quarry.operators.lookup import collect_bounded
from quarry.operators.rank import rank_in_groups
from quarry.operators.stats import exact_auc, exact_quantiles
from quarry.sources.tables import read_table

SEED = 42
SCORES = ["ext_source_1", "ext_source_2", "ext_source_3"]
CATEGORICAL = ["name_contract_type", "code_gender", "flag_own_car", "occupation_type", "organization_type"]
SCALED = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth", "days_employed",
          "cnt_children"]
NUMERIC = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth", "days_employed",
           "cnt_children", *SCORES]
PREV_CATEGORICAL = ["name_contract_type", "flag_last_appl_per_contract", "name_cash_loan_purpose",
                    "name_contract_status", "code_reject_reason"]
BUREAU_CATEGORICAL = ["credit_active", "credit_currency", "credit_type"]


def applications(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "applications")


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return applications(spark, base).filter(F.col("target").isin(0, 1))


def is_train() -> F.Column:
    return F.col("target") != -1


# ---------------------------------------------------------------------------
# Row statistics, one-hot flags, child shares
# ---------------------------------------------------------------------------

def score_statistics(scores: list[str] = SCORES) -> list[F.Column]:
    """min, max, mean, sum, median over the present scores; sum 0 and others NULL when none."""
    vals = present_values(*scores)
    n = F.size(vals)
    return [
        F.get(vals, 0).alias("ext_min"),
        F.get(vals, n - 1).alias("ext_max"),
        F.when(n > 0, array_sum(vals) / n).alias("ext_mean"),
        array_sum(vals).alias("ext_sum"),
        array_median(vals).alias("ext_median"),
        n.cast("int").alias("n_present"),
    ]


def applicant_row_stats(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, maximum, mean, sum and median of the present external scores per applicant."""
    return applications(spark, base).select("sk_id_curr", *score_statistics())


APPLICANT_ROW_STATS_SQL = """WITH v AS (
  SELECT sk_id_curr, list_sort(list_filter([ext_source_1, ext_source_2, ext_source_3], lambda x: x IS NOT NULL)) AS l
  FROM applications)
SELECT sk_id_curr, l[1] AS ext_min, l[len(l)] AS ext_max,
  CASE WHEN len(l) > 0 THEN list_sum(l) / len(l) END AS ext_mean, coalesce(list_sum(l), 0.0) AS ext_sum,
  CASE WHEN len(l) > 0 THEN (l[(len(l) - 1) // 2 + 1] + l[len(l) // 2 + 1]) / 2 END AS ext_median,
  CAST(len(l) AS INTEGER) AS n_present
FROM v"""


def prev_category_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant and level of each categorical column of previous applications: count and share of rows."""
    prev = read_table(spark, base, "prev_applications")
    return encode.category_shares(prev, "sk_id_curr", PREV_CATEGORICAL)


def bureau_category_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant and level of each categorical bureau column: count and share of records."""
    bureau = read_table(spark, base, "bureau")
    return encode.category_shares(bureau, "sk_id_curr", BUREAU_CATEGORICAL)


def _shares_sql(table: str, columns: list[str]) -> str:
    melted = " UNION ALL ".join(f"SELECT sk_id_curr, '{c}' AS c, {c} AS level FROM {table}" for c in columns)
    return f"""WITH m AS ({melted}),
t AS (SELECT sk_id_curr, count(*) AS total FROM {table} GROUP BY sk_id_curr)
SELECT sk_id_curr, c || '__' || level AS feature, count(*) AS n, count(*) / any_value(total) AS share
FROM m JOIN t USING (sk_id_curr) WHERE level IS NOT NULL GROUP BY sk_id_curr, c, level"""


PREV_CATEGORY_SHARES_SQL = _shares_sql("prev_applications", PREV_CATEGORICAL)
BUREAU_CATEGORY_SHARES_SQL = _shares_sql("bureau", BUREAU_CATEGORICAL)


def applicant_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Fit levels over all applicants, then one (applicant, feature) row with a 0/1 flag."""
    apps = applications(spark, base)
    levels = encode.fit_levels(apps, CATEGORICAL)
    return encode.to_long(apps, ["sk_id_curr"], encode.one_hot_flags(levels), "feature", "flag")


APPLICANT_ONE_HOT_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS c, {c} AS level FROM applications WHERE {c} IS NOT NULL" for c in CATEGORICAL) + """)
SELECT a.sk_id_curr, m.c || '__' || m.level AS feature,
  CAST(CASE m.c """ + " ".join(f"WHEN '{c}' THEN coalesce(a.{c} = m.level, false)" for c in CATEGORICAL) + """
  END AS INTEGER) AS flag
FROM applications a, m"""


# ---------------------------------------------------------------------------
# Imputation, scaling, audits
# ---------------------------------------------------------------------------

def annuity_impute(spark: SparkSession, base: str) -> DataFrame:
    """Missing annuities from an ordinary least-squares line on credit amount."""
    apps = applications(spark, base)
    fit = apps.agg(F.regr_slope("amt_annuity", "amt_credit").alias("b"),
                   F.regr_intercept("amt_annuity", "amt_credit").alias("a")).first()
    slope, intercept = F.lit(fit["b"]).cast("double"), F.lit(fit["a"]).cast("double")
    predicted = intercept + slope * F.col("amt_credit")
    return apps.select(
        "sk_id_curr",
        F.coalesce(F.col("amt_annuity"), predicted).alias("amt_annuity_filled"),
        (F.col("amt_annuity").isNull() & F.col("amt_credit").isNotNull()).alias("imputed"),
        slope.alias("slope"), intercept.alias("intercept"),
    )


ANNUITY_IMPUTE_SQL = """WITH f AS (SELECT regr_slope(amt_annuity, amt_credit) AS b,
                      regr_intercept(amt_annuity, amt_credit) AS a FROM applications)
SELECT sk_id_curr, coalesce(amt_annuity, a + b * amt_credit) AS amt_annuity_filled,
  amt_annuity IS NULL AND amt_credit IS NOT NULL AS imputed, b AS slope, a AS intercept
FROM applications, f"""


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """Numeric applicant columns scaled by the training minimum and range, in long form."""
    apps = applications(spark, base)
    bounds = encode.fit_min_max(apps.filter(is_train()), SCALED)
    named = [(c, encode.min_max_scaled(c, *bounds[c])) for c in SCALED]
    return encode.to_long(apps, ["sk_id_curr"], named, "column_name", "scaled")


MINMAX_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALED) + " FROM applications WHERE target <> -1)\n" + \
    " UNION ALL ".join(
        f"SELECT sk_id_curr, '{c}' AS column_name, ({c} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 "
        f"ELSE hi_{c} - lo_{c} END AS scaled FROM applications, s" for c in SCALED)


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Numeric applicant columns centred and scaled by training mean and population deviation, in long form."""
    apps = applications(spark, base)
    moments = encode.fit_mean_sd(apps.filter(is_train()), SCALED, population=True)
    named = [(c, encode.standardized(c, *moments[c])) for c in SCALED]
    return encode.to_long(apps, ["sk_id_curr"], named, "column_name", "z")


STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in SCALED) + " FROM applications WHERE target <> -1)\n" + \
    " UNION ALL ".join(
        f"SELECT sk_id_curr, '{c}' AS column_name, CASE WHEN sd_{c} = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
        f"ELSE ({c} - mu_{c}) / sd_{c} END AS z FROM applications, s" for c in SCALED)


CREDIT_TABLES = ["applications", "prev_applications", "bureau"]


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table, column, n_null, n_rows, share) for columns with NULLs (NaN counts as missing)."""
    def missing(c: str, dtype: str) -> F.Column:
        x = F.col(c)
        return F.count_if(x.isNull() | F.isnan(x)) if dtype in ("double", "float") else F.count_if(x.isNull())
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c, t).alias(c) for c, t in df.dtypes])
    named = [(c, F.col(c)) for c in df.columns]
    long = encode.to_long(row, ["_rows"], named, "column_name", "n_null")
    return long.filter(F.col("n_null") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("n_null").cast("bigint").alias("n_null"),
        F.col("_rows").cast("bigint").alias("n_rows"), (F.col("n_null") / F.col("_rows")).alias("share"))


def null_audit(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the three credit tables holding missing values (NULL, or NaN for doubles), with counts and shares."""
    parts = [missing_counts(read_table(spark, base, t), t) for t in CREDIT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_audit_sql() -> str:
    from quarry.sources.tables import SCHEMAS
    parts = []
    for t in CREDIT_TABLES:
        for field in SCHEMAS[t].fields:
            c = field.name
            cond = f"{c} IS NULL OR isnan({c})" if field.dataType.typeName() == "double" else f"{c} IS NULL"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS n_null, "
                         f"count(*) AS n_rows FROM {t}")
    return ("SELECT table_name, column_name, n_null, n_rows, n_null / n_rows AS share FROM ("
            + " UNION ALL ".join(parts) + ") WHERE n_null > 0")


NULL_AUDIT_SQL = _null_audit_sql()


def category_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each categorical level by training label, NULL counted as its own level."""
    long = encode.melt(labelled(spark, base), ["target"], CATEGORICAL)
    return long.groupBy("column_name", "level").agg(
        F.count_if(F.col("target") == 0).cast("bigint").alias("n_0"),
        F.count_if(F.col("target") == 1).cast("bigint").alias("n_1"))


CATEGORY_CROSSTAB_SQL = "SELECT column_name, level, count(*) FILTER (WHERE target = 0) AS n_0, " \
    "count(*) FILTER (WHERE target = 1) AS n_1 FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS level, target FROM applications WHERE target IN (0, 1)"
        for c in CATEGORICAL) + ") GROUP BY column_name, level"


HISTOGRAM_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity", "days_birth", *SCORES]


def equal_width_histograms(long: DataFrame) -> DataFrame:
    """Histograms of (column_name, value) rows with an automatic bin count per column.

    Width is the smaller of the Sturges and Freedman-Diaconis widths (the
    latter only when positive); bins are equal slices of [min, max], the last
    closed. Empty bins are included.
    """
    q = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "q3": 0.75})
    spans = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = q.join(spans, "column_name")
    rng = F.col("hi") - F.col("lo")
    sturges = rng / (F.log2(F.col("n")) + 1)
    fd = 2 * (F.col("q3") - F.col("q1")) * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3))
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.ceil(rng / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    stats = stats.withColumn("bins", bins).select("column_name", "lo", "hi", "bins")
    step = (F.col("hi") - F.col("lo")) / F.col("bins")
    assigned = long.join(F.broadcast(stats), "column_name").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("lo")) / step).cast("int") + 1, F.col("bins")))
    assigned = assigned.withColumn("bin", F.when(step > 0, F.col("bin")).otherwise(F.lit(1)))
    counts = assigned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("column_name", "lo", "hi", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    width_each = (F.col("hi") - F.col("lo")) / F.col("bins")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width_each).alias("lo"),
        F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width_each).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def numeric_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histograms of numeric applicant columns, bin count from the Sturges and Freedman-Diaconis widths."""
    apps = applications(spark, base)
    long = encode.melt(apps, [], HISTOGRAM_COLUMNS, "column_name", "value") \
        .withColumn("value", F.col("value").cast("double")).filter(F.col("value").isNotNull())
    return equal_width_histograms(long)


NUMERIC_HISTOGRAMS_SQL = """WITH long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM applications WHERE {c} IS NOT NULL"
    for c in HISTOGRAM_COLUMNS) + """),
s AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name),
w AS (SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * (q3 - q1) * pow(n, -1.0 / 3) AS fd FROM s),
b AS (SELECT column_name, lo, hi, CASE WHEN hi > lo THEN greatest(ceil((hi - lo) /
        CASE WHEN fd > 0 THEN least(sturges, fd) ELSE sturges END), 1) ELSE 1 END::INTEGER AS bins FROM w),
grid AS (SELECT column_name, lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM b),
c AS (SELECT l.column_name, CASE WHEN b.hi > b.lo THEN least(floor((l.value - b.lo) / ((b.hi - b.lo) / b.bins))::INTEGER + 1, b.bins)
        ELSE 1 END AS bin, count(*) AS n FROM long l JOIN b USING (column_name) GROUP BY ALL)
SELECT g.column_name, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / g.bins AS lo,
  CASE WHEN g.bin = g.bins THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / g.bins END AS hi, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN c USING (column_name, bin)"""


# ---------------------------------------------------------------------------
# Splits and weights
# ---------------------------------------------------------------------------

def train_rows(class_size: str, test_share: float) -> F.Column:
    """floor((1 - test_share) * class size) in decimal arithmetic, which has no rounding error."""
    share = Decimal(1) - Decimal(str(test_share))
    return F.floor(F.lit(share) * F.col(class_size).cast("decimal(18,0)"))


def stratified_parts(df: DataFrame, key: str, label: str, test_share: float, seed: int,
                     groups: list[str] | None = None) -> DataFrame:
    """Exactly floor((1 - test_share) c) 'train' rows per class (and group), by hash order."""
    groups = groups or []
    ranked = rank_in_groups(df.withColumn("_u", uniform_hash(key, seed)),
                            [*groups, label], ["_u", key], "_r", size_col="_c")
    keep = train_rows("_c", test_share)
    return ranked.withColumn(
        "part", F.when(F.col("_r") <= keep, F.lit("train")).otherwise(F.lit("test"))).drop("_u", "_r", "_c")


def stratified_split(spark: SparkSession, base: str, test_share: float = 0.33, seed: int = SEED) -> DataFrame:
    """Labelled applicants split train/test with exactly floor(0.67 c) training rows per class c."""
    rows = labelled(spark, base).select("sk_id_curr", "target")
    return stratified_parts(rows, "sk_id_curr", "target", test_share, seed).select("sk_id_curr", "target", "part")


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Labelled applicants dealt into five folds whose sizes differ by at most one within each class."""
    rows = labelled(spark, base).select("sk_id_curr", "target")
    ranked = rank_in_groups(rows.withColumn("_u", uniform_hash("sk_id_curr", seed)), ["target"],
                            ["_u", "sk_id_curr"], "_r")
    return ranked.select("sk_id_curr", "target", (((F.col("_r") - 1) % k) + 1).cast("int").alias("fold"))


def repeated_splits(spark: SparkSession, base: str, repeats: int = 10, test_share: float = 0.33,
                    seed: int = SEED) -> DataFrame:
    """Independent stratified holdouts, one per repeat, each seeded by its repeat number."""
    rows = labelled(spark, base).select("sk_id_curr", "target") \
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    keyed = rows.withColumn("_k", F.concat_ws(":", F.col("repeat").cast("string"), F.col("sk_id_curr").cast("string")))
    ranked = rank_in_groups(keyed.withColumn("_u", uniform_hash("_k", seed)), ["repeat", "target"],
                            ["_u", "sk_id_curr"], "_r", size_col="_c")
    keep = train_rows("_c", test_share)
    return ranked.select(
        F.col("repeat").cast("int").alias("repeat"), "sk_id_curr",
        F.when(F.col("_r") <= keep, F.lit("train")).otherwise(F.lit("test")).alias("part"))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced row weights N / (2 n_c) and the positive multiplier 1 + 11 target per labelled applicant."""
    rows = labelled(spark, base).select("sk_id_curr", "target")
    sizes = rows.groupBy("target").agg(F.count(F.lit(1)).alias("n_c"))
    total = sizes.agg(F.sum("n_c")).first()[0]
    return rows.join(F.broadcast(sizes), "target").select(
        "sk_id_curr", (F.lit(float(total)) / (2 * F.col("n_c"))).alias("balanced"),
        (1 + 11 * F.col("target")).cast("double").alias("positive"))


CLASS_WEIGHTS_SQL = """WITH l AS (SELECT sk_id_curr, target FROM applications WHERE target IN (0, 1))
SELECT sk_id_curr, (SELECT count(*) FROM l) / (2.0 * count(*) OVER (PARTITION BY target)) AS balanced,
       CAST(1 + 11 * target AS DOUBLE) AS positive FROM l"""


# ---------------------------------------------------------------------------
# Score screens and ensembles of stand-in scorers
# ---------------------------------------------------------------------------

def score_auc_screen(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of each external score against the training label, with the counts used."""
    long = encode.melt(labelled(spark, base), ["target"], SCORES, "column_name", "score") \
        .withColumn("score", F.col("score").cast("double"))
    return exact_auc(long, ["column_name"], "score", "target")


def _auc_sql(score_expr: str, name: str) -> str:
    return f"""SELECT '{name}' AS column_name,
  CASE WHEN count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0 THEN
  (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM
     (SELECT {score_expr} AS s FROM applications WHERE target = 1 AND {score_expr} IS NOT NULL) p,
     (SELECT {score_expr} AS s FROM applications WHERE target = 0 AND {score_expr} IS NOT NULL) n)
  / (count(*) FILTER (WHERE target = 1) * count(*) FILTER (WHERE target = 0)) END AS auc,
  count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg
FROM applications WHERE target IN (0, 1) AND {score_expr} IS NOT NULL"""


SCORE_AUC_SCREEN_SQL = " UNION ALL ".join(_auc_sql(c, c) for c in SCORES)


def risk_scores() -> list[F.Column]:
    """Stand-in scorers: 1 - ext_source_i, so that higher means riskier."""
    return [(1 - F.col(c)).alias(f"s_{i + 1}") for i, c in enumerate(SCORES)]


def average_ensemble(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the present risk scores (1 - external score) per applicant and how many were present."""
    apps = applications(spark, base).select("sk_id_curr", *risk_scores())
    vals = F.filter(F.array("s_1", "s_2", "s_3"), lambda x: x.isNotNull())
    n = F.size(vals)
    return apps.select("sk_id_curr", F.when(n > 0, array_sum(vals) / n).alias("p"), n.cast("int").alias("n_models"))


AVERAGE_ENSEMBLE_SQL = """WITH s AS (SELECT sk_id_curr, list_filter([1 - ext_source_1, 1 - ext_source_2, 1 - ext_source_3],
                                                 lambda x: x IS NOT NULL) AS l FROM applications)
SELECT sk_id_curr, CASE WHEN len(l) > 0 THEN list_sum(l) / len(l) END AS p, CAST(len(l) AS INTEGER) AS n_models FROM s"""


def weighted_ensemble(spark: SparkSession, base: str) -> DataFrame:
    """Scores weighted by their training AUC share; a missing score adds 0."""
    apps = applications(spark, base).select("sk_id_curr", "target", *risk_scores())
    names = ["s_1", "s_2", "s_3"]
    long = encode.melt(apps.filter(F.col("target").isin(0, 1)), ["target"], names, "model", "score") \
        .withColumn("score", F.col("score").cast("double"))
    aucs = {r["model"]: r["auc"] for r in exact_auc(long, ["model"], "score", "target").collect()}
    total = sum(a for a in aucs.values() if a is not None)
    blended = sum((F.coalesce(F.col(m), F.lit(0.0)) * F.lit(aucs.get(m) / total if aucs.get(m) else 0.0)
                   for m in names), F.lit(0.0))
    return apps.select("sk_id_curr", blended.alias("p"))


WEIGHTED_ENSEMBLE_SQL = "WITH a AS (" + " UNION ALL ".join(
    _auc_sql(f"(1 - ext_source_{i})", f"s_{i}") for i in (1, 2, 3)) + """),
w AS (SELECT max(auc) FILTER (WHERE column_name = 's_1') / sum(auc) AS w1,
             max(auc) FILTER (WHERE column_name = 's_2') / sum(auc) AS w2,
             max(auc) FILTER (WHERE column_name = 's_3') / sum(auc) AS w3 FROM a)
SELECT sk_id_curr, coalesce(1 - ext_source_1, 0) * w1 + coalesce(1 - ext_source_2, 0) * w2
                   + coalesce(1 - ext_source_3, 0) * w3 AS p FROM applications, w"""


# ---------------------------------------------------------------------------
# Model-ready applicant table
# ---------------------------------------------------------------------------

CHILD_TABLES = [("prev", "prev_applications", PREV_CATEGORICAL), ("bureau", "bureau", BUREAU_CATEGORICAL)]
STAT_NAMES = ["ext_min", "ext_max", "ext_mean", "ext_sum", "ext_median"]


def applicant_features(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """Wide applicant table (sk_id_curr, target, split, one column per feature) and the feature names.

    Parent numeric columns, score statistics, one-hot flags, and the level
    shares and counts of both child tables; anything missing is 0. Child
    rows are reduced to one row per applicant before the join, and all joins
    are on the applicant, so no wide row is shuffled twice. Applicants without
    a target are left out, and of an applicant that comes n times with one
    target each row comes n times.
    """
    apps = applications(spark, base)
    levels = encode.fit_levels(apps, CATEGORICAL)
    named: list[tuple[str, F.Column]] = [(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for c in NUMERIC]
    named += [(n, F.coalesce(e, F.lit(0.0))) for n, e in zip(STAT_NAMES, _score_values())]
    named += [(n, e.cast("double")) for n, e in encode.one_hot_flags(levels)]
    known = apps.select("sk_id_curr")
    targets = apps.groupBy("sk_id_curr").agg(F.collect_list("target").alias("_targets"))
    frame = apps.join(targets, "sk_id_curr").withColumn("_same", F.explode(F.filter("_targets", lambda t: t == F.col("target"))))
    for prefix, table, cols in CHILD_TABLES:
        child = read_table(spark, base, table)
        levels = encode.fit_levels(child.join(known, "sk_id_curr", "left_semi"), cols)
        shares = encode.category_shares(child, "sk_id_curr", cols, levels)
        frame = frame.join(shares.select("sk_id_curr", *[F.col(f"`{c}`").alias(f"{prefix}.{c}") for c in shares.columns[1:]]), "sk_id_curr", "left")
        for f in sorted(encode.feature_name(*level) for level in levels):
            for name in (f"{prefix}.{f}_mean", f"{prefix}.{f}_sum"):
                named.append((name, F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0))))
    wide = frame.select(
        "sk_id_curr", "target", F.when(F.col("target") == -1, "test").otherwise("train").alias("split"),
        *[e.alias(n) for n, e in named])
    return wide, [n for n, _ in named]


def _score_values() -> list[F.Column]:
    vals = present_values(*SCORES)
    n = F.size(vals)
    return [F.get(vals, 0), F.get(vals, n - 1), F.when(n > 0, array_sum(vals) / n), array_sum(vals),
            array_median(vals)]


def credit_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The model-ready applicant table in long form: every applicant with every feature, missing values as 0."""
    wide, names = applicant_features(spark, base)
    return encode.to_long(wide, ["sk_id_curr", "split"], [(n, F.col(f"`{n}`")) for n in names], "feature", "value")


def _credit_feature_sql() -> str:
    numeric = " UNION ALL ".join(
        f"SELECT sk_id_curr, '{c}' AS feature, coalesce(CAST({c} AS DOUBLE), 0) AS value FROM applications"
        for c in NUMERIC)
    stats = """SELECT sk_id_curr, unnest(['ext_min', 'ext_max', 'ext_mean', 'ext_sum', 'ext_median']) AS feature,
      unnest([coalesce(l[1], 0), coalesce(l[len(l)], 0), coalesce(list_sum(l) / nullif(len(l), 0), 0),
              coalesce(list_sum(l), 0), CASE WHEN len(l) > 0 THEN (l[(len(l) - 1) // 2 + 1] + l[len(l) // 2 + 1]) / 2
              ELSE 0 END]) AS value
      FROM (SELECT sk_id_curr, list_sort(list_filter([ext_source_1, ext_source_2, ext_source_3],
                                                     lambda x: x IS NOT NULL)) AS l FROM applications)"""
    onehot = "SELECT sk_id_curr, feature, CAST(flag AS DOUBLE) AS value FROM (" + APPLICANT_ONE_HOT_SQL + ")"
    child_parts = []
    for prefix, table, cols in CHILD_TABLES:
        shares = _shares_sql(f"(SELECT * FROM {table} SEMI JOIN applications USING (sk_id_curr))", cols) \
            .replace(" FROM (SELECT", " FROM (SELECT", 1)
        child_parts.append(f"""{prefix}_s AS ({shares}),
{prefix}_f AS (SELECT DISTINCT '{prefix}.' || feature || '_mean' AS f, feature, 'share' AS kind FROM {prefix}_s
               UNION ALL SELECT DISTINCT '{prefix}.' || feature || '_sum', feature, 'n' FROM {prefix}_s),
{prefix}_v AS (SELECT a.sk_id_curr, f.f AS feature,
    coalesce(CASE f.kind WHEN 'share' THEN s.share ELSE CAST(s.n AS DOUBLE) END, 0) AS value
    FROM applications a CROSS JOIN {prefix}_f f LEFT JOIN {prefix}_s s ON s.sk_id_curr = a.sk_id_curr AND s.feature = f.feature)""")
    return "WITH " + ",\n".join(child_parts) + f"""
SELECT l.sk_id_curr, CASE WHEN a.target = -1 THEN 'test' ELSE 'train' END AS split, l.feature, l.value FROM (
  {numeric} UNION ALL {stats} UNION ALL {onehot} UNION ALL SELECT * FROM prev_v UNION ALL SELECT * FROM bureau_v) l
JOIN applications a USING (sk_id_curr)"""


CREDIT_FEATURE_TABLE_SQL = _credit_feature_sql()


# ---------------------------------------------------------------------------
# Naive Bayes and nearest neighbours
# ---------------------------------------------------------------------------

NB_NUMERIC = ["amt_income_total", "amt_credit", "days_birth", "ext_source_2"]
NB_CATEGORICAL = ["code_gender", "name_contract_type"]


def naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian numeric and categorical likelihoods together; fitted on training rows, scores all rows.

    The fitted state is two rows of means and deviations plus the level
    shares (bounded by the number of levels), turned into literal maps.
    """
    apps = applications(spark, base)
    train = apps.filter(F.col("target").isin(0, 1))
    moments = {r["target"]: r for r in train.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mu_{c}") for c in NB_NUMERIC],
        *[F.stddev_samp(c).alias(f"sd_{c}") for c in NB_NUMERIC]).collect()}
    total = sum(r["n"] for r in moments.values())
    shares = {}
    for c in NB_CATEGORICAL:
        rows = encode.collect_bounded(train.filter(F.col(c).isNotNull()).groupBy("target", c).count(), encode.MAX_LEVELS)
        per = {y: sum(r["count"] for r in rows if r["target"] == y) for y in (0, 1)}
        shares[c] = {y: {r[c]: r["count"] / per[y] for r in rows if r["target"] == y} for y in (0, 1)}

    def joint(y: int) -> F.Column:
        m = moments.get(y)
        if m is None:
            return F.lit(0.0)
        out = F.lit(m["n"] / total)
        for c in NB_NUMERIC:
            mu, sd = m[f"mu_{c}"], m[f"sd_{c}"]
            if mu is None or not sd:
                continue
            z = (F.col(c) - F.lit(mu)) / F.lit(sd)
            dens = F.exp(-0.5 * z * z) / F.lit(sd * math.sqrt(2 * math.pi))
            out = out * F.coalesce(dens, F.lit(1.0))
        for c in NB_CATEGORICAL:
            table = shares[c][y]
            lookup = F.create_map(*[x for kv in table.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) \
                if table else F.create_map().cast("map<string,double>")
            lik = F.when(F.col(c).isNull(), F.lit(1.0)).otherwise(F.coalesce(F.element_at(lookup, F.col(c)), F.lit(0.0)))
            out = out * lik
        return out

    j1, j0 = joint(1), joint(0)
    return apps.select("sk_id_curr", F.try_divide(j1, j1 + j0).alias("p"))


def _naive_bayes_sql() -> str:
    num = ", ".join(f"avg({c}) AS mu_{c}, stddev_samp({c}) AS sd_{c}" for c in NB_NUMERIC)
    def joint(y: int) -> str:
        terms = [f"(SELECT n FROM m WHERE target = {y}) / (SELECT sum(n) FROM m)"]
        for c in NB_NUMERIC:
            terms.append(f"coalesce(exp(-0.5 * pow((a.{c} - m{y}.mu_{c}) / m{y}.sd_{c}, 2)) / "
                         f"(m{y}.sd_{c} * sqrt(2 * pi())), 1)")
        for c in NB_CATEGORICAL:
            terms.append(f"CASE WHEN a.{c} IS NULL THEN 1 ELSE coalesce((SELECT share FROM lv WHERE lv.target = {y} "
                         f"AND lv.c = '{c}' AND lv.level = a.{c}), 0) END")
        return " * ".join(terms)
    levels = " UNION ALL ".join(
        f"SELECT target, '{c}' AS c, {c} AS level, count(*) / sum(count(*)) OVER (PARTITION BY target) AS share "
        f"FROM applications WHERE target IN (0, 1) AND {c} IS NOT NULL GROUP BY target, {c}" for c in NB_CATEGORICAL)
    return f"""WITH m AS (SELECT target, count(*) AS n, {num} FROM applications WHERE target IN (0, 1) GROUP BY target),
lv AS ({levels}),
m0 AS (SELECT * FROM m WHERE target = 0), m1 AS (SELECT * FROM m WHERE target = 1),
j AS (SELECT a.sk_id_curr, {joint(1)} AS j1, {joint(0)} AS j0 FROM applications a, m0, m1)
SELECT sk_id_curr, CASE WHEN j1 + j0 = 0 THEN NULL ELSE j1 / (j1 + j0) END AS p FROM j"""


NAIVE_BAYES_SQL = _naive_bayes_sql()

KNN_FEATURES = ["ext_source_1", "ext_source_2", "ext_source_3", "amt_credit", "amt_income_total", "days_birth"]


def scaled_knn_frame(spark: SparkSession, base: str) -> DataFrame:
    """KNN features with NULL as 0, min-max scaled by training rows (zero range as 1)."""
    apps = applications(spark, base).select(
        "sk_id_curr", "target", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in KNN_FEATURES])
    bounds = encode.fit_min_max(apps.filter(F.col("target").isin(0, 1)), KNN_FEATURES)
    return apps.select("sk_id_curr", "target", *[encode.min_max_scaled(c, *bounds[c]).alias(c) for c in KNN_FEATURES])


def knn_classifier(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Share of defaulters among the six nearest training applicants of each test applicant (exact search)."""
    from quarry.operators.neighbors import exact_knn
    frame = scaled_knn_frame(spark, base)
    train = frame.filter(F.col("target").isin(0, 1))
    test = frame.filter(F.col("target") == -1)
    nn = exact_knn(test.withColumnRenamed("sk_id_curr", "q"), train.withColumnRenamed("sk_id_curr", "r"),
                   "q", "r", KNN_FEATURES, k)
    labelled_nn = nn.join(train.select(F.col("sk_id_curr").alias("r"), "target"), "r")
    return labelled_nn.groupBy(F.col("q").alias("sk_id_curr")).agg(
        (F.sum("target") / F.lit(float(k))).alias("p"))


def _knn_sql() -> str:
    bounds = ", ".join(f"min(coalesce({c}, 0)) AS lo_{c}, max(coalesce({c}, 0)) AS hi_{c}" for c in KNN_FEATURES)
    scaled = ", ".join(f"(coalesce(a.{c}, 0) - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END AS {c}"
                       for c in KNN_FEATURES)
    dist = " + ".join(f"pow(q.{c} - r.{c}, 2)" for c in KNN_FEATURES)
    return f"""WITH b AS (SELECT {bounds} FROM applications WHERE target IN (0, 1)),
s AS (SELECT a.sk_id_curr, a.target, {scaled} FROM applications a, b),
d AS (SELECT q.sk_id_curr, r.target, row_number() OVER (PARTITION BY q.sk_id_curr ORDER BY sqrt({dist}), r.sk_id_curr) AS rk
      FROM s q, s r WHERE q.target = -1 AND r.target IN (0, 1))
SELECT sk_id_curr, sum(target) / 6.0 AS p FROM d WHERE rk <= 6 GROUP BY sk_id_curr"""


KNN_CLASSIFIER_SQL = _knn_sql()


# ---------------------------------------------------------------------------
# Drift between training and test applicants
# ---------------------------------------------------------------------------

def train_test_drift(spark: SparkSession, base: str) -> DataFrame:
    """Population stability index of every applicant column, whatever columns the table has."""
    applications = spark.read.parquet(f"{base.rstrip('/')}/applications.parquet")
    return column_drift(applications, F.col("target").isin(0, 1), F.col("target") == -1, ["sk_id_curr", "target"])


# ---------------------------------------------------------------------------
# Credit history
# ---------------------------------------------------------------------------

def credit_history(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: earlier applications, refusals and how much was granted, open outside credits and their debt.

    Each child table is reduced to one row per applicant before it is joined.
    """
    both = F.col("amt_credit").isNotNull() & F.col("amt_application").isNotNull()
    asked = F.sum(F.when(both, F.col("amt_application")))
    earlier = read_table(spark, base, "prev_applications").groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("n_prev"), F.count_if(F.col("name_contract_status") == "Refused").alias("n_refused"),
        F.max_by("name_contract_status", F.struct("days_decision", "sk_id_prev")).alias("last_status"),
        F.when(asked != 0, F.sum(F.when(both, F.col("amt_credit"))) / asked).alias("granted_ratio"))
    active = F.col("credit_active") == "Active"
    outside = read_table(spark, base, "bureau").groupBy("sk_id_curr").agg(
        F.count_if(active).alias("n_active"), F.sum(F.when(active, F.col("amt_credit_sum_debt"))).alias("active_debt"),
        (-F.max("days_credit")).alias("days_since_credit"))
    joined = read_table(spark, base, "applications").select("sk_id_curr", "amt_income_total").join(
        earlier, "sk_id_curr", "left").join(outside, "sk_id_curr", "left").na.fill(0, ["n_prev", "n_refused", "n_active", "active_debt"])
    return joined.select("sk_id_curr", "n_prev", "n_refused", "last_status", "granted_ratio", "n_active", "active_debt", "days_since_credit",
                         F.when(F.col("amt_income_total") != 0, F.col("active_debt") / F.col("amt_income_total")).alias("debt_to_income"))


CREDIT_HISTORY_SQL = """WITH p AS (
    SELECT sk_id_curr, count(*) AS n_prev, count(*) FILTER (name_contract_status = 'Refused') AS n_refused,
           last(name_contract_status ORDER BY days_decision, sk_id_prev) AS last_status,
           sum(amt_credit) FILTER (amt_application IS NOT NULL) / nullif(sum(amt_application) FILTER (amt_credit IS NOT NULL), 0) AS granted_ratio
    FROM prev_applications GROUP BY sk_id_curr),
b AS (SELECT sk_id_curr, count(*) FILTER (credit_active = 'Active') AS n_active,
             sum(amt_credit_sum_debt) FILTER (credit_active = 'Active') AS active_debt, -max(days_credit) AS days_since_credit
      FROM bureau GROUP BY sk_id_curr)
SELECT sk_id_curr, coalesce(n_prev, 0) AS n_prev, coalesce(n_refused, 0) AS n_refused, last_status, granted_ratio,
       coalesce(n_active, 0) AS n_active, coalesce(active_debt, 0) AS active_debt, days_since_credit,
       coalesce(active_debt, 0) / nullif(amt_income_total, 0) AS debt_to_income
FROM applications LEFT JOIN p USING (sk_id_curr) LEFT JOIN b USING (sk_id_curr)"""
