"""Insurance-claim jobs: correlations, rare-level lumping, merged columns,
log loss, a dummy-coded least-squares model with diagnostics, and the
numbers behind its plots (density, box statistics, scatter grid, trend).

``claims`` stacks training rows (loss present) and test rows (loss NULL).
Every function takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import encode
from quarry.operators import linear as lm
from quarry.operators.lookup import collect_bounded
from quarry.operators.stats import exact_quantiles
from quarry.session import run_folder
from quarry.sources.tables import CLAIM_FACTORS, CLAIM_NUMERICS, read_table

LUMP_AT_MOST = 20
OTHER = "Other"
MERGED = "cont11_12"
MERGED_NUMERICS = [*[f"cont{i}" for i in range(1, 11)], MERGED, "cont13", "cont14"]
DENSITY_POINTS = 512
GRID_BINS = 50


def claims(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "claims")


def training(df: DataFrame) -> DataFrame:
    return df.filter(F.col("loss").isNotNull())


# ---------------------------------------------------------------------------
# Correlations, merged columns, lumping, log loss
# ---------------------------------------------------------------------------

def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair; NULL when a column is constant.

    Each partition emits its count, means and centred cross products; the
    driver merges those (a handful of k×k matrices) with the pairwise update
    formula, which avoids the cancellation of raw sums of squares.
    """
    count, _, m2 = lm.centred_moments(df, columns)
    cov = m2 / (count - 1) if count > 1 else np.full_like(m2, np.nan)
    sd = np.sqrt(np.diag(cov))
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            ok = sd[i] > 0 and sd[j] > 0 and not np.isnan(sd[i]) and not np.isnan(sd[j])
            rows.append((a, b, float(cov[i, j] / (sd[i] * sd[j])) if ok else None))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of continuous claim columns."""
    return correlations(claims(spark, base), CLAIM_NUMERICS)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
    f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS r FROM claims"
    for a in CLAIM_NUMERICS for b in CLAIM_NUMERICS)


def with_merged(df: DataFrame) -> DataFrame:
    """cont11 and cont12 replaced by their mean, cont11_12."""
    return df.withColumn(MERGED, (F.col("cont11") + F.col("cont12")) / 2).drop("cont11", "cont12")


def merge_correlated(spark: SparkSession, base: str) -> DataFrame:
    """Continuous claim columns in long form with cont11 and cont12 replaced by their mean."""
    merged = with_merged(claims(spark, base))
    return encode.to_long(merged, ["id"], [(c, F.col(c)) for c in MERGED_NUMERICS], "column_name", "value")


MERGE_CORRELATED_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS column_name, {'(cont11 + cont12) / 2' if c == MERGED else c} AS value FROM claims"
    for c in MERGED_NUMERICS)


def lumped(df: DataFrame) -> DataFrame:
    return encode.lump_rare(df, CLAIM_FACTORS, LUMP_AT_MOST, OTHER)


def lump_rare_levels(spark: SparkSession, base: str) -> DataFrame:
    """Every claim's factor levels in long form, levels seen 20 times or fewer renamed 'Other'."""
    return encode.melt(lumped(claims(spark, base)), ["id"], CLAIM_FACTORS, "column_name", "level")


LUMP_RARE_LEVELS_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT id, '{c}' AS column_name, {c} AS level FROM claims" for c in CLAIM_FACTORS) + """),
c AS (SELECT column_name, level, count(*) AS n FROM m GROUP BY ALL)
SELECT m.id, m.column_name, CASE WHEN c.n <= 20 THEN 'Other' ELSE m.level END AS level
FROM m JOIN c USING (column_name, level)"""


def log_loss_transform(spark: SparkSession, base: str) -> DataFrame:
    """Natural log of the loss of training claims (NULL for non-positive losses)."""
    rows = training(claims(spark, base)).select("id", "loss")
    return rows.withColumn("log_loss", F.when(F.col("loss") > 0, F.log("loss")))


LOG_LOSS_TRANSFORM_SQL = """SELECT id, loss, CASE WHEN loss > 0 THEN ln(loss) END AS log_loss
FROM claims WHERE loss IS NOT NULL"""


# ---------------------------------------------------------------------------
# Linear model
# ---------------------------------------------------------------------------

def model_frame(spark: SparkSession, base: str) -> DataFrame:
    """All claims with lumped factors (counted over the whole table) and the merged column."""
    return with_merged(lumped(claims(spark, base)))


def lumped_with_levels(spark: SparkSession, base: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """Lumped, merged claims and each factor's sorted levels among training rows, from one count pass.

    Level counts over all rows decide the lumping; whether a level occurs in
    a training row decides the model's levels ('Other' when any lumped level
    does).
    """
    raw = claims(spark, base)
    long = encode.melt(raw.withColumn("_train", F.col("loss").isNotNull()), ["_train"], CLAIM_FACTORS)
    stats = long.filter(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"), F.max("_train").alias("in_train"))
    kept: dict[str, list[str]] = {c: [] for c in CLAIM_FACTORS}
    levels: dict[str, set] = {c: set() for c in CLAIM_FACTORS}
    for r in collect_bounded(stats, encode.MAX_LEVELS):
        c, lv = r["column_name"], r["level"]
        if r["n"] > LUMP_AT_MOST:
            kept[c].append(lv)
            if r["in_train"]:
                levels[c].add(lv)
        elif r["in_train"]:
            levels[c].add(OTHER)
    projected = [F.when(F.col(c).isin(kept[c]), F.col(c)).when(F.col(c).isNotNull(), F.lit(OTHER)).alias(c)
                 if c in kept else F.col(c) for c in raw.columns]
    return with_merged(raw.select(*projected)), {c: sorted(v) for c, v in levels.items()}


def factor_levels(train: DataFrame) -> dict[str, list[str]]:
    levels = encode.melt(train, [], CLAIM_FACTORS).filter(F.col("level").isNotNull()).distinct()
    out: dict[str, list[str]] = {c: [] for c in CLAIM_FACTORS}
    for r in collect_bounded(levels, encode.MAX_LEVELS):
        out[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def claims_design(levels: dict[str, list[str]]) -> lm.Design:
    """Intercept, the merged numerics, and a dummy per non-baseline level.

    The baseline of a factor is its smallest level, the last one in
    descending code-point order. Term names follow the usual
    column-then-level convention.
    """
    return lm.factor_design(MERGED_NUMERICS, {c: levels[c][1:] for c in CLAIM_FACTORS})


def fitted_model(spark: SparkSession, base: str):
    frame, levels = lumped_with_levels(spark, base)
    design = claims_design(levels)
    train = training(frame).select("id", F.col("loss").alias("_y"), *design.inputs).persist()
    fit = lm.fit_ols(train, design)
    return frame, levels, design, train, fit


def linear_model(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the dummy-coded least-squares model with standard errors, t, p and R squared."""
    _, _, _, _, fit = fitted_model(spark, base)
    return lm.coefficient_table(spark, fit)


def regression_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Fitted value, residual, leverage, standardised residual and Cook's distance per training claim."""
    _, _, design, train, fit = fitted_model(spark, base)
    return lm.diagnostics(train, design, fit, "id")


def trend_line(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares lines of actual loss and of the residual on the fitted loss, with R squared."""
    diag = regression_diagnostics(spark, base)
    rows = diag.select("fitted", (F.col("fitted") + F.col("residual")).alias("actual"), "residual")

    def line(series: str, y: str) -> DataFrame:
        return rows.agg(F.regr_slope(y, "fitted").alias("slope"), F.regr_intercept(y, "fitted").alias("intercept"),
                        F.regr_r2(y, "fitted").alias("r2"), F.count(F.lit(1)).alias("n")) \
            .select(F.lit(series).alias("series"), "slope", "intercept", "r2", "n")
    return line("actual", "actual").unionByName(line("residual", "residual"))


def test_predictions(frame: DataFrame, levels: dict[str, list[str]], design: lm.Design, fit) -> DataFrame:
    """Predicted loss of test claims; unseen or lumped levels fall back to 'Other', else the baseline."""
    test = frame.filter(F.col("loss").isNull())
    remapped = []
    for c in CLAIM_FACTORS:
        seen = levels[c]
        fallback = OTHER if OTHER in seen else (seen[0] if seen else None)
        remapped.append(F.when(F.col(c).isin(seen), F.col(c)).otherwise(F.lit(fallback)).alias(c))
    test = test.select("id", *MERGED_NUMERICS, *remapped)
    return lm.predictions(test, design, fit, "id")


def claims_regression_job(spark: SparkSession, base: str) -> DataFrame:
    """Correlations, lumping, least squares, diagnostics and test predictions, each written out."""
    folder = run_folder(spark, "claims_regression")
    correlation_matrix(spark, base).write.parquet(f"{folder}/correlations")
    frame, levels, design, train, fit = fitted_model(spark, base)
    lm.coefficient_table(spark, fit).write.parquet(f"{folder}/coefficients")
    lm.diagnostics(train, design, fit, "id").write.parquet(f"{folder}/diagnostics")
    test_predictions(frame, levels, design, fit).write.parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


# ---------------------------------------------------------------------------
# Numbers behind plots
# ---------------------------------------------------------------------------

def positive_log_loss(spark: SparkSession, base: str) -> DataFrame:
    return training(claims(spark, base)).filter(F.col("loss") > 0).select(
        "id", "cont2", "cat1", "loss", F.log("loss").alias("y"))


def loss_density(spark: SparkSession, base: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of log loss with the rule-of-thumb bandwidth on a fixed grid."""
    values = positive_log_loss(spark, base).select("id", "y").withColumn("g", F.lit(1))
    q = exact_quantiles(values, ["g"], "y", {"q1": 0.25, "q3": 0.75}, tie_key="id").first()
    m = values.agg(F.stddev_samp("y").alias("sd"), F.min("y").alias("lo"), F.max("y").alias("hi")).first()
    n = q["n"]
    spread = min(m["sd"], (q["q3"] - q["q1"]) / 1.34)
    bw = 0.9 * spread * n ** -0.2
    grid = np.linspace(m["lo"] - 3 * bw, m["hi"] + 3 * bw, points)
    return lm.gaussian_kde(values, "y", grid, bw)


def loss_box_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of loss per level of cat1."""
    rows = training(claims(spark, base)).select("id", F.col("cat1").alias("level"), "loss")
    q = exact_quantiles(rows, ["level"], "loss", {"q1": 0.25, "median": 0.5, "q3": 0.75}, tie_key="id")
    fences = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = rows.join(fences.select("level", "_lo", "_hi"), "level")
    whiskers = joined.groupBy("level").agg(
        F.min(F.when(F.col("loss") >= F.col("_lo"), F.col("loss"))).alias("whisker_low"),
        F.max(F.when(F.col("loss") <= F.col("_hi"), F.col("loss"))).alias("whisker_high"),
        F.count_if((F.col("loss") < F.col("_lo")) | (F.col("loss") > F.col("_hi"))).alias("n_outliers"))
    return q.join(whiskers, "level").select(
        "level", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("bigint").alias("n_outliers"))


LOSS_BOX_STATISTICS_SQL = """WITH t AS (SELECT cat1 AS level, loss FROM claims WHERE loss IS NOT NULL),
q AS (SELECT level, count(*) AS n, quantile_cont(loss, 0.25) AS q1, quantile_cont(loss, 0.5) AS median,
             quantile_cont(loss, 0.75) AS q3 FROM t GROUP BY level)
SELECT q.level, q.n, q.q1, q.median, q.q3,
  min(t.loss) FILTER (WHERE t.loss >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(t.loss) FILTER (WHERE t.loss <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE t.loss < q.q1 - 1.5 * (q.q3 - q.q1) OR t.loss > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN t USING (level) GROUP BY q.level, q.n, q.q1, q.median, q.q3"""


def equal_bin(c: str, lo: float, hi: float, bins: int) -> F.Column:
    """Bin 1..bins of equal width over [lo, hi], the last closed; a constant axis gives 1."""
    if lo is None or hi is None or not hi > lo:
        return F.lit(1)
    return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * bins).cast("int") + 1, F.lit(bins))


def scatter_grid(spark: SparkSession, base: str, bins: int = GRID_BINS) -> DataFrame:
    """Counts of training claims on a 50 x 50 grid of cont2 against log loss."""
    rows = positive_log_loss(spark, base).select(F.col("cont2").alias("x"), "y")
    s = rows.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"),
                 F.max("y").alias("yhi")).first()
    binned = rows.select(equal_bin("x", s["xlo"], s["xhi"], bins).alias("bx"),
                         equal_bin("y", s["ylo"], s["yhi"], bins).alias("by"))
    return binned.groupBy("bx", "by").agg(F.count(F.lit(1)).alias("n"))


SCATTER_GRID_SQL = """WITH r AS (SELECT cont2 AS x, ln(loss) AS y FROM claims WHERE loss IS NOT NULL AND loss > 0),
s AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM r),
b AS (SELECT CASE WHEN xhi > xlo THEN least(floor((x - xlo) / (xhi - xlo) * 50)::INTEGER + 1, 50) ELSE 1 END AS bx,
             CASE WHEN yhi > ylo THEN least(floor((y - ylo) / (yhi - ylo) * 50)::INTEGER + 1, 50) ELSE 1 END AS "by"
      FROM r, s)
SELECT bx, "by", count(*) AS n FROM b GROUP BY bx, "by"
"""
