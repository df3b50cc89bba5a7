"""Question-text jobs: ingest, cleaning steps, rule stages, vocabulary,
embedding coverage, compound words, token sequences and splits.

Cleaning steps are per-row column expressions (one narrow stage); rule
tables are folded in order; vocabulary steps shuffle on the token. Every
function takes ``(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.functions.columns import uniform_hash
from quarry.operators import vocab as vc
from quarry.operators.lookup import checked_broadcast
from quarry.operators.rank import global_rank, rank_in_groups
from quarry.operators.stats import exact_quantiles
from quarry.session import checkpoint, run_folder
from quarry.sources import ingest
from quarry.sources.tables import read_table
from quarry.sources.vectors import skipped_line_counts, word_vectors

SEED = 42
RULE_STAGES = ["punctuation", "contraction", "glued", "abbreviation", "misspelling", "bulk"]
SEQUENCE_LENGTH = 30
BAND_LOW, BAND_HIGH = 10, 10000
COMPOUND_SETS = ("alpha", "beta")
INDEX_SET = "alpha"

_DISTINCT = "dq AS (SELECT DISTINCT ON (qid) * FROM questions)"


def _questions(spark: SparkSession, base: str) -> DataFrame:
    return ingest.questions(spark, base)


def _text_step(spark: SparkSession, base: str, step) -> DataFrame:
    return _questions(spark, base).select("qid", step("question_text").alias("text"))


def questions_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw questions to the clean question table (one row per qid, split marker), written under the shared folder."""
    clean = _questions(spark, base).select("qid", "question_text", "target", "split")
    return ingest.write_and_reload(clean, "questions_clean")


QUESTIONS_INGEST_SQL = f"""WITH {_DISTINCT}
SELECT qid, question_text, target, CASE WHEN target IS NOT NULL THEN 'train' ELSE 'test' END AS split FROM dq"""


def substring_filter(spark: SparkSession, base: str, needle: str = "[math]") -> DataFrame:
    """Questions whose text contains the given literal, case-sensitive."""
    return _questions(spark, base).filter(F.col("question_text").contains(needle)).select("qid", "question_text")


SUBSTRING_FILTER_SQL = f"WITH {_DISTINCT} SELECT qid, question_text FROM dq WHERE contains(question_text, '[math]')"


# ---------------------------------------------------------------------------
# Single cleaning steps
# ---------------------------------------------------------------------------

def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Each question with invisible characters turned to spaces, white-space runs collapsed and ends trimmed."""
    return _text_step(spark, base, tx.normalize_whitespace)


def strip_diacritics(spark: SparkSession, base: str) -> DataFrame:
    """Each question with look-alike letters mapped, decomposed (NFKD) and non-spacing marks removed."""
    return _text_step(spark, base, tx.strip_diacritics)


def normalize_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Each question with digits split from letters, ordinals rejoined and digit-group commas removed."""
    return _text_step(spark, base, tx.normalize_numbers)


NORMALIZE_NUMBERS_SQL = f"""WITH {_DISTINCT}
SELECT qid, regexp_replace(regexp_replace(regexp_replace(question_text, '([0-9])(\\p{{L}})', '\\1 \\2', 'g'),
  '([0-9]) (st|nd|rd|th) ', '\\1\\2 ', 'g'), '([0-9]+),([0-9]+)', '\\1\\2', 'g') AS text FROM dq"""


def expand_contractions(spark: SparkSession, base: str) -> DataFrame:
    """Each question with English contractions (either apostrophe, followed by a space) expanded."""
    return _text_step(spark, base, tx.expand_contractions)


def replace_math_markup(spark: SparkSession, base: str) -> DataFrame:
    """Each question with backslashes and math tags replaced by marker words."""
    return _text_step(spark, base, tx.replace_math_markup)


REPLACE_MATH_MARKUP_SQL = f"""WITH {_DISTINCT}
SELECT qid, replace(replace(replace(question_text, '\\', ' LaTeX '), '[math]', ' MATH '), '[/math]', ' MATH ') AS text
FROM dq"""


def space_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Each question with punctuation and symbols (except '-' and '.') padded with spaces."""
    return _text_step(spark, base, tx.space_punctuation)


def squeeze_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Each question with runs of repeated letters shortened by the per-letter table."""
    return _text_step(spark, base, tx.squeeze_repeats)


# ---------------------------------------------------------------------------
# Rule stages and the full chain
# ---------------------------------------------------------------------------

def stage_rules(spark: SparkSession, base: str) -> DataFrame:
    """(stage, rules array sorted by ord): one small row per stage."""
    return tx.rule_array(read_table(spark, base, "rewrite_rules"), ["stage"])


def apply_rewrite_rules(spark: SparkSession, base: str, stages: list[str] = RULE_STAGES) -> DataFrame:
    """Each listed stage's rules applied in order to every question's original text.

    A dictionary-sized rule table becomes plan constants: one column per
    stage, stacked into (qid, stage, text) rows. A larger table is folded
    from a broadcast row per stage.
    """
    questions = _questions(spark, base).select("qid", "question_text")
    table = read_table(spark, base, "rewrite_rules")
    if table.count() <= LITERAL_RULE_LIMIT:
        listed = sorted((r["ord"], r["stage"], r["pattern"], r["replacement"]) for r in table.collect())
        per_stage = [(st, tx.apply_rule_list("question_text", [(p, rp) for _, s2, p, rp in listed if s2 == st]))
                     for st in stages]
        args = [F.lit(len(per_stage))]
        for st, expr in per_stage:
            args += [F.lit(st), expr]
        return questions.select("qid", F.stack(*args).alias("stage", "text"))
    rows = questions.select("qid", "question_text", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"))
    rules = checked_broadcast(stage_rules(spark, base))
    return rows.join(rules, "stage", "left").select(
        "qid", "stage",
        F.when(F.col("rules").isNull(), F.col("question_text"))
        .otherwise(tx.fold_rules("question_text", "rules")).alias("text"))


APPLY_REWRITE_RULES_SQL = f"""WITH {_DISTINCT},
st AS (SELECT unnest(['punctuation', 'contraction', 'glued', 'abbreviation', 'misspelling', 'bulk']) AS stage),
r AS (SELECT stage, list(struct_pack(p := pattern, r := replacement) ORDER BY ord) AS rules FROM rewrite_rules GROUP BY stage)
SELECT dq.qid, st.stage, coalesce(list_reduce(r.rules, lambda acc, x: CASE WHEN x.p = '' THEN acc ELSE replace(acc, x.p, x.r) END,
                                               dq.question_text), dq.question_text) AS text
FROM dq CROSS JOIN st LEFT JOIN r USING (stage)"""


def clean_text_column(text: str, rules) -> F.Column:
    """The full cleaning chain.

    ``rules`` maps each stage to either the name of an array column holding
    its ordered rules, or to the ordered (pattern, replacement) list itself.
    """
    def stage(t, name):
        r = rules[name]
        return tx.fold_rules(t, r) if isinstance(r, str) else tx.apply_rule_list(t, r)
    t = tx.normalize_whitespace(text)
    t = tx.strip_diacritics(stage(t, "punctuation"))
    t = tx.normalize_numbers(t)
    t = stage(t, "abbreviation")
    t = tx.expand_contractions(stage(t, "contraction"))
    t = tx.replace_math_markup(t)
    t = stage(t, "misspelling")
    t = tx.space_punctuation(t)
    t = tx.pad_question_words(stage(t, "glued"))
    t = stage(t, "bulk")
    t = tx.squeeze_repeats(t)
    return tx.normalize_whitespace(t)


CHAIN_STAGES = ["punctuation", "abbreviation", "contraction", "misspelling", "glued", "bulk"]


# Rules per stage written into the plan as literals; larger rule tables are
# attached as one broadcast row instead.
LITERAL_RULE_LIMIT = 20_000


def with_stage_rules(rows: DataFrame, spark: SparkSession, base: str) -> tuple[DataFrame, dict]:
    """Each stage's ordered rules, ready for :func:`clean_text_column`.

    The rule table is a dictionary: when its size is within the literal
    limit it is read once and the rules become constants of the plan (no
    join at all); beyond it, one broadcast row holding the arrays is joined.
    """
    rules = read_table(spark, base, "rewrite_rules")
    if rules.count() <= LITERAL_RULE_LIMIT:
        listed = sorted((r["ord"], r["stage"], r["pattern"], r["replacement"]) for r in rules.collect())
        return rows, {s: [(p, rp) for _, st, p, rp in listed if st == s] for s in CHAIN_STAGES}
    names = {s: f"_rules_{s}" for s in CHAIN_STAGES}
    packed = rules.agg(*[
        F.array_sort(F.collect_list(F.when(F.col("stage") == s, F.struct("ord", "pattern", "replacement"))))
        .alias(names[s]) for s in CHAIN_STAGES]).withColumn("_one", F.lit(1))
    attached = rows.withColumn("_one", F.lit(1)).join(F.broadcast(packed), "_one").drop("_one")
    return attached, names


RULE_ARRAY = "array<struct<ord:int,pattern:string,replacement:string>>"


def cleaned_questions(spark: SparkSession, base: str) -> DataFrame:
    rows, names = with_stage_rules(_questions(spark, base), spark, base)
    return rows.select("qid", "target", "split", clean_text_column("question_text", names).alias("text"))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Each question through the whole cleaning chain."""
    return cleaned_questions(spark, base).select("qid", "text")


# ---------------------------------------------------------------------------
# Vectors, vocabulary, coverage, compounds
# ---------------------------------------------------------------------------

def vectors(spark: SparkSession, base: str) -> DataFrame:
    return word_vectors(read_table(spark, base, "vector_lines"))


def embedding_lines_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse the vector files; write the per-set skip counts and the vector table."""
    lines = read_table(spark, base, "vector_lines")
    skipped_line_counts(lines).write.parquet(run_folder(spark, "vector_skips"))
    return ingest.write_and_reload(word_vectors(lines), "word_vectors")


def vocabulary(rows: DataFrame, text: str) -> DataFrame:
    """(token, n): whitespace tokens counted over all rows."""
    return vc.token_counts(rows.select(vc.space_tokens(text).alias("_t")), "_t")


def vocabulary_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every space-separated token over all questions."""
    return vocabulary(_questions(spark, base), "question_text")


VOCABULARY_COUNTS_SQL = f"""WITH {_DISTINCT}
SELECT token, count(*) AS n FROM (SELECT unnest(string_split(question_text, ' ')) AS token FROM dq)
WHERE token <> '' GROUP BY token"""


def embedding_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per embedding set: share of distinct tokens and of token occurrences that have a vector."""
    marked = vc.coverage_by_source(vocabulary(_questions(spark, base), "question_text"), vectors(spark, base))
    return vc.coverage_summary(marked, ["source"])


def oov_words(spark: SparkSession, base: str) -> DataFrame:
    """Per embedding set: tokens without a vector in any case variant, most frequent first."""
    vocab = vocabulary(_questions(spark, base), "question_text")
    marked = vc.coverage_by_source(vocab, vectors(spark, base))
    total = vocab.agg(F.sum("n")).first()[0]
    unknown = marked.filter(~F.col("covered")).select("source", "token", "n", (F.col("n") / F.lit(total)).alias("share"))
    ranked = rank_in_groups(unknown, ["source"], [F.col("n").desc(), F.col("token").asc()], "rank")
    return ranked.select("source", "token", "n", "share", F.col("rank").cast("int").alias("rank"))


def mined_rules(spark: SparkSession, base: str, rows: DataFrame | None = None, text: str = "question_text") -> DataFrame:
    rows = rows if rows is not None else _questions(spark, base)
    tokens = rows.select(F.explode(vc.space_tokens(text)).alias("token"))
    return vc.mine_compound_rules(tokens, vectors(spark, base), *COMPOUND_SETS)


def mine_compounds(spark: SparkSession, base: str) -> DataFrame:
    """Hyphen and point compounds known to both compound sets, as (joined, spaced, rank) rules."""
    return mined_rules(spark, base).select("joined", "spaced", "rank")


def restore_compounds(spark: SparkSession, base: str) -> DataFrame:
    """Each question with '-' and '.' padded, then the mined compounds rejoined."""
    rows = _questions(spark, base).select("qid", F.col("question_text").alias("text"))
    return vc.restore_compounds(rows, "qid", "text", mined_rules(spark, base)).select("qid", "text")


def coverage_by_stage(raw: DataFrame, cleaned: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coverage of every embedding set for raw, cleaned and compound-restored texts, and the compound rules.

    Each text is read once, for its token counts. Compounds lie inside single
    tokens, so they are restored in the distinct tokens instead of in every text.
    """
    words = checkpoint(words.select("source", "word"))
    counts = checkpoint(vocabulary(cleaned, "text"))
    rules = checkpoint(vc.mine_compound_rules(counts, words, *COMPOUND_SETS))
    restored = vc.restore_compounds(counts.withColumn("text", F.col("token")), "token", "text", rules) \
        .select("n", F.explode(vc.space_tokens("text")).alias("token")).groupBy("token").agg(F.sum("n").alias("n"))
    parts = []
    for stage, vocab in [("raw", vocabulary(raw, "text")), ("cleaned", counts), ("compounds", restored)]:
        marked = vc.coverage_by_source(checkpoint(vocab), words)
        parts.append(vc.coverage_summary(marked, ["source"]).withColumn("stage", F.lit(stage)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "source", "vocab_share", "text_share", "n_tokens"), rules


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Coverage of every embedding set at three stages: raw, cleaned, compounds restored."""
    raw = _questions(spark, base).select(F.col("question_text").alias("text"))
    return coverage_by_stage(raw, cleaned_questions(spark, base), vectors(spark, base))[0]


def corpus_cleaning_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean every question, restore compounds, measure coverage per stage, write CSV outputs."""
    cleaned = ingest.write_and_reload(cleaned_questions(spark, base), "cleaned_questions")
    raw = _questions(spark, base).select(F.col("question_text").alias("text"))
    coverage, rules = coverage_by_stage(raw, cleaned, vectors(spark, base))
    folder = run_folder(spark, "corpus_cleaning")
    for split in ("train", "test"):
        restored = vc.restore_compounds(cleaned.filter(F.col("split") == split), "qid", "text", rules)
        restored.select("qid", F.col("text").alias("question_text"), "target").write.option("header", True) \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .csv(f"{folder}/{split}")
    coverage.write.option("header", True).csv(f"{folder}/coverage")
    return spark.read.option("header", True).option("multiLine", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .schema("qid string, question_text string, target int").csv(f"{folder}/train") \
        .unionByName(spark.read.option("header", True).option("multiLine", True)
                     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                     .schema("qid string, question_text string, target int").csv(f"{folder}/test"))


# ---------------------------------------------------------------------------
# Tokens, bands, ids and sequences
# ---------------------------------------------------------------------------

def lemmatized(spark: SparkSession, base: str) -> DataFrame:
    """(qid, target, tokens): word tokens without stop words, mapped to lemmas."""
    stops = vc.ENGLISH_STOP_WORDS
    rows = _questions(spark, base).select("qid", "target", vc.word_tokens("question_text", stops).alias("tokens"))
    lemmas = checked_broadcast(read_table(spark, base, "lemmas"))
    mapped = vc.map_tokens(rows, "qid", "tokens", lemmas, "form", "lemma")
    return mapped.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))


def tokenize_lemmatize(spark: SparkSession, base: str) -> DataFrame:
    """Word tokens per question: lower-cased, stop words and short tokens dropped, lemmas applied."""
    rows = lemmatized(spark, base)
    return rows.select("qid", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def banded(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows, kept = vc.band_filter(lemmatized(spark, base), "qid", "tokens", BAND_LOW, BAND_HIGH)
    return rows.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>"))), kept


def frequency_band_filter(spark: SparkSession, base: str) -> DataFrame:
    """Token lists keeping only tokens whose corpus count lies strictly between the band limits."""
    rows, _ = banded(spark, base)
    return rows.select("qid", "tokens", F.size("tokens").cast("int").alias("n_kept"))


def vocabulary_index(spark: SparkSession, base: str) -> DataFrame:
    """Dense word ids: pad 0, end 1, then kept tokens by descending count."""
    _, kept = banded(spark, base)
    return vc.word_index(kept)


def sequences(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(qid, ids, target) rows of fixed length and the word index they use."""
    rows, kept = banded(spark, base)
    index = vc.word_index(kept)
    train_ok = F.col("target").isNull() | F.size("tokens").between(1, SEQUENCE_LENGTH)
    kept_rows = rows.filter(train_ok).withColumn("tokens", F.slice("tokens", 1, SEQUENCE_LENGTH))
    ids = vc.map_tokens(kept_rows, "qid", "tokens", index.select("word", "id"), "word", "id",
                        keep_unknown=False, out="_ids")
    padded = ids.select("qid", vc.pad_left(F.coalesce(F.col("_ids").cast("array<bigint>"),
                                                      F.array().cast("array<bigint>")), SEQUENCE_LENGTH).alias("ids"),
                        "target")
    return padded, index


def question_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-length, left-padded id sequences per question (training rows with 1 to 30 tokens)."""
    return sequences(spark, base)[0]


def normal_draws(key, width: int, sd: float, seed: int) -> F.Column:
    """``width`` independent N(0, sd) draws from a key by Box-Muller on hashed uniforms."""
    def u(d, tag):
        text = F.concat(F.lit(f"{seed}:{tag}:"), F.col(key).cast("string"), F.lit(":"), d.cast("string"))
        raw = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
        return (raw + 0.5) / 4294967296.0
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda d: (
        F.sqrt(-2 * F.log(u(d, "a"))) * F.cos(2 * 3.141592653589793 * u(d, "b")) * sd).cast("float"))


def embedding_table(index: DataFrame, words: DataFrame, width: int, sd: float = 0.1, seed: int = SEED) -> DataFrame:
    known = words.select("word", F.col("vector").alias("_v"))
    joined = index.join(known, "word", "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    special = F.col("word").isin(vc.PAD, vc.END)
    return joined.select(
        "id", "word", (F.col("_v").isNotNull() & ~special).alias("known"),
        F.when(special, zeros).when(F.col("_v").isNotNull(), F.col("_v"))
        .otherwise(normal_draws("word", width, sd, seed)).alias("vector"))


def embedding_matrix(spark: SparkSession, base: str) -> DataFrame:
    """One vector per word id: known vectors, zeros for pad and end, repeatable random normals otherwise."""
    _, kept = banded(spark, base)
    index = vc.word_index(kept)
    words = vectors(spark, base).filter(F.col("source") == INDEX_SET)
    return embedding_table(index, words, 50)


def length_summary(spark: SparkSession, base: str) -> DataFrame:
    """Word-count distribution per split: count, mean, sd, min, quartiles and max, truncated to integers."""
    rows = _questions(spark, base).select(
        "qid", "split", F.size(F.split("question_text", " ", -1)).cast("double").alias("words"))
    quart = exact_quantiles(rows, ["split"], "words", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, tie_key="qid")
    moments = rows.groupBy("split").agg(F.avg("words").alias("mean"), F.stddev_samp("words").alias("sd"),
                                         F.min("words").alias("min"), F.max("words").alias("max"))
    def t(c: str) -> F.Column:
        return F.col(c).cast("bigint").alias(c)
    return quart.join(moments, "split").select(
        "split", F.col("n").cast("bigint").alias("n"), t("mean"), t("sd"), t("min"), t("q25"), t("q50"), t("q75"),
        t("max"))


LENGTH_SUMMARY_SQL = f"""WITH {_DISTINCT},
w AS (SELECT CASE WHEN target IS NOT NULL THEN 'train' ELSE 'test' END AS split,
             len(string_split(question_text, ' ')) AS words FROM dq)
SELECT split, count(*) AS n, trunc(avg(words))::BIGINT AS mean, trunc(stddev_samp(words))::BIGINT AS sd,
  min(words)::BIGINT AS min, trunc(quantile_cont(words, 0.25))::BIGINT AS q25,
  trunc(quantile_cont(words, 0.5))::BIGINT AS q50, trunc(quantile_cont(words, 0.75))::BIGINT AS q75,
  max(words)::BIGINT AS max FROM w GROUP BY split"""


def holdout_split(spark: SparkSession, base: str, fraction: float = 0.2, train_size: int = 40000,
                  seed: int = SEED) -> DataFrame:
    """Fraction mode: a row is 'valid' when its hash draw is below ``fraction``.
    Size mode: exactly min(train_size, n) rows are 'train', the smallest draws."""
    rows = _questions(spark, base).filter(F.col("target").isNotNull()).select("qid") \
        .withColumn("_u", uniform_hash("qid", seed))
    by_fraction = rows.select(F.lit("fraction").alias("mode"), "qid",
                              F.when(F.col("_u") < fraction, "valid").otherwise("train").alias("part"))
    ranked = global_rank(rows, ["_u", "qid"], "_r")
    by_size = ranked.select(F.lit("size").alias("mode"), "qid",
                            F.when(F.col("_r") <= train_size, "train").otherwise("valid").alias("part"))
    return by_fraction.unionByName(by_size)

# ---------------------------------------------------------------------------
# Reference SQL for the text and vector jobs
# ---------------------------------------------------------------------------

_VECTORS_SQL = """vec AS (
  SELECT source, word, arg_max(vals, line_no) AS vector FROM (
    SELECT source, line_no, parts[1] AS word, len(parts) - 1 AS width,
           list_transform(parts[2:], lambda x: TRY_CAST(x AS FLOAT)) AS vals
    FROM (SELECT source, line_no, string_split(line, ' ') AS parts FROM vector_lines))
  WHERE width = 50 AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x)))
  GROUP BY source, word)"""

EMBEDDING_LINES_INGEST_SQL = f"WITH {_VECTORS_SQL} SELECT source, word, vector FROM vec"

_VOCAB_SQL = f"""{_DISTINCT},
voc AS (SELECT token, count(*) AS n FROM (SELECT unnest(string_split(question_text, ' ')) AS token FROM dq)
        WHERE token <> '' GROUP BY token),
{_VECTORS_SQL},
var AS (SELECT token, unnest([token, upper(substring(token, 1, 1)) || lower(substring(token, 2)), lower(token),
                              upper(token)]) AS word FROM voc),
hit AS (SELECT DISTINCT vec.source, var.token FROM var JOIN vec ON vec.word = var.word),
marked AS (SELECT s.source, voc.token, voc.n, h.token IS NOT NULL AS covered
           FROM (SELECT DISTINCT source FROM vec) s CROSS JOIN voc
           LEFT JOIN hit h ON h.source = s.source AND h.token = voc.token)"""

EMBEDDING_COVERAGE_SQL = f"""WITH {_VOCAB_SQL}
SELECT source, count(*) FILTER (WHERE covered) / count(*) AS vocab_share,
       sum(CASE WHEN covered THEN n ELSE 0 END) / sum(n) AS text_share, count(*) AS n_tokens
FROM marked GROUP BY source"""

OOV_WORDS_SQL = f"""WITH {_VOCAB_SQL}
SELECT source, token, n, n / (SELECT sum(n) FROM voc) AS share,
       CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, token) AS INTEGER) AS rank
FROM marked WHERE NOT covered"""

_COMPOUNDS_SQL = f"""{_DISTINCT},
{_VECTORS_SQL},
cand AS (SELECT DISTINCT token FROM (SELECT unnest(string_split(question_text, ' ')) AS token FROM dq)
         WHERE token <> '' AND token <> '-' AND (contains(token, '-') OR (contains(token, '.') AND NOT suffix(token, '.')))),
a AS (SELECT word FROM vec WHERE source = 'alpha'), b AS (SELECT word FROM vec WHERE source = 'beta'),
rules AS (
  SELECT token AS joined,
         trim(regexp_replace(regexp_replace(token, '([-.])', ' \\1 ', 'g'), ' +', ' ', 'g')) AS spaced,
         CAST(row_number() OVER (ORDER BY length(token) DESC, token) AS INTEGER) AS rank
  FROM cand
  WHERE (token IN (SELECT word FROM a) OR upper(substring(token, 1, 1)) || lower(substring(token, 2)) IN (SELECT word FROM a)
         OR lower(token) IN (SELECT word FROM a))
    AND (token IN (SELECT word FROM b) OR lower(token) IN (SELECT word FROM b)))"""

MINE_COMPOUNDS_SQL = f"WITH {_COMPOUNDS_SQL} SELECT joined, spaced, rank FROM rules"

_MARKS = vc.COMPOUND_MARKS
RESTORE_COMPOUNDS_SQL = f"""WITH {_COMPOUNDS_SQL},
r AS (SELECT coalesce(list(struct_pack(
        p := regexp_replace(joined, '([-.]|[^-. ]+)', '{_MARKS[0]}\\1{_MARKS[1]}', 'g'),
        j := CASE WHEN joined[1] IN ('-', '.') THEN ' ' ELSE '' END || translate(joined, '-.', '{_MARKS[2:]}')
             || CASE WHEN joined[-1] IN ('-', '.') THEN ' ' ELSE '' END) ORDER BY rank), []) AS l
      FROM rules),
t AS (SELECT qid, regexp_replace(question_text, '([-.]|[^-. ]+)', '{_MARKS[0]}\\1{_MARKS[1]}', 'g') AS wrapped FROM dq)
SELECT qid, translate(regexp_replace(x, '([-.])', ' \\1 ', 'g'), '{_MARKS[2:]}{_MARKS[:2]}', '-.') AS text
FROM (SELECT qid, list_reduce(r.l, lambda acc, x: replace(acc, x.p, x.j), wrapped) AS x FROM t, r)"""


def _chain_sql(steps: list[tuple[str, str]], flags: str = "g") -> str:
    expr = "question_text"
    for pattern, replacement in steps:
        expr = f"regexp_replace({expr}, '{_sql_text(pattern)}', '{_sql_text(replacement)}', '{flags}')"
    return f"WITH {_DISTINCT} SELECT qid, {expr} AS text FROM dq"


def _sql_text(value: str) -> str:
    return value.replace("'", "''")


def _re2_class(chars: str) -> str:
    return "[" + "".join("\\" + ch if ch in "\\]^-[" else ch for ch in chars) + "]"


EXPAND_CONTRACTIONS_SQL = _chain_sql(tx.CONTRACTIONS)

SPACE_PUNCTUATION_SQL = _chain_sql([(_re2_class(tx.PUNCTUATION_TO_PAD), " \\0 ")])

SQUEEZE_REPEATS_SQL = _chain_sql(
    [(f"(?i){c}{{3,}}", c * 2) for c in tx.SQUEEZE_TO_TWO]
    + [(f"(?i){c}{{3,}}", c) for c in tx.SQUEEZE_TO_ONE]
    + [(f"(?i){c}{{2,}}", c) for c in tx.SQUEEZE_PAIRS_TO_ONE])

# Unicode white space (the White_Space property), written out for RE2.
_WHITE_SPACE = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"

NORMALIZE_WHITESPACE_SQL = f"""WITH {_DISTINCT}
SELECT qid, trim(regexp_replace(translate(question_text, '{tx.INVISIBLE_SPACES}', '{" " * len(tx.INVISIBLE_SPACES)}'),
                               '{_WHITE_SPACE}', ' ', 'g')) AS text FROM dq"""


_STOPS_SQL = "[" + ", ".join("'" + _sql_text(w) + "'" for w in vc.ENGLISH_STOP_WORDS) + "]"

_TOKENS_SQL = f"""{_DISTINCT},
t AS (SELECT qid, target, list_filter(list_transform(regexp_split_to_array(question_text, '{vc.NON_WORD}'),
                                                     lambda x: lower(x)),
                                      lambda x: length(x) >= 2 AND NOT list_contains({_STOPS_SQL}, x)) AS toks FROM dq),
e AS (SELECT qid, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM t),
m AS (SELECT e.qid, list(coalesce(l.lemma, e.tok) ORDER BY e.pos) AS tokens
      FROM e LEFT JOIN lemmas l ON l.form = e.tok GROUP BY e.qid),
lem AS (SELECT t.qid, t.target, coalesce(m.tokens, []) AS tokens FROM t LEFT JOIN m USING (qid)),
x AS (SELECT qid, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM lem),
c AS (SELECT tok, count(*) AS n FROM x GROUP BY tok),
k AS (SELECT x.qid, list(x.tok ORDER BY x.pos) AS tokens FROM x JOIN c USING (tok)
      WHERE c.n > 10 AND c.n < 10000 GROUP BY x.qid),
band AS (SELECT lem.qid, lem.target, coalesce(k.tokens, []) AS tokens FROM lem LEFT JOIN k USING (qid)),
idx AS (SELECT '<pad>' AS word, CAST(0 AS BIGINT) AS id, CAST(NULL AS BIGINT) AS n
        UNION ALL SELECT '<end>', 1, NULL
        UNION ALL SELECT tok, row_number() OVER (ORDER BY n DESC, tok) + 1, n FROM c WHERE n > 10 AND n < 10000)"""

TOKENIZE_LEMMATIZE_SQL = f"WITH {_TOKENS_SQL} SELECT qid, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM lem"

FREQUENCY_BAND_FILTER_SQL = f"WITH {_TOKENS_SQL} SELECT qid, tokens, CAST(len(tokens) AS INTEGER) AS n_kept FROM band"

VOCABULARY_INDEX_SQL = f"WITH {_TOKENS_SQL} SELECT word, id, n FROM idx"

QUESTION_SEQUENCES_SQL = f"""WITH {_TOKENS_SQL},
kept AS (SELECT * FROM band WHERE target IS NULL OR len(tokens) BETWEEN 1 AND 30),
y AS (SELECT qid, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM kept),
ids AS (SELECT y.qid, list(idx.id ORDER BY y.pos) AS ids FROM y JOIN idx ON idx.word = y.tok
        WHERE y.pos <= 30 GROUP BY y.qid)
SELECT kept.qid, list_concat(list_transform(range(30 - len(coalesce(ids.ids, []))), lambda x: CAST(0 AS BIGINT)),
                             coalesce(ids.ids, [])) AS ids, kept.target
FROM kept LEFT JOIN ids USING (qid)"""
