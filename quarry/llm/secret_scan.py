"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are regular expressions. Other candidates are long strings of
letters, digits and a few symbols. A window slides over a candidate and its
Shannon entropy follows from character counts that change by one character in
and one out; a string is reported if some window reaches the entropy set for
its character class and no allowed form matches it. All of it runs as Spark
column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import SPAN, redacted, written

# Kind, pattern, and a test of the match. A run that is too short is no match of the longer form either.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_VALUE = 6

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character class (first that matches) and the least entropy in bits per character of some window.
CLASSES = [(r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Z0-9]+$", 3.5), (r"", 3.7)]
# Harmless strings: without letters or without digits, UUIDs, alphabets and digit rows, sample values, paths of words.
# Paths are matched without going back, since a long one would use up the stack.
ALLOWED = "|".join([
    r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefgh|01234567|example|sample|placeholder|changeme|xxxxx", r"^/?(?:[A-Za-z]++[0-9]{0,4}+[/_=-]++){2,}+[A-Za-z]*+[0-9]{0,4}+$"])


def _located(text: Column, matches: Column, pattern: str, kind: str, rank: int) -> Column:
    """Spans of all matches: the text between them gives their positions."""
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<span:" + SPAN + ",value:string>>)").alias("out"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(F.coalesce(pair["match"], F.lit("")))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.array(F.struct(span.alias("span"), pair["match"].alias("value")))
        return F.struct(end.alias("at"), F.when(pair["match"].isNull(), done["out"]).otherwise(
            F.concat(done["out"], found)).alias("out"))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, step, lambda done: done["out"])).otherwise(
        start["out"])


def _peak_entropy(value: Column) -> Column:
    """Highest Shannon entropy of a ``WINDOW`` characters long window, in bits per character."""
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(float(10 ** 6)).alias("least"), F.lit(0).alias("seen"))

    # Places of the characters in the alphabet, and of those that leave the window when they enter.
    entering = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW), entering)
    moves = F.filter(F.arrays_zip(entering.alias("enters"), leaving.alias("leaves")), lambda m: m["enters"].isNotNull())

    def step(done: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        n_in = F.get(done["counts"], enters)
        n_out = F.when(leaves >= 0, F.get(done["counts"], leaves)).otherwise(F.lit(0))
        change = F.when(enters == leaves, F.lit(0.0)).otherwise(
            F.get(weight, n_in + 1) - F.get(weight, n_in)
            + F.when(leaves >= 0, F.get(weight, n_out - 1) - F.get(weight, n_out)).otherwise(F.lit(0.0)))
        total = done["sum"] + change
        counts = F.when(enters == leaves, done["counts"]).otherwise(F.transform(
            done["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")))
        seen = done["seen"] + 1
        return F.struct(counts.alias("counts"), total.alias("sum"), F.when(seen >= WINDOW, F.least(done["least"], total)).otherwise(
            done["least"]).alias("least"), seen.alias("seen"))

    return F.aggregate(moves, start, step, lambda done: F.lit(math.log2(WINDOW)) - done["least"] / WINDOW)


def _random_looking(value: Column) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return ~value.rlike(ALLOWED) & (_peak_entropy(value) >= least)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` to a table with a text column: the spans found, sorted by start.

    Kinds are ``assign`` (a named password, token or key), ``access`` (access
    key ids), ``hex`` (long lower-case hexadecimal runs) and ``entropy``
    (random-looking strings outside the others). A null text counts as empty
    and gives an empty array. All rows and columns stay; an existing column
    ``secrets`` is replaced.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    kinds = [("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("entropy", CANDIDATE)]
    packed = F.struct(*[F.regexp_extract_all(value, F.lit(p), F.lit(0)).alias(k) for k, p in kinds])
    found = documents.withColumn("secrets", packed)
    located = {k: _located(value, F.col("secrets")[k], p, k, rank) for rank, (k, p) in enumerate(kinds)}
    assigned = F.filter(located["assign"], lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= LEAST_VALUE)
    base = F.array_sort(F.transform(F.concat(assigned, located["access"], located["hex"]), lambda m: m["span"]))
    found = found.withColumn("secrets", F.struct(base.alias("base"), F.filter(
        located["entropy"], lambda m: ~m["value"].rlike(ALLOWED)).alias("other")))
    outside = F.filter(F.col("secrets.other"), lambda m: ~F.exists(
        F.col("secrets.base"), lambda b: (b["start"] < m["span"]["end"]) & (m["span"]["start"] < b["end"]))
        & _random_looking(m["value"]))
    return found.withColumn("secrets", F.array_sort(F.concat(
        F.col("secrets.base"), F.transform(outside, lambda m: m["span"]))))


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows with every secret in ``text`` replaced, and ``n_chars`` brought up to date if present."""
    found = find_secrets(documents)
    text = F.when(F.size("secrets") > 0, redacted(F.col("text"), F.col("secrets"), mark)).otherwise(F.col("text"))
    out = found.withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed)
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per row of ``documents``: counts per kind, a digest of the known forms, and all spans."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", kind("assign"), kind("access"), kind("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
