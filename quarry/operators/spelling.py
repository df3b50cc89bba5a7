"""Words that one edit turns into a more frequent known word.

Two words are one edit apart if deleting one character makes them meet. Known
words are entered under the forms they can be met at, each form keeping only
its most frequent word, so an unknown word looks up a few forms of its own
instead of being compared with every known word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _each_position(word: Column, last: Column, form) -> Column:
    """``form(i)`` for the character positions 1 to ``last``; none if the word is too short."""
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), form)).otherwise(F.array().cast("array<string>"))


def _without(word: Column, i: Column) -> Column:
    return F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))


def _forms(kind: str, forms: Column) -> Column:
    return F.transform(forms, lambda form: F.concat(F.lit(kind), form))


def _replaceable(word: Column) -> Column:
    """The word without one character, marked with its position: shared by words that differ there only."""
    return _each_position(word, F.length(word), lambda i: F.concat(i.cast("string"), F.lit(":"), _without(word, i)))


def known_forms(word: Column) -> Column:
    """Forms under which a known word is found: itself, one character shorter, one character open."""
    shorter = _each_position(word, F.length(word), lambda i: _without(word, i))
    return F.concat(_forms("is ", F.array(word)), _forms("longer ", shorter), _forms("open ", _replaceable(word)))


def looked_up_forms(word: Column) -> Column:
    """Forms that lead to known words with one character inserted, deleted, replaced or two neighbours swapped."""
    shorter = _each_position(word, F.length(word), lambda i: _without(word, i))
    swapped = _each_position(word, F.length(word) - 1, lambda i: F.concat(
        F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1, F.lit(1)), F.substr(word, i, F.lit(1)), F.substr(word, i + 2)))
    return F.concat(_forms("is ", F.concat(shorter, swapped)), _forms("longer ", F.array(word)), _forms("open ", _replaceable(word)))


def corrections(counts: DataFrame, known: DataFrame, min_length: int = 4) -> DataFrame:
    """For each unknown word the most frequent known word one edit away, if it is more frequent.

    ``counts`` has one row per word (``word``, ``n``), ``known`` the words that are
    spelled right. Returns ``pattern``, ``replacement``, ``n`` and
    ``n_replacement``; ties go to the first word in code-point order. Only
    unknown words of at least ``min_length`` characters are corrected.
    """
    marked = counts.join(known.select("word", F.lit(True).alias("known")).distinct(), "word", "left")
    # Smallest struct: highest count, then first word.
    index = marked.filter("known").select(F.struct((-F.col("n")).alias("rank"), "word").alias("best"),
                                          F.explode(known_forms(F.col("word"))).alias("form")) \
        .groupBy("form").agg(F.min("best").alias("best"))
    asked = marked.filter(F.col("known").isNull() & (F.length("word") >= min_length)).select(
        "word", "n", F.explode(looked_up_forms(F.col("word"))).alias("form"))
    found = asked.join(index, "form").groupBy("word", "n").agg(F.min("best").alias("best"))
    return found.select(F.col("word").alias("pattern"), F.col("best.word").alias("replacement"), "n",
                        (-F.col("best.rank")).alias("n_replacement")).filter("n_replacement > n")
