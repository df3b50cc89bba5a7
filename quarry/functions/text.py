"""Text-cleaning steps as column expressions.

Each step maps one string column to another and runs per row with no
shuffle, so a chain of steps is a single narrow stage. Only Unicode
decomposition needs Python (Spark has no NFKD built-in); it runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import col

# Invisible or odd space characters turned into plain spaces before white
# space is collapsed: zero-width space, left-to-right mark, byte order mark,
# no-break space, narrow no-break space, ideographic space, tab.
INVISIBLE_SPACES = "\u200b\u200e\ufeff\u00a0\u202f\u3000\t"

# Symbols padded with spaces in addition to ASCII punctuation: ellipsis,
# curly double quotes, right single quote, em and en dash, bullet, degree,
# pound, euro, multiplication, square root, superscript two.
PADDED_SYMBOLS = "…“”’—–•°£€×√²"


def normalize_whitespace(c) -> Column:
    """Invisible characters to spaces, Unicode white-space runs to one space, trimmed."""
    text = F.translate(col(c), INVISIBLE_SPACES, " " * len(INVISIBLE_SPACES))
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


@F.pandas_udf(T.StringType())
def _nfkd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFKD")


def strip_diacritics(c) -> Column:
    """Map ø/Ø and raised or lowered minus to plain forms, decompose (NFKD), drop marks (Mn)."""
    text = F.translate(col(c), "øØ⁻₋", "oO--")
    return F.regexp_replace(_nfkd(text), r"\p{Mn}+", "")


def normalize_numbers(c) -> Column:
    """Split a digit from a following letter, rejoin split ordinals, drop a comma in digit runs."""
    text = F.regexp_replace(col(c), r"(\d)(\p{L})", "$1 $2")
    text = F.regexp_replace(text, r"(\d) (st|nd|rd|th) ", "$1$2 ")
    return F.regexp_replace(text, r"(\d+),(\d+)", "$1$2")


APOSTROPHES = "['’]"

# English contractions in application order: irregular forms first, then
# endings. Each needs a following space, which the replacement keeps.
CONTRACTIONS = [
    (f"won{APOSTROPHES}t ", "will not "),
    (f"can{APOSTROPHES}t ", "can not "),
    (f"n{APOSTROPHES}t ", " not "),
    (f"{APOSTROPHES}re ", " are "),
    (f"{APOSTROPHES}s ", " is "),
    (f"{APOSTROPHES}d ", " would "),
    (f"{APOSTROPHES}ll ", " will "),
    (f"{APOSTROPHES}t ", " not "),
    (f"{APOSTROPHES}ve ", " have "),
    (f"{APOSTROPHES}m ", " am "),
]


def expand_contractions(c) -> Column:
    text = col(c)
    for pattern, replacement in CONTRACTIONS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def replace_math_markup(c) -> Column:
    """Backslashes to ' LaTeX ' first, then math tags to ' MATH '."""
    text = F.replace(col(c), F.lit("\\"), F.lit(" LaTeX "))
    text = F.replace(text, F.lit("[math]"), F.lit(" MATH "))
    return F.replace(text, F.lit("[/math]"), F.lit(" MATH "))


def _char_class(chars: str) -> str:
    return "[" + "".join("\\" + ch if not ch.isalnum() else ch for ch in chars) + "]"


PUNCTUATION_TO_PAD = "".join(ch for ch in string.punctuation if ch not in "-.") + PADDED_SYMBOLS


def space_punctuation(c) -> Column:
    """Put a space on both sides of each punctuation mark and symbol except '-' and '.'."""
    return F.regexp_replace(col(c), _char_class(PUNCTUATION_TO_PAD), " $0 ")


# Letter runs and what they shrink to: three or more of these letters become
# two, three or more of the next become one, two or more of q or v become one.
SQUEEZE_TO_TWO = "cdefglmnoprstz"
SQUEEZE_TO_ONE = "aiky"
SQUEEZE_PAIRS_TO_ONE = "qv"


def squeeze_repeats(c) -> Column:
    text = col(c)
    for letter in SQUEEZE_TO_TWO:
        text = F.regexp_replace(text, f"(?i){letter}{{3,}}", letter * 2)
    for letter in SQUEEZE_TO_ONE:
        text = F.regexp_replace(text, f"(?i){letter}{{3,}}", letter)
    for letter in SQUEEZE_PAIRS_TO_ONE:
        text = F.regexp_replace(text, f"(?i){letter}{{2,}}", letter)
    return text


def space_dash_point(c) -> Column:
    """Put a space on both sides of every '-' and '.'."""
    return F.regexp_replace(col(c), r"[-.]", " $0 ")


# Question words that get a space on each side wherever they occur, even
# inside longer words, so that glued forms such as "Whyis" come apart.
QUESTION_WORDS = ["What", "what", "Why", "why", "How", "how", "Which", "which",
                  "Where", "where", "Will", "will"]


def pad_question_words(c) -> Column:
    """Pad the question words with spaces, then tidy white space."""
    text = F.regexp_replace(col(c), "(" + "|".join(QUESTION_WORDS) + ")", " $1 ")
    return normalize_whitespace(text)


# ---------------------------------------------------------------------------
# Ordered literal rewrite rules
# ---------------------------------------------------------------------------

def rule_array(rules: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Collapse a rule table ``(ord, pattern, replacement, ...)`` into ordered arrays.

    One row per group (or one row in all), holding ``rules`` as an array of
    ``struct(ord, pattern, replacement)`` sorted by ``ord``. The result has one
    row per group of a dictionary table, so it is small enough to broadcast.
    """
    group_cols = group_cols or []
    packed = F.array_sort(F.collect_list(F.struct("ord", "pattern", "replacement"))).alias("rules")
    if group_cols:
        return rules.groupBy(*group_cols).agg(packed)
    return rules.agg(packed)


def fold_rules(text, rules) -> Column:
    """Apply ordered literal rules one after another to a text column.

    Each rule replaces every non-overlapping occurrence, left to right, of its
    pattern; later rules see the output of earlier ones. ``rules`` is an array
    column of ``struct(ord, pattern, replacement)`` sorted by ``ord``. This is
    a fold, never a single alternation, because the rules cascade.
    """
    return F.aggregate(
        col(rules), col(text),
        lambda acc, r: F.when(F.length(r["pattern"]) > 0,
                              F.replace(acc, r["pattern"], r["replacement"])).otherwise(acc),
    )


def regex_escape_for_java(literal: str) -> str:
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", literal)


# Stages with at most this many rules are applied as chained built-in replace
# calls (compiled with the rest of the stage); longer ones use the fold.
UNROLL_LIMIT = 100


def apply_rule_list(text, rules: list[tuple[str, str]]) -> Column:
    """Apply literal (pattern, replacement) rules in the given order to a text column.

    Short lists become a chain of ``replace`` calls; long lists become a fold
    over a literal array, which keeps the expression tree shallow.
    """
    t = col(text)
    rules = [(p, r) for p, r in rules if p]
    if len(rules) <= UNROLL_LIMIT:
        for pattern, replacement in rules:
            t = F.replace(t, F.lit(pattern), F.lit(replacement))
        return t
    packed = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(p).alias("pattern"), F.lit(r).alias("replacement"))
                       for i, (p, r) in enumerate(rules)])
    return fold_rules(t, packed)
