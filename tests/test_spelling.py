"""Mined spelling rules against a comparison of all words, on made-up words and on a whole table."""

import itertools
import os
import random
import re

import duckdb

from quarry.operators.spelling import corrections
from quarry.plans.spelling import spelling_rules_job


def one_edit(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def all_pairs(counts, known):
    out = set()
    for word in counts.keys() - known:
        near = [(-counts[k], k) for k in known & counts.keys() if counts[k] > counts[word] and one_edit(word, k)]
        if near and len(word) >= 4:
            out.add((word, min(near)[1], counts[word], -min(near)[0]))
    return out


def test_equals_comparing_all_words(spark):
    rng = random.Random(3)
    words = {"".join(w) for n in (3, 4, 5) for w in rng.sample(list(itertools.product("abж", repeat=n)), 25 if n == 3 else 60)}
    words |= {"naïve", "naive", "nave", "neive", "漢字漢字", "漢字字漢", "a" * 300, "a" * 301, "x"}
    counts = {w: rng.randint(1, 6) for w in sorted(words)}
    known = set(rng.sample(sorted(words), len(words) // 2)) | {"never asked"}
    got = corrections(spark.createDataFrame(list(counts.items()), "word string, n long"),
                      spark.createDataFrame([(k,) for k in known] * 2, "word string"))
    expected = all_pairs(counts, known)
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_rules_of_a_whole_table(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    texts = duckdb.sql(f"SELECT any_value(question_text) FROM '{base}/questions.parquet' GROUP BY qid").fetchall()
    counts = {}
    for (text,) in texts:
        for run in re.findall(r"[^\W\d_]+", text):
            counts[run.lower()] = counts.get(run.lower(), 0) + 1
    known = set()
    for (line,) in duckdb.sql(f"SELECT line FROM '{base}/vector_lines.parquet' WHERE source = 'alpha'").fetchall():
        word, *values = line.split(" ")
        if len(values) == 50 and all(re.fullmatch(r"-?\d+(\.\d+)?([eE]-?\d+)?", v) for v in values):
            known.add(word.lower())
    got = spelling_rules_job(spark, base).orderBy("ord").collect()
    assert {tuple(r)[1:] for r in got} == all_pairs(counts, known)
    assert [r.pattern for r in got] == sorted((r.pattern for r in got), key=lambda w: (-len(w), w))
    assert [r.ord for r in got] == list(range(1, len(got) + 1))
