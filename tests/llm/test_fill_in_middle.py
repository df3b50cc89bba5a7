"""Rearranged texts against a plain Python version, on small rows that include odd ones."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import fill_in_middle as fim
from quarry.llm.rank_index import RankIndex


def rearranged(doc_id, text):
    """(n, form, prefix length, middle length, output) by slicing a Python string."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    alphabet = "ab c\nдж 漢字\U0001F600é<>P\u0000\r"
    made = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 400)))) for i in range(300)]
    return made + [(None, "no id"), (None, None), (900, None), (901, ""), (902, "a <M> b"), (903, "x"), (903, "x"),
                   (904, "<P"), (905, "漢" * 30_000 + "a" * 1_500_000 + "é" * 40_000), (906, "P><S")]


def test_equals_slicing_and_restores_every_text(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, output string, n int")
    done = fim.fill_in_middle(docs).withColumn("again", fim.restored(F.col("output"), F.col("form")))
    got = [(r.doc_id, r.n, r.form, r.prefix_units, r.middle_units, r.output, r.again) for r in done.collect()]
    expected = [(i, *rearranged(i, t), t or "") for i, t in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_cuts_fall_before_words_and_lines(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for unit, mark in (("word", " \n\r"), ("line", "\n")):
        done = fim.fill_in_middle(docs, unit).filter("form = 'psm'").collect()
        assert done
        for r in done:
            prefix, rest = r.output[3:].split("<S>")
            suffix, middle = rest.split("<M>")
            assert not prefix or not (middle + suffix) or prefix[-1] in mark
            assert not middle or not suffix or middle[-1] in mark


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("steps", [[1], [1, 4], [1, 1, 1, 90], [100_000, 1]])
def test_rank_index_is_exact(steps):
    rng = np.random.default_rng(2)
    offsets = np.cumsum(np.concatenate([rng.choice(steps, 20_000), np.ones(5_000, int), rng.choice(steps, 5_000)]))
    index = RankIndex()
    for part in np.array_split(offsets, 7):
        index.add(part)
    index.finish()
    assert index.size == len(offsets)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    if steps == [1]:
        assert len(index.first) <= 8
