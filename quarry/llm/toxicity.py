"""Toxicity by weak supervision: many crude voters, one label model, one linear classifier.

Voters are word lists and patterns. Word lists are common insults, and word
beginnings that mark toxic texts among the labelled ones, dealt to several
voters. Over all documents, the label model estimates by expectation
maximisation how often each voter fires on toxic and on other texts, and how
strongly voters agree beyond that, so that related voters count less. A
logistic classifier then learns the posterior labels from the words themselves
and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import Words, shingles, slices
from quarry.session import checkpoint

# Most labelled documents of each class that voters and classifier are learned from.
ROWS_PER_CLASS = 1500
TOXIC_FROM = 0.7

# Common English insults.
INSULTS = ("idiot stupid moron loser trash scum worthless pathetic disgusting clown dumb fool jerk creep ugly "
           "hate kill bastard bitch asshole fuck shit retard pig vermin filth coward liar").split()

# Beginnings of words, in bytes, that a mined entry may have.
PREFIXES = (4, 5, 6, 8)
MINED = 2000
MINED_VOTERS = 6
# A mined entry occurs in this many different toxic texts, and this much more often than elsewhere.
LEAST_TEXTS = 3
LEAST_RATIO = 8.0

# The pattern voters: shouting, exclamation marks, very short texts.
PATTERNS = 3
VOTERS = 1 + MINED_VOTERS + PATTERNS
ROUNDS = 50
# How often a given label is taken to be right when it votes beside the others.
LABEL_ACCURACY = 0.98


def prefix_hashes(words: Words, length: int) -> np.ndarray:
    """Hashes of the first ``length`` bytes of each word; words that are shorter give 0."""
    return np.where(words.end - words.start >= length, words.hashes(length) + np.uint64(length), np.uint64(0))


class Lexicon:
    """The entries that voters and classifier look for, as sorted hashes."""

    def __init__(self, mined: np.ndarray):
        insults = Words(pa.array(INSULTS)).hashes()
        entries = np.unique(np.concatenate([insults, mined]))
        self.entries = entries
        voter = 1 + (entries % np.uint64(MINED_VOTERS)).astype(np.int64)
        self.voter = np.where(np.isin(entries, insults), 0, voter)

    def __len__(self) -> int:
        return len(self.entries)

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, entry) pairs, each once, and the votes of every text as a bit pattern."""
        words = Words(texts, lower=True)
        owner = words.texts_of_words()
        keys = [_letters_only(words)] + [prefix_hashes(words, k) for k in PREFIXES]
        pairs = []
        for h in keys:
            at = np.minimum(np.searchsorted(self.entries, h), len(self) - 1)
            hit = np.flatnonzero(self.entries[at] == h)
            pairs.append(owner[hit] * np.int64(len(self)) + at[hit])
        pairs = np.unique(np.concatenate(pairs))
        text, entry = pairs // len(self), pairs % len(self)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, text, np.int64(1) << self.voter[entry])
        return text, entry, votes | _pattern_votes(texts) << (1 + MINED_VOTERS)


def _letters_only(words: Words) -> np.ndarray:
    """Word hashes without one trailing character of punctuation."""
    last = words.data[words.end - 1]
    trimmed = Words.__new__(Words)
    trimmed.data, trimmed.start = words.data, words.start
    trimmed.end = np.where((last < 48) & (words.end - words.start > 1), words.end - 1, words.end)
    return trimmed.hashes()


def _pattern_votes(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    count = np.maximum(np.diff(words.first), 1)
    second = words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    shouted = np.bincount(words.texts_of_words(), (second >= 65) & (second <= 90), minlength=len(texts)) / count
    marked = np.bincount(words.texts_of_words(), words.data[words.end - 1] == 33, minlength=len(texts)) / count
    return ((shouted > 0.3).astype(np.int64) | (marked > 0.2).astype(np.int64) << 1
            | (count < 10).astype(np.int64) << 2)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (entry, family, toxic) of labelled texts; every text also gives the entry 0.

    Texts that share their smallest shingle are taken for copies of one
    another: they form a family, which counts once.
    """
    for batch in batches:
        for part in slices(batch):
            words = Words(part.column("text"), lower=True)
            family = np.array([s[0] if len(s) else 0 for s in shingles(words, 5)], np.uint64)
            owner = words.texts_of_words()
            columns = [(np.zeros(len(family), np.uint64), np.arange(len(family)))]
            columns += [(prefix_hashes(words, length), owner) for length in PREFIXES]
            pairs = np.unique(np.concatenate([np.stack([h, of.astype(np.uint64)], axis=1) for h, of in columns]), axis=0)
            of = pairs[:, 1].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].view(np.int64)), pa.array(family[of].view(np.int64)),
                                              part.column("toxic").take(pa.array(of))], ["entry", "family", "toxic"])


def mine_entries(learned: DataFrame) -> np.ndarray:
    """Hashes of word beginnings that mark toxic texts of (text, toxic), the strongest up to ``MINED``."""
    seen = learned.mapInArrow(_beginnings, "entry long, family long, toxic int").distinct().groupBy("entry").agg(
        *[F.count_if(F.col("toxic") == label).alias(f"seen_{label}") for label in (0, 1)])
    seen = checkpoint(seen)
    totals = seen.filter("entry = 0").first()
    if totals is None:
        return np.zeros(0, np.uint64)
    # A cautious rate in toxic texts against a generous one elsewhere.
    ratio = ((F.col("seen_1") - F.sqrt("seen_1")) / max(totals["seen_1"], 1)
             / ((F.col("seen_0") + 0.5) / max(totals["seen_0"], 1)))
    found = seen.filter((F.col("entry") != 0) & (F.col("seen_1") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)) \
        .orderBy((ratio * F.col("seen_1")).desc(), "entry").limit(MINED).collect()
    return np.array([r["entry"] for r in found], np.int64).view(np.uint64)


class LabelModel:
    """Class-conditional firing rates of binary voters, with agreement discounted.

    Fitted on counts of vote patterns, of which there are at most 2 ** VOTERS.
    ``known`` holds the counts of labelled texts, which anchor the classes.
    """

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, known: np.ndarray):
        votes = (patterns[:, None] >> np.arange(VOTERS)) & 1
        learned = ((np.arange(known.shape[1])[:, None] >> np.arange(VOTERS)) & 1).astype(float)
        self.weight = np.ones(VOTERS)
        self.prior = (known[1].sum() + 1) / (known.sum() + 2)
        self.rates = (known @ learned + 0.5) / (known.sum(axis=1, keepdims=True) + 1)
        for _ in range(ROUNDS):
            toxic = self._posterior(votes)
            # The labels anchor the estimate with the weight of a tenth of the corpus.
            anchor = 0.1 * counts.sum() / max(known.sum(), 1)
            mass = np.stack([counts * (1 - toxic), counts * toxic])
            total = mass.sum(axis=1, keepdims=True) + anchor * known.sum(axis=1, keepdims=True)
            self.rates = np.clip((mass @ votes + anchor * known @ learned + 0.5) / (total + 1), 1e-4, 1 - 1e-4)
            self.prior = float(np.clip(total[1, 0] / max(total.sum(), 1), 1e-4, 0.9))
            self.weight = self._weights(votes, mass)

    def _weights(self, votes: np.ndarray, mass: np.ndarray) -> np.ndarray:
        """One over the number of voters that each one repeats, by correlation within the classes."""
        shared = np.zeros((VOTERS, VOTERS))
        for m, rate in zip(mass, self.rates):
            off = votes - rate
            cov = (off * m[:, None]).T @ off / max(m.sum(), 1)
            sd = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            shared = np.maximum(shared, cov / sd[:, None] / sd[None, :])
        np.fill_diagonal(shared, 1)
        return 1 / np.clip(shared, 0, 1).sum(axis=1)

    def _posterior(self, votes: np.ndarray, extra: np.ndarray | float = 0.0) -> np.ndarray:
        odds = np.log(self.prior / (1 - self.prior))
        fires = np.log(self.rates[1] / self.rates[0])
        silent = np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        odds = odds + np.where(votes, fires, silent) @ self.weight + extra
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def posterior(self, patterns: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Chance of being toxic for labelled texts, whose label is one more vote."""
        label_odds = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * labels - 1)
        return self._posterior((patterns[:, None] >> np.arange(VOTERS)) & 1, label_odds)


def fit_classifier(row: np.ndarray, entry: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """Weights of a logistic classifier on soft labels, by entry, with the intercept last."""
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    weights[-1] = -2
    n = max(len(target), 1)
    for step in range(1, 301):
        score = np.bincount(row, weights[entry], minlength=len(target)) + weights[-1]
        error = (target - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) / n
        gradient = np.concatenate([np.bincount(entry, error[row], minlength=size) - 1e-4 * weights[:-1], [error.sum()]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return weights


def _hit_table(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for batch in batches:
            for part in slices(batch):
                text, entry, votes = lexicon.hits(part.column("text"))
                cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                hits = pa.ListArray.from_arrays(pa.array(cuts), pa.array(entry.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), hits, pa.array(votes)], ["doc_id", "hits", "votes"])
    return scan


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of documents (doc_id, text), learned from labels (doc_id, toxic 0 or 1).

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.7). Only the text enters a score. Null
    and empty texts get the score of a text without any known word. Null
    labels are ignored; without labels only the built-in insults vote. Rows
    with null or repeated doc_ids are scored like others. Further columns are
    ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    drawn = [r for label in (0, 1) for r in labelled.filter((F.col("toxic") == label) & F.col("doc_id").isNotNull())
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(ROWS_PER_CLASS).collect()]
    sample = spark.createDataFrame(drawn, "doc_id long, toxic int")
    lexicon = Lexicon(mine_entries(texts.join(F.broadcast(sample), "doc_id").select("text", "toxic")))
    hits = checkpoint(texts.mapInArrow(_hit_table(spark.sparkContext.broadcast(lexicon)),
                                       "doc_id long, hits array<int>, votes long"))
    patterns = hits.groupBy("votes").count().collect()
    # Of the labelled texts only their hits and votes reach the driver.
    learned = hits.join(F.broadcast(sample), "doc_id").select("hits", "votes", "toxic").toArrow().combine_chunks()
    toxic, votes = (learned[c].to_numpy().astype(np.int64) for c in ("toxic", "votes"))
    own = pa.concat_arrays(learned["hits"].chunks) if learned.num_rows else pa.array([], pa.list_(pa.int32()))
    row, entry = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy())), own.flatten().to_numpy().astype(np.int64)
    known = np.zeros((2, 1 << VOTERS))
    np.add.at(known, (toxic, votes), 1)
    model = LabelModel(np.array([r["votes"] for r in patterns], np.int64).reshape(-1),
                       np.array([r["count"] for r in patterns], np.float64), known)
    weights = fit_classifier(row, entry, model.posterior(votes, toxic), len(lexicon))

    shared = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("hits")
            owner = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
            total = np.bincount(owner, shared.value[own.flatten().to_numpy()], minlength=len(own)) + shared.value[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return hits.select("doc_id", "hits").mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from two thirds of ``labels``."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score_toxicity(documents, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
