"""Exact token counts of whole texts through a two-tier table of word lengths.

The tokenizer never joins characters across ASCII white space, so a text has as
many tokens as its words have together. The lengths of frequent words, learned
from a sample of texts, reach all tasks as two compact sorted arrays. Words
beyond them are encoded where they occur: on their first appearance in a
worker together with the other new words of their text, later on their own,
and then remembered in a table of fixed size. Words are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.words import Words, slices

TOKEN_LIMIT = 2048

# Words in the shared table, and the beginnings of texts that it is learned from. They only decide how fast a
# word is counted, never its count.
FREQUENT_WORDS = 50_000
SAMPLE_TEXTS = 2_000
SAMPLE_CHARACTERS = 5_000

# Places in a worker's table of word lengths and in its record of words met before.
CACHE_PLACES = 1 << 20
MET_PLACES = 1 << 23
# Bytes of text handled at once, and words encoded in one call.
SLICE_BYTES = 500_000
CALL_WORDS = 20_000


def _encoded_lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def frequent_lengths(texts: DataFrame, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of at most ``FREQUENT_WORDS`` words of a bounded sample, and their token counts."""
    share = min(1.0, 1.2 * SAMPLE_TEXTS / max(texts.count(), 1))
    drawn = texts.sample(share, 1).select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).limit(SAMPLE_TEXTS).toArrow()
    words = Words(pa.concat_arrays([c.cast(pa.large_string()) for c in drawn["text"].chunks] or [pa.array([], pa.large_string())]))
    keys, place, n = np.unique(words.hashes(), return_index=True, return_counts=True)
    common = np.sort(np.argsort(-n, kind="stable")[:FREQUENT_WORDS])
    return keys[common], np.array(_encoded_lengths(tokenizer, [words.bytes_of(i).decode() for i in place[common].tolist()]), np.int64)


class WordCounter:
    """Token counts of words outside the shared table, for the texts that one worker sees.

    A word's place in a table follows from its hash; a later word of the same
    place takes it over. So the tables never grow, and a lost entry costs
    another encoding.
    """

    def __init__(self, source: bytes):
        self.tokenizer = Tokenizer.from_buffer(source)
        self.keys = np.zeros(CACHE_PLACES, np.uint64)
        self.lengths = np.zeros(CACHE_PLACES, np.int32)
        self.met = np.zeros(MET_PLACES, bool)

    def count(self, words: Words, hashes: np.ndarray, rest: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Fill ``tokens`` for the words ``rest``, and return further tokens per text for those met the first time."""
        at = (hashes[rest] & np.uint64(CACHE_PLACES - 1)).astype(np.int64)
        known = self.keys[at] == hashes[rest]
        tokens[rest[known]] = self.lengths[at[known]]
        rest = rest[~known]
        keys, place, back, n = np.unique(hashes[rest], return_index=True, return_inverse=True, return_counts=True)
        record = (keys >> np.uint64(20)).astype(np.int64) & (MET_PLACES - 1)
        again = self.met[record] | (n > 1)
        self.met[record] = True
        found = np.zeros(len(keys), np.int64)
        repeated = np.flatnonzero(again)
        for begin in range(0, len(repeated), CALL_WORDS):
            part = repeated[begin:begin + CALL_WORDS]
            found[part] = _encoded_lengths(self.tokenizer, [words.bytes_of(i).decode() for i in rest[place[part]].tolist()])
        at = (keys[repeated] & np.uint64(CACHE_PLACES - 1)).astype(np.int64)
        self.keys[at], self.lengths[at] = keys[repeated], found[repeated]
        tokens[rest] = found[back]
        return self._joined(words, rest[~again[back]])

    def _joined(self, words: Words, new: np.ndarray) -> np.ndarray:
        """Tokens per text of the words ``new``, encoded as one string per text with spaces between them."""
        total = np.zeros(len(words.bounds) - 1, np.int64)
        for begin in range(0, len(new), CALL_WORDS):
            part = new[begin:begin + CALL_WORDS]
            sizes = words.end[part] - words.start[part] + 1
            ends = np.cumsum(sizes)
            joined = words.data[np.arange(ends[-1]) + np.repeat(words.start[part] - ends + sizes, sizes)]
            joined[ends - 1] = 32
            owner = np.searchsorted(words.first, part, side="right") - 1
            last = np.flatnonzero(np.diff(owner, append=-1))
            cuts = [0, *ends[last].tolist()]
            texts = [joined[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])]
            total[owner[last]] += _encoded_lengths(self.tokenizer, texts)
        return total


_counters: dict[bytes, WordCounter] = {}


def _counter(spec, table):
    """A mapInArrow function that counts tokens; ``spec`` and ``table`` are broadcasts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = spec.value
        keys, lengths = table.value
        if source not in _counters:
            # Spark's tasks share out the cores already.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _counters.clear()
            _counters[source] = WordCounter(source)
        counter = _counters[source]
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                words = Words(part.column("text"))
                hashes = words.hashes()
                tokens = np.zeros(len(hashes), np.int64)
                known = np.zeros(len(hashes), bool)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    known = keys[at] == hashes
                    tokens[known] = lengths[at[known]]
                more = counter.count(words, hashes, np.flatnonzero(~known), tokens)
                total = np.concatenate(([0], np.cumsum(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(total[words.first]) + more)],
                    ["doc_id", "n_bytes", "n_tokens"])
    return count


def token_counts(documents: DataFrame, tokenizer_file: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of documents (doc_id long, text string) under a tokenizer file.

    The tokenizer must split at ASCII white space and drop it. Returns one row
    per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (as the
    tokenizer's library counts them, without begin and end tokens) and
    ``over_limit``. A null text counts as empty. Further columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with open(tokenizer_file, "rb") as file:
        source = file.read()
    table = frequent_lengths(texts, Tokenizer.from_buffer(source))
    count = _counter(spark.sparkContext.broadcast(source), spark.sparkContext.broadcast(table))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > token_limit)


def word_tokenizer() -> str:
    """The file of the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table under the word tokenizer."""
    return token_counts(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"),
                        word_tokenizer())
