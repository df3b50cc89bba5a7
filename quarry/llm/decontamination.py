"""Benchmark passages in documents, found by pieces and edit distance.

If a passage holds a benchmark item with at most k edits, one of any k + 1
pieces of the item survives unchanged. All pieces of a block of items form one
automaton, which a task runs over each whole text; every hit fixes where the
item would lie, and Myers' bit-parallel algorithm measures the distance there.
The benchmark is the stated query set: it is handled in blocks of bounded
size, each of which is sent to all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import slices

# Edits allowed per character of an item.
ERROR_SHARE = 0.05
# Normalised items below this many characters are too common to be searched for.
LEAST_CHARS = 40
# Longer items are searched for in parts of this length.
PART_CHARS = 600
# Characters of benchmark text that tasks hold at a time.
BLOCK_CHARS = 2_000_000

_GAPS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` consecutive pieces of nearly equal length with their positions."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> int:
    """Least edit distance between ``pattern`` and any part of ``text`` (Myers, bit-parallel)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, score = full, 0, len(pattern)
    best = score
    for c in text:
        equal = masks.get(c, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
    return best


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = []
        found: dict[str, list] = {}
        for item_id, text in items:
            whole = normalise(text)
            for begin in range(0, max(len(whole), 1), PART_CHARS):
                part = whole[begin:begin + PART_CHARS]
                if len(part) < LEAST_CHARS:
                    continue
                budget = int(len(part) * ERROR_SHARE)
                for at, piece in pieces(part, budget):
                    found.setdefault(piece, []).append((len(self.items), at))
                self.items.append((item_id, part, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Least distance per item that the text holds within its error budget."""
        out: dict[int, int] = {}
        if not self.items:
            return out
        text = normalise(text)
        tried = set()
        for end, (length, uses) in self.automaton.iter(text):
            for i, at in uses:
                item_id, part, budget = self.items[i]
                begin = end + 1 - length - at
                # Hits of one occurrence differ in their offset by the budget at most.
                place = (i, begin // (budget + 1))
                if out.get(item_id) == 0 or place in tried:
                    continue
                tried.add(place)
                if text.startswith(part, max(begin, 0)):
                    distance = 0
                else:
                    distance = best_match(part, text[max(0, begin - 2 * budget - 1):begin + len(part) + 2 * budget + 1])
                if distance <= budget:
                    out[item_id] = min(distance, out.get(item_id, distance))
        return out


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value)
        for batch in batches:
            for part in slices(batch):
                rows = [(doc, item, distance)
                        for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                        for item, distance in matcher.find(text).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["doc_id", "item_id", "distance"])
    return search


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold items of a benchmark (item_id, text).

    Returns ``(doc_id, item_id, distance)`` once per document and item found
    with at most ``ERROR_SHARE`` edits per character, after lower-casing and
    reducing everything but letters and digits to single spaces. Null, empty
    and very short items match nothing, items with a null id are ignored, and
    documents without a match do not appear. Further columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
                             ).filter("item_id IS NOT NULL AND length(text) > 0")
    # Blocks by running length inside hash groups, so that no single task orders the whole benchmark.
    groups = max(1, (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1)
    hashed = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
    running = Window.partitionBy("part").orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    blocks = hashed.withColumn("block", F.floor(F.sum(F.length("text")).over(running) / BLOCK_CHARS))
    found = []
    for part, block in [tuple(r) for r in blocks.select("part", "block").distinct().orderBy("part", "block").collect()]:
        rows = blocks.filter((F.col("part") == part) & (F.col("block") == block)).select("item_id", "text").collect()
        found.append(texts.mapInArrow(_searcher(spark.sparkContext.broadcast([tuple(r) for r in rows])),
                                      "doc_id long, item_id long, distance long"))
    if not found:
        return texts.filter("false").selectExpr("doc_id", "doc_id AS item_id", "doc_id AS distance")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold items of the ``benchmark`` table."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"),
                        spark.read.parquet(f"{base_dir}/benchmark.parquet").select("item_id", "text"))
