"""Near-duplicate documents by SetSketch registers, banding and exact checks.

A document is the set of its five-word shingles. Every shingle sends a Poisson
stream of arrivals to the registers of a sketch, and a register keeps the
earliest arrival on an exponential scale; the sketch of a union is the
register-wise minimum time, and two sets agree in a register with a
probability close to their Jaccard similarity.

1. Documents with equal sets collapse into one representative.
2. Bands of registers put representatives into buckets. Each member of a
   bucket is compared with the smallest one, never all with all.
3. Where a bucket still holds several groups, its members meet again, but a
   pair only leaves the join if a finer sketch makes the required similarity
   likely enough.
4. Every proposed pair is confirmed on full shingle sets; connected components
   of the confirmed links give the groups.

The number of bands follows the required similarity: a pair that just reaches
it shares no bucket with probability 4e-7 at most, and the finer sketch rejects
it with probability below 1e-8.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import Words, mix, shingles, slices
from quarry.session import checkpoint

SHINGLE_WORDS = 5
# Links need 100 * intersection >= LINK_PERCENT * union, unless the caller asks for another share.
LINK_PERCENT = 85

BAND_REGISTERS = 4
# Largest probability that a pair of the least required similarity shares no bucket.
BAND_MISS = 4e-7

_Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Register values are floor(1 - log_BASE(arrival / RATE)).
BASE = 1.001
RATE = 20.0

# Registers of the finer sketch; one bit of each is kept, in words of 64 bits.
FINE_REGISTERS = 2048
FINE_WORDS = FINE_REGISTERS // 64


def sketch_registers(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """SetSketch registers of each set of 64-bit hashes, as an integer matrix.

    An element's arrivals form a Poisson process over all registers together.
    Only the time span that fills a sketch matters, so larger sets look at
    fewer arrivals per element, and the work per set hardly depends on its
    size. A register that nothing reached holds 0.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    element = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    span = (np.log(registers) + 6.0) / np.maximum(sizes, 1)
    earliest = np.full(len(sets) * registers, np.inf)
    clock = np.zeros(len(element))
    first, step = 0, 4
    while len(element):
        counter = np.arange(first, first + step, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draw = mix(element[:, None] ^ mix(counter + np.uint64(registers))[None, :])
        gap = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / registers
        times = np.cumsum(gap, axis=1) + clock[:, None]
        cell = owner[:, None] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        used = times <= span[owner][:, None]
        np.minimum.at(earliest, cell[used], times[used])
        open_ = used[:, -1]
        element, owner, clock = element[open_], owner[open_], times[open_, -1]
        first, step = first + step, min(2 * step, 128)
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(earliest / RATE) / np.log(BASE))
    return np.maximum(level, 0).astype(np.int64).reshape(len(sets), registers)


def band_count(link_percent: int) -> int:
    """Bands that a pair of this similarity needs to share a bucket almost surely."""
    if not 0 < link_percent <= 100:
        raise ValueError(f"link_percent must be above 0 and at most 100, not {link_percent}")
    apart = 1 - (link_percent / 100) ** BAND_REGISTERS
    return max(1, math.ceil(math.log(BAND_MISS) / math.log(apart))) if apart else 1


def _bands(sets: list[np.ndarray], count: int) -> pa.Array:
    """The buckets of ``count`` bands for each set."""
    levels = sketch_registers(sets, count * BAND_REGISTERS).astype(np.uint64)
    bands = np.repeat(mix(np.arange(count, dtype=np.uint64) + np.uint64(1))[None, :], len(sets), axis=0)
    for k in range(BAND_REGISTERS):
        bands = mix(bands ^ levels[:, k::BAND_REGISTERS])
    return pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))


def _fingerprints(bands: int) -> _Batches:
    """A mapInArrow function for sizes, set hashes and buckets."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingles(Words(part.column("text"), lower=True), SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)) for s in sets], pa.int64()),
                    _bands(sets, bands),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return prints


def _fine_bits(bands: int) -> _Batches:
    """A mapInArrow function for sizes, buckets and finer sketches."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingles(Words(part.column("text"), lower=True), SHINGLE_WORDS)
                rows = [np.packbits((sketch_registers([s], FINE_REGISTERS)[0] & 1).astype(np.uint8)).view(np.int64)
                        for s in sets]
                columns = np.array(rows, np.int64).reshape(len(sets), FINE_WORDS).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), _bands(sets, bands),
                     *[pa.array(c) for c in columns]],
                    ["doc_id", "size", "bands", *[f"w{k}" for k in range(FINE_WORDS)]])
    return bits


def _confirm(link_percent: int) -> _Batches:
    """A mapInArrow function that keeps the pairs that are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                left = shingles(Words(part.column("text_a"), lower=True), SHINGLE_WORDS)
                keep = []
                for piece in slices(part, "text_b"):
                    for right in shingles(Words(piece.column("text_b"), lower=True), SHINGLE_WORDS):
                        one = left[len(keep)]
                        shared = len(np.intersect1d(one, right, assume_unique=True))
                        keep.append(shared > 0 and
                                    100 * shared >= link_percent * (len(one) + len(right) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, link_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(link_percent), "a long, b long")


def _most_bits_differing(link_percent: int) -> int:
    """Bits in which two fine sketches may differ before the link is ruled out.

    At similarity s a bit differs with probability (1 - s) / 2. The bound lies
    six standard deviations above the expected count for the least similarity.
    """
    p = (1 - link_percent / 100) / 2
    return int(FINE_REGISTERS * p + 6 * (FINE_REGISTERS * p * (1 - p)) ** 0.5) + 1


def near_duplicates(documents: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """Group documents (doc_id long, text string) whose shingle sets are nearly equal.

    Two documents link if their sets share at least ``link_percent`` of their
    union. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable through links) and ``kept`` (doc_id is the
    smallest of its group). Words are compared with A-Z in lower case. Null
    and blank texts have no shingles and link with nothing. Rows with a null
    doc_id stay alone, with a null component, and are kept. Further columns
    are ignored. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bands = band_count(link_percent)
    prints = checkpoint(texts.mapInArrow(
        _fingerprints(bands), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))

    sets = prints.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"))
    sets = checkpoint(sets)
    banded = prints.join(sets.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b")
    ).filter("members > 1")
    buckets = checkpoint(buckets)
    crowded = checkpoint(banded.join(buckets.filter("members > 2").select("bucket", "a"), "bucket"))

    stars = buckets.filter("members = 2").select("a", "b").union(
        crowded.filter("doc_id != a").select("a", F.col("doc_id").alias("b"))).distinct()
    near = checkpoint(_confirmed(stars, texts, link_percent))
    groups = checkpoint(connected_components(near))

    # Buckets whose members are not all in one group yet.
    grouped = crowded.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "bucket", "a", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = grouped.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    open_members = checkpoint(grouped.join(split.select("bucket"), "bucket", "left_semi"))
    bits = texts.join(open_members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        _fine_bits(bands), "doc_id long, size long, bands array<long>, " + ", ".join(f"w{k} long" for k in range(FINE_WORDS)))
    sketched = checkpoint(open_members.join(bits, "doc_id"))
    x, y = sketched.alias("x"), sketched.alias("y")
    differing = sum((F.bit_count(F.col(f"x.w{k}").bitwiseXOR(F.col(f"y.w{k}"))) for k in range(FINE_WORDS)), F.lit(0))
    # A pair meets in the first bucket that it shares; if one of the two is the
    # smallest member there, the two have been compared already.
    first_shared = F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0))
    likely = x.join(y, (F.col("x.bucket") == F.col("y.bucket"))
                    & (F.col("x.doc_id") < F.col("y.doc_id"))
                    & (F.col("x.component") != F.col("y.component"))
                    & (F.col("x.doc_id") != F.col("x.a"))
                    & (100 * F.least("x.size", "y.size") >= link_percent * F.greatest("x.size", "y.size"))
                    & (differing <= _most_bits_differing(link_percent))
                    & (F.col("x.bucket") == first_shared))
    later = checkpoint(_confirmed(likely.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(),
                                  texts, link_percent))
    if not later.isEmpty():
        groups = connected_components(later.union(groups.select("node", "component")))

    labels = checkpoint(sets.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component")))
    out = prints.select("doc_id", "n_shingles", "set_a", "set_b").join(labels, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
