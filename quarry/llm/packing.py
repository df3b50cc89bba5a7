"""Best-fit packing of documents into training sequences of several lengths.

Pieces are dealt to groups of bounded size, and each group is packed on its
own, longest piece first: a piece goes into the open bin that it fills best,
or opens a bin of the length whose cost per expected token is least. At the
end every bin shrinks to the shortest permitted length that holds its content.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.token_counts import token_counts, word_tokenizer
from quarry.session import checkpoint

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
# Relative cost of a sequence: linear work plus attention, which is quadratic.
ATTENTION_SHARE = 1 / 16_384
GROUP_TOKENS = 20_000_000


def sequence_cost(length: int) -> float:
    return length * (1 + length * ATTENTION_SHARE)


def pack(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number and offset of every piece, and the final length of every bin.

    ``lengths`` are between 1 and the largest capacity. Open bins are kept by
    free space; a bit set over free spaces finds the tightest fit.
    """
    capacities = tuple(sorted(capacities))
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    spaces = 0
    used: list[int] = []
    opened: list[int] = []
    # Tokens still to come in pieces of at most each length: what can fill a new bin's rest.
    waiting = np.bincount(lengths, minlength=capacities[-1] + 1) * np.arange(capacities[-1] + 1)
    left = int(waiting.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        left -= n
        fitting = spaces >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                spaces ^= 1 << free
        else:
            size = min((c for c in capacities if c >= n),
                       key=lambda c: (sequence_cost(c) / (n + min(c - n, left)), c))
            b, free = len(used), size
            used.append(0)
            opened.append(size)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        free -= n
        if free:
            room[free].append(b)
            spaces |= 1 << free
    final = np.array(capacities)[np.searchsorted(capacities, used)] if used else np.zeros(0, np.int64)
    return bins, offsets, final


def pack_documents(documents: DataFrame, length: str = "n_tokens",
                   capacities: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """Pack documents (doc_id long, and a length column) into sequences.

    A document longer than the longest sequence is cut into pieces; no token is
    dropped. Returns one row per piece: ``sequence_id`` (string), ``capacity``,
    ``doc_id``, ``start`` (first token of the piece in its document),
    ``n_tokens`` and ``position`` (its place in the sequence). Documents with a
    null or non-positive length take no place and do not appear. Null and
    repeated doc_ids are packed like others. Further columns are ignored.
    """
    most = max(capacities)
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(length).cast("long").alias("total"))
    pieces = sized.filter("total > 0").select(
        "doc_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(most).cast("long"))).alias("start")
    ).select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(most)).alias("n_tokens"))
    tokens = sized.filter("total > 0").agg(F.sum("total")).first()[0] or 0
    groups = max(1, math.ceil(tokens / GROUP_TOKENS))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("n_tokens", "ascending")])
        bins, offsets, final = pack(table["n_tokens"].to_numpy(), capacities)
        part = table["part"][0].as_py()
        return pa.table({
            "sequence_id": pa.array([f"{part}-{b}" for b in bins.tolist()], pa.string()),
            "capacity": pa.array(final[bins], pa.int64()), "doc_id": table["doc_id"], "start": table["start"],
            "n_tokens": table["n_tokens"], "position": pa.array(offsets)})

    return dealt.groupBy("part").applyInArrow(
        pack_group, "sequence_id string, capacity long, doc_id long, start long, n_tokens long, position long")


def pack_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack documents (doc_id, text) by their exact number of tokens under a tokenizer file."""
    # Packing reads the lengths twice; the texts are encoded once.
    return pack_documents(checkpoint(token_counts(documents, tokenizer_file).select("doc_id", "n_tokens")))


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences made of the ``documents`` table, measured in tokens of the word tokenizer."""
    return pack_texts(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), word_tokenizer())
