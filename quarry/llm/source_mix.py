"""Choose documents so that each source fills its share of a training mix.

A document can belong to several sources. Documents are counted by the set of
sources they belong to, and a min-cost flow routes the words of each set to
the quotas of its sources: every further use of the same words costs more, so
repeats are spread evenly and made only where a quota needs them. The words
taken from a set are then turned into whole documents, in an order given by
a seeded hash.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import Words, slices
from quarry.operators.lookup import collect_bounded
from quarry.operators.rank import global_rank
from quarry.session import checkpoint

MOST_USES = 3
# Steps of rising cost within one use of a document set.
COST_STEPS = 4
# Different sets of sources; more raise an error.
MAX_SETS = 100_000


def capped_shares(sizes: list[int], weights: list[float], total: float, most_uses: int = MOST_USES) -> list[float]:
    """Share ``total`` by weight; a share stops at ``most_uses`` times its size and the rest is shared again."""
    shares, open_, left = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0], float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most_uses * sizes[i]]
        for i in full or open_:
            shares[i] = float(most_uses * sizes[i]) if full else weights[i] * unit
            left -= shares[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return shares


def routed_words(sizes: list[int], sources: list[list[int]], quotas: list[int], most_uses: int = MOST_USES,
                 steps: int = COST_STEPS) -> list[dict[int, int]]:
    """Cheapest flow of words from document sets to source quotas: {source: words} per set.

    Capacity opens in steps of rising cost, the same steps for all sets. Words
    of each step go along the shortest path to a source with quota left, which
    may move earlier words of other sets to another of their sources. Quotas
    that cannot be met stay short.
    """
    flow: list[dict[int, int]] = [{} for _ in sizes]
    givers: list[set[int]] = [set() for _ in quotas]
    left = list(quotas)

    def path_from(start: int) -> list[tuple[int, int]]:
        """Steps (set, source that it gives more to) from ``start`` to a source with quota left.

        Every set after the first takes these words from the source of the step before.
        """
        giver, moved, queue = {}, {}, deque([start])
        while queue:
            group = queue.popleft()
            for source in sources[group]:
                if source in giver:
                    continue
                giver[source] = group
                if left[source]:
                    path = [(group, source)]
                    while path[-1][0] != start:
                        source = moved[path[-1][0]]
                        path.append((giver[source], source))
                    return path[::-1]
                for other in givers[source] - {start} - moved.keys():
                    moved[other] = source
                    queue.append(other)
        return []

    for step in range(1, most_uses * steps + 1):
        for group, size in enumerate(sizes):
            room = size * step // steps - size * (step - 1) // steps
            while room:
                path = path_from(group)
                if not path:
                    break
                handed_on = list(zip(path[1:], path))
                amount = min([room, left[path[-1][1]], *[flow[other][source] for (other, _), (_, source) in handed_on]])
                for (other, _), (_, source) in handed_on:
                    flow[other][source] -= amount
                    if not flow[other][source]:
                        del flow[other][source]
                        givers[source].discard(other)
                for other, source in path:
                    flow[other][source] = flow[other].get(source, 0) + amount
                    givers[source].add(other)
                left[path[-1][1]] -= amount
                room -= amount
    return flow


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            size = np.diff(Words(part.column("text")).first)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("members"), pa.array(size, pa.int64())],
                                             ["doc_id", "members", "size"])


def _chosen(groups: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size are used once more, so that their words add up to ``extra``.

    Sizes are visited from long to short, and what one size leaves over or
    takes too much is made up by the next. The mix keeps the lengths of its
    source and misses its words by about half a short document.
    """
    groups = groups.sort_values("size", ascending=False)
    share = groups["extra"].iloc[0] / max(int((groups["size"] * groups["n"]).sum()), 1)
    owed, counts = 0.0, []
    for size, n in zip(groups["size"].tolist(), groups["n"].tolist()):
        owed += share * size * n
        count = min(max(round(owed / size), 0), n) if size else 0
        owed -= count * size
        counts.append(count)
    return pd.DataFrame({"members": groups["members"], "size": groups["size"], "start": groups["start"],
                         "chosen": np.array(counts, np.int64), "uses": groups["uses"]})


def mix_sources(documents: DataFrame, weigh: Callable[[list[str | None]], list[float]], most_uses: int = MOST_USES,
                seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix documents (doc_id long, text string, sources array<string>) to target weights.

    ``weigh`` gets the sources in code-point order, null last, and returns their
    weights. Together they share the size of all documents, in words between
    ASCII white space; no source's target exceeds ``most_uses`` times its size.

    Returns two tables: ``doc_id``, ``sources`` (distinct and sorted), ``size``,
    ``uses`` (times the whole document is taken, at most ``most_uses``) and
    ``taken`` (words), one row per input row; and ``source``, ``source_size``,
    ``target``, ``routed`` (words that the flow brought it). The choice depends
    on doc_id and ``seed`` only, so reruns agree; of rows with equal doc_id, size
    and sources any may be the one that is used more often.

    A null text has no words. A null source is a source like any other; a
    document with a null or empty list belongs to none and is not taken.
    More than ``MAX_SETS`` different sets of sources are an error.
    """
    spark = documents.sparkSession
    members = F.to_json(F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))))
    sized = checkpoint(documents.select(F.col("doc_id").cast("long").alias("doc_id"), members.alias("members"),
                                        F.col("text").cast("string").alias("text"))
                       .mapInArrow(_sizes, "doc_id long, members string, size long"))
    sets = sorted((r["members"], r["size"]) for r in
                  collect_bounded(sized.groupBy("members").agg(F.sum("size").alias("size")), MAX_SETS))
    of_set = [json.loads(m) for m, _ in sets]
    names = sorted({s for m in of_set for s in m}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    sources, sizes = [[place[s] for s in m] for m in of_set], [size for _, size in sets]
    source_sizes = [0] * len(names)
    for inside, size in zip(sources, sizes):
        for i in inside:
            source_sizes[i] += size
    total = sum(size for inside, size in zip(sources, sizes) if inside)
    targets = capped_shares(source_sizes, weigh(names), total, most_uses)
    flow = routed_words(sizes, sources, [round(t) for t in targets], most_uses)
    words = [sum(f.values()) for f in flow]
    plan = spark.createDataFrame(
        [(m, w // size if size else 0, w % size if size else 0) for (m, size), w in zip(sets, words)],
        "members string, uses long, extra long")
    # A set of sources has at most about sqrt(2 * words) different sizes, however many documents it holds.
    ranked = global_rank(sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")), ["members", "size", "draw", "doc_id"])
    by_size = ranked.groupBy("members", "size").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("start"))
    chosen = checkpoint(by_size.join(F.broadcast(plan), "members").groupBy("members").applyInPandas(
        _chosen, "members string, size long, start long, chosen long, uses long"))
    taken = ranked.join(chosen, ["members", "size"]).withColumn(
        "uses", F.col("uses") + (F.col("rank") - F.col("start") < F.col("chosen")).cast("long"))
    routed = [sum(f.get(i, 0) for f in flow) for i in range(len(names))]
    return (taken.select("doc_id", F.from_json("members", "array<string>").alias("sources"), "size", "uses",
                         (F.col("uses") * F.col("size")).alias("taken")),
            spark.createDataFrame(list(zip(names, source_sizes, targets, routed)),
                                  "source string, source_size long, target double, routed long"))


def repeating(*weights: float) -> Callable[[list[str | None]], list[float]]:
    """Weights handed out in turn, over and over."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the ``documents`` table by source, with weights 5, 2 and 1 in turn."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", F.array("source").alias("sources"))
    taken, sources = mix_sources(documents, repeating(5, 2, 1))
    return taken.join(F.broadcast(sources), F.get("sources", F.lit(0)).eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", "taken")
