"""Near-duplicate embeddings with one navigable graph per shard.

Vectors are dealt to shards by the nearest of some centres, which are learnt
from a bounded sample. One task per shard indexes it as a hierarchical navigable small-world graph, and the graph is stored beside the
vectors. The same task audits the search: it plants queries at the link cosine
from members of the shard, compares them with the whole shard, and widens the
beam until it finds nearly all their links. An audit so costs the same however
rare links are among the data.

Then every vector is searched in the shards that may hold links of it: those
whose centre is nearly as close as its own. How much farther a centre may be
is measured with planted queries too. So the searches for a vector do not grow
with the number of shards, or only slowly. Hits lead to clusters
of the shard whose members are compared exactly in double precision, so links
are counted in full even where a vector has more near copies than the beam is
wide. Counts and one link per touched group leave the task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.graph_index import GraphIndex
from quarry.session import checkpoint

LINK_COSINE = 0.9

# Most vectors that a task indexes, and most that it searches for.
SHARD_ROWS = 50_000
BLOCK_ROWS = 100_000
LEAST_SHARDS = 6

# Vectors for each centre, and the vectors that centres are learnt from: some for each centre, up to a bound.
CENTRE_ROWS = 2_500
CENTRE_SAMPLE = 40
MOST_SAMPLED = 20_000
PLANTED_FOR_CENTRES = 4_000

FIRST_BEAM = 8
# Queries that the audit of a shard plants, and the share of their links that a search must find.
AUDITED = 256
AUDIT_RECALL = 0.99
# A beam over more than one in so many members costs more than a comparison with all of them.
WIDEST_BEAM = 16

# Members of a shard that graph edges of this cosine connect are verified together.
# Two vectors linked to a third one have a cosine of at least 0.62.
CLUSTER_COSINE = 0.62
CELLS = 4_000_000

# An indexed vector: its place in the shard, graph links, cluster, the smallest vec_id of the group that
# links inside the shard connect it with, and the beam that the shard's audit asks for.
INDEXED = ("width int, shard long, place int, vec_id long, twin long, embedding array<double>, "
           "near array<int>, cluster int, low long, beam int")


def group_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``size`` nodes with edges a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = np.minimum(new, new[label])
        if np.array_equal(new, label):
            return label
        label = new


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = values.reshape(len(flat), -1)
    # Squares of very small or large components would leave the range of doubles.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hits(index: GraphIndex, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(query row, index row) of everything in the beams above the link cosine, with a small margin.

    A beam as wide as the index is a comparison with all of it.
    """
    rows, cols = [], []
    step = 512
    everything = np.arange(len(index.x))[None, :]
    for begin in range(0, len(queries), step):
        part = queries[begin:begin + step]
        if beam < len(index.x):
            ids, sims = index.search(part, beam)
        else:
            ids, sims = np.repeat(everything, len(part), axis=0), part @ index.x.T
        r, c = np.nonzero(sims >= LINK_COSINE - 1e-4)
        rows.append(r + begin)
        cols.append(ids[r, c])
    return np.concatenate(rows), np.concatenate(cols)


def planted_queries(x: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """One unit vector per row of ``x`` (unit length), at the given cosine in a random direction."""
    away = rng.normal(size=x.shape)
    away -= np.einsum("nd,nd->n", away, x)[:, None] * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    out = cosine * x + math.sqrt(1 - cosine ** 2) * away
    return (out / np.linalg.norm(out, axis=1, keepdims=True)).astype(np.float32)


def needed_beam(index: GraphIndex, cluster: np.ndarray) -> int:
    """The beam that leads to the clusters of nearly all links of queries planted near members."""
    rng = np.random.default_rng(1)
    queries = planted_queries(index.x[rng.permutation(len(index.x))[:AUDITED]], LINK_COSINE + 1e-3, rng)
    n = np.int64(len(queries))
    known, links = [], []
    for begin in range(0, len(index.x), 16_384):
        r, c = np.nonzero(queries @ index.x[begin:begin + 16_384].T >= LINK_COSINE)
        keys, count = np.unique(cluster[c + begin] * n + r, return_counts=True)
        known.append(keys)
        links.append(count)
    known, links = np.concatenate(known), np.concatenate(links)
    total = np.bincount(known % n, links, minlength=n)
    beam = FIRST_BEAM
    while beam * WIDEST_BEAM <= len(index.x):
        row, col = _hits(index, queries, beam)
        found = np.isin(known, cluster[col] * n + row)
        if (np.bincount(known[found] % n, links[found], minlength=n) / np.maximum(total, 1)).mean() >= AUDIT_RECALL:
            return beam
        beam *= 2
    return len(index.x)


def _inner_groups(x: np.ndarray, ids: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Smallest id among the members that links inside a cluster connect each vector with."""
    low = ids.copy()
    members = np.argsort(cluster, kind="stable")
    _, start, count = np.unique(cluster[members], return_index=True, return_counts=True)
    for begin, size in zip(start[count > 1], count[count > 1]):
        own = members[begin:begin + size]
        group = np.arange(size)
        step = max(1, CELLS // size)
        for s in range(0, size, step):
            r, k = np.nonzero(x[own[s:s + step]] @ x[own].T >= LINK_COSINE)
            group = group[group_labels(size, np.concatenate([group, group[r + s]]), np.concatenate([np.arange(size), group[k]]))]
        least = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids[own])
        low[own] = least[group]
    return low


class Centres:
    """Centres of vectors of one length, and how much farther than the nearest one a link may lead."""

    def __init__(self, sample: np.ndarray, count: int):
        """Learn up to ``count`` centres from a sample (unit length, float32)."""
        rng = np.random.default_rng(3)
        self.x = sample[rng.permutation(len(sample))[:count]]
        for _ in range(5):
            home, sums = (sample @ self.x.T).argmax(axis=1), np.zeros_like(self.x)
            np.add.at(sums, home, sample)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            self.x = np.where(length > 0, sums / np.maximum(length, 1e-9), self.x)
        source = sample[rng.integers(len(sample), size=PLANTED_FOR_CENTRES)]
        scores = planted_queries(source, LINK_COSINE + 1e-3, rng) @ self.x.T
        own = scores[np.arange(len(source)), (source @ self.x.T).argmax(axis=1)]
        self.margin = float(np.quantile(scores.max(axis=1) - own, AUDIT_RECALL)) + 1e-5

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """The nearest centre of each vector, and all centres to search near."""
        home, counts, flat = [], [], []
        for begin in range(0, len(x), 1_000):
            scores = x[begin:begin + 1_000] @ self.x.T
            near = scores >= scores.max(axis=1, keepdims=True) - self.margin
            home.append(scores.argmax(axis=1))
            counts.append(near.sum(axis=1))
            flat.append(np.nonzero(near)[1])
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return np.concatenate(home), pa.ListArray.from_arrays(starts, np.concatenate(flat))


def _learnt_centres(vectors: DataFrame, count: int) -> dict[int, Centres]:
    """Centres for each length of vector in a sample of ``count`` rows of ``vectors``."""
    wanted = math.ceil(count / CENTRE_ROWS)
    if wanted < 2:
        return {}
    keep = max(1, count // min(MOST_SAMPLED, wanted * CENTRE_SAMPLE))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id", "twin", F.lit(2)), F.lit(keep)) == 0).select("width", "embedding").toArrow()
    widths = sample["width"].to_numpy()
    return {int(w): Centres(_matrix(sample["embedding"].take(np.flatnonzero(widths == w))).astype(np.float32),
                            math.ceil(wanted * (widths == w).mean())) for w in np.unique(widths)}


def _with_centres(vectors: DataFrame, count: int) -> DataFrame:
    """``vectors`` with their nearest centre (``home``) and the centres to search near (``visits``)."""
    shared = vectors.sparkSession.sparkContext.broadcast(_learnt_centres(vectors, count))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for w in np.unique(widths):
                rows = pa.Table.from_batches([batch]).take(np.flatnonzero(widths == w))
                if w in shared.value:
                    home, visits = shared.value[w].visits(_matrix(rows["embedding"]).astype(np.float32))
                else:
                    home, visits = np.zeros(len(rows), np.int64), pa.array([[0]] * len(rows), pa.list_(pa.int64()))
                yield from rows.append_column("home", pa.array(home)).append_column("visits", visits).to_batches()

    return vectors.mapInArrow(route, "vec_id long, twin long, embedding array<double>, width int, home long, visits array<long>")


def _index_shard(rows: pa.Table) -> pa.Table:
    """The vectors of one shard as rows of ``INDEXED``."""
    x, ids = _matrix(rows["embedding"]), rows["vec_id"].to_numpy()
    index = GraphIndex(x.astype(np.float32))
    near = index.links[0]
    a, b = np.repeat(np.arange(len(x)), near.shape[1]), near.ravel()
    a, b = a[b >= 0], b[b >= 0]
    close = np.concatenate([np.einsum("nd,nd->n", index.x[a[i:i + 100_000]], index.x[b[i:i + 100_000]])
                            for i in range(0, len(a), 100_000)] or [np.zeros(0)]) >= CLUSTER_COSINE
    cluster = group_labels(len(x), a[close], b[close])
    return pa.table({
        "width": rows["width"], "shard": rows["shard"], "place": np.arange(len(x), dtype=np.int32), "vec_id": ids,
        "twin": rows["twin"], "embedding": rows["embedding"], "near": index.neighbours(), "cluster": cluster.astype(np.int32),
        "low": _inner_groups(x, ids, cluster), "beam": np.full(len(x), needed_beam(index, cluster), np.int32)})


def _link_block(shard: pa.Table, block: pa.Table) -> pa.Table:
    """Links of a block of vectors to an indexed shard: (vec_id, twin, links, touched group)."""
    names = ["vec_id", "twin", "links", "other"]
    empty = pa.table({c: pa.array([], pa.int64()) for c in names})
    if not len(shard) or not len(block):
        return empty
    shard = shard.take(np.argsort(shard["place"].to_numpy()))
    x, q = _matrix(shard["embedding"]), _matrix(block["embedding"])
    x_id, q_id, q_twin = shard["vec_id"].to_numpy(), block["vec_id"].to_numpy(), block["twin"].to_numpy()
    cluster, low = shard["cluster"].to_numpy().astype(np.int64), shard["low"].to_numpy()
    index = GraphIndex.restored(x.astype(np.float32), shard["near"].combine_chunks())

    row, col = _hits(index, q.astype(np.float32), shard["beam"][0].as_py())
    # A vector that only meets itself has nothing to compare.
    useful = (q_id[row] != x_id[col]) | (np.bincount(cluster, minlength=len(x))[cluster[col]] > 1)
    meets = np.unique(cluster[col[useful]] * np.int64(len(q)) + row[useful])
    meets_cluster, meets_row = meets // len(q), meets % len(q)
    members = np.argsort(cluster, kind="stable")
    met, first = np.unique(meets_cluster, return_index=True)
    begins, ends = np.searchsorted(cluster[members], [met, met + 1])
    out = []
    for begin, end, at, after in zip(begins, ends, first, [*first[1:], len(meets)]):
        own, searching = members[begin:end], meets_row[at:after]
        step = max(1, CELLS // len(own))
        for s in range(0, len(searching), step):
            rows = searching[s:s + step]
            r, k = np.nonzero(q[rows] @ x[own].T >= LINK_COSINE)
            other = q_id[rows[r]] != x_id[own[k]]
            r, k = r[other], k[other]
            pair = np.unique(np.stack([r, low[own[k]]]), axis=1)
            new = np.r_[True, pair[0][1:] != pair[0][:-1]] if pair.shape[1] else np.zeros(0, bool)
            links = np.where(new, np.bincount(r, minlength=len(rows))[pair[0]], 0)
            out.append(np.stack([q_id[rows[pair[0]]], q_twin[rows[pair[0]]], links, pair[1]]))
    return pa.table(dict(zip(names, np.concatenate(out, axis=1).astype(np.int64)))) if out else empty


def vector_duplicates(vectors: DataFrame) -> DataFrame:
    """Link vectors (vec_id long, embedding array) with a cosine of at least 0.9.

    Returns one row per input row: ``vec_id``, ``n_links`` (vectors with another
    vec_id that it links to; a repeated row counts once), ``component_id``
    (smallest vec_id reachable) and ``kept`` (it is its own component_id). Null,
    empty and zero vectors and those with null or non-finite components link
    with nothing; vectors only link with others of their length. Different
    vectors may share a vec_id; each has its own links, and they are in one
    component. A null vec_id has no component and is kept. Further columns are
    ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding")).withColumn("twin", F.xxhash64("embedding"))
    usable = rows.filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0))
    single = checkpoint(usable.groupBy("vec_id", "twin").agg(F.first("embedding").alias("embedding"))
                        .withColumn("width", F.size("embedding")))
    routed = checkpoint(_with_centres(single, single.count()))
    # The vectors around one centre are cut into shards, and those that visit it into blocks.
    members = routed.groupBy("width", F.col("home").alias("centre")).agg(F.count(F.lit(1)).alias("members"))
    visitors = routed.select("width", F.explode("visits").alias("centre")).groupBy("width", "centre").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = checkpoint(members.join(visitors, ["width", "centre"]))
    least = math.ceil(LEAST_SHARDS / max(1, sizes.count()))
    sizes = F.broadcast(sizes.select(
        "width", "centre", F.greatest(F.lit(least), F.ceil(F.col("members") / SHARD_ROWS)).cast("long").alias("shards"),
        F.ceil(F.col("visitors") / BLOCK_ROWS).cast("long").alias("blocks")))
    shard = F.shiftleft("centre", 24)
    index = checkpoint(routed.withColumnRenamed("home", "centre").join(sizes, ["width", "centre"]).select(
        "vec_id", "twin", "embedding", "width", (shard + F.pmod(F.xxhash64("vec_id", "twin"), "shards")).alias("shard"))
        .groupBy("width", "shard").applyInArrow(_index_shard, INDEXED))
    searched = index.withColumn("centre", F.shiftright("shard", 24)).join(sizes, ["width", "centre"]).select(
        *index.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    searching = routed.select("width", "vec_id", "twin", "embedding", F.explode("visits").alias("centre")).join(
        sizes, ["width", "centre"]).select(
        "width", "vec_id", "twin", "embedding", F.explode(F.sequence(shard, shard + F.col("shards") - 1)).alias("shard"),
        F.pmod(F.xxhash64("vec_id", "twin", F.lit(1)), "blocks").alias("block"))
    keys = ["width", "shard", "block"]
    links = checkpoint(searched.groupBy(*keys).cogroup(searching.groupBy(*keys)).applyInArrow(
        _link_block, "vec_id long, twin long, links long, other long"))
    counts = links.groupBy("vec_id", "twin").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id", "twin").join(counts, ["vec_id", "twin"], "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return vector_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding"))
