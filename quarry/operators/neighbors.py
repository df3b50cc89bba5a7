"""Exact k nearest neighbours without comparing every pair.

Nested cuts at medians of a bounded sample divide the space into boxes with
about as many reference points each. A query first meets the points of its
own box. The distance of the k-th of them bounds its true k-th distance, so
then it only meets the other boxes within that distance. All features are
cut in turn: how many boxes a query meets depends on the number of
features, hardly on the number of points.

Points meet inside tasks that hold many boxes each, as arrays. Only the k
nearest points of a query in each box leave a task, so what is shuffled grows
with the points and not with the pairs. Boxes with very many points are
split over several tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint

# About how many reference points a box holds, and how many of them at most choose the cuts.
CELL_CAPACITY = 2000
SAMPLE_ROWS = 100_000
# Most queries or reference points of one box that meet in one task, and about how many rows of all its boxes a task holds.
CELL_SHARE = 20_000
GROUP_ROWS = 200_000


def _cuts(points: np.ndarray, most: int, least: int, width: float):
    """Nested cuts (feature, value, part below it, part from it on); the number of a box stands for the box."""
    numbers = itertools.count()

    def cut(points: np.ndarray):
        if len(points) > most:
            for axis in np.argsort(-points.std(axis=0)):
                values = points[:, axis]
                if np.ptp(values) <= width:
                    continue
                value = np.median(values)
                if value == values.min():
                    value = values[values > value].min()
                below = values < value
                if min(below.sum(), (~below).sum()) >= max(least, len(points) // 10):
                    return int(axis), float(value), cut(points[below]), cut(points[~below])
        return next(numbers)
    return cut(points)


def _boxes_within(cuts, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``points`` and boxes within ``radius`` of them; a point's own box always counts."""
    found = [(np.empty(0, int), np.empty(0, int))]
    # A small slack keeps boxes whose edge sits at the radius up to rounding.
    reach = np.where(radius < 0, -1.0, radius * radius * (1 + 1e-9) + 1e-12)

    def visit(part, rows: np.ndarray, gaps: np.ndarray) -> None:
        if isinstance(part, int):
            found.append((rows, np.full(len(rows), part)))
        elif len(rows):
            axis, value, below, above = part
            at = points[rows, axis]
            for side, inside in ((below, at < value), (above, at >= value)):
                moved = gaps.copy()
                moved[~inside, axis] = (at[~inside] - value) ** 2
                near = inside | (moved.sum(axis=1) <= reach[rows])
                visit(side, rows[near], moved[near])

    visit(cuts, np.arange(len(points)), np.zeros(points.shape))
    return tuple(np.concatenate(part) for part in zip(*found))


def _in_boxes(points: DataFrame, cuts, features: list[str], radius: str | None = None) -> DataFrame:
    """Each point once for its own box (``_box``), or for every box within the distance in column ``radius``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.column_stack([batch[f].to_numpy(zero_copy_only=False) for f in features])
            rows, boxes = _boxes_within(cuts, at, batch[radius].to_numpy(zero_copy_only=False) if radius else np.full(len(at), -1.0))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array(boxes, pa.int64())],
                                             [*batch.schema.names, "_box"])
    return points.mapInArrow(deal, ", ".join(f"{name} {kind}" for name, kind in [*points.dtypes, ("_box", "bigint")]))


def _nearest_in_cells(k: int, features: list[str]):
    """Per query and cell, the reference points within the k-th smallest distance there and within the query's ``_bound``."""
    def by_cell(table: pa.Table) -> tuple[pa.Table, dict]:
        table = table.sort_by("_cell")
        cells, first = np.unique(table["_cell"].to_numpy(), return_index=True)
        return table, dict(zip(cells.tolist(), zip(first.tolist(), [*first[1:].tolist(), table.num_rows])))

    def nearest(queries: pa.Table, reference: pa.Table) -> pa.Table:
        (queries, q_cells), (reference, r_cells) = by_cell(queries), by_cell(reference)
        q_points, r_points = [[t[f"{side}_{f}"].to_numpy() for f in features] for side, t in (("q", queries), ("r", reference))]
        bound = queries["_bound"].to_numpy() if "_bound" in queries.column_names else np.full(queries.num_rows, np.inf)
        q_rows, r_rows, distances = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        for cell in q_cells.keys() & r_cells.keys():
            (q_from, q_to), (a, b) = q_cells[cell], r_cells[cell]
            step = max(1, 200_000 // (b - a))
            for start in range(q_from, q_to, step):
                end = min(start + step, q_to)
                total = np.zeros((end - start, b - a))
                for q, r in zip(q_points, r_points):
                    gap = q[start:end, None] - r[None, a:b]
                    total += np.multiply(gap, gap, out=gap)
                dist = np.sqrt(total, out=total)
                last = bound[start:end].copy()
                crowded = np.flatnonzero((dist <= last[:, None]).sum(axis=1) > k)
                if len(crowded):
                    last[crowded] = np.partition(dist[crowded], k - 1, axis=1)[:, k - 1]
                i, j = np.nonzero(dist <= last[:, None])
                q_rows.append(i + start), r_rows.append(j + a), distances.append(dist[i, j])
        q_rows, r_rows = np.concatenate(q_rows), np.concatenate(r_rows)
        return pa.table({"_qid": queries["_qid"].take(q_rows), "_rid": reference["_rid"].take(r_rows), "dist": np.concatenate(distances)})
    return nearest


def _candidates(q_cells: DataFrame, ref_cells: DataFrame, cell: list[str], features: list[str], k: int, rows: int) -> DataFrame:
    """(_qid, _rid, dist) with at least the k nearest reference points of each query in each of its cells, up to its ``_bound`` if there is one."""
    def shares(points: DataFrame, name: str) -> DataFrame:
        # At most one such cell for every CELL_SHARE rows.
        return F.broadcast(points.groupBy(*cell).count().filter(F.col("count") > CELL_SHARE)
                           .select(*cell, F.ceil(F.col("count") / CELL_SHARE).alias(name)))

    def dealt(points: DataFrame, key: str, own: str, other: str, kept: list[str]) -> DataFrame:
        """Each point in one share of its own side and in all shares of the other side."""
        split = points.join(q_shares, cell, "left").join(r_shares, cell, "left") \
            .withColumn(own, F.pmod(F.xxhash64(key), F.coalesce(own, F.lit(1)))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)))
        return split.withColumn("_cell", F.xxhash64(*cell, "_q_share", "_r_share")) \
            .select(F.pmod("_cell", F.lit(groups)).alias("_group"), "_cell", key, *kept)

    groups = max(4 * int(q_cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // GROUP_ROWS)
    q_shares, r_shares = shares(q_cells, "_q_share"), shares(ref_cells, "_r_share")
    queries = dealt(q_cells, "_qid", "_q_share", "_r_share", [c for c in q_cells.columns if c not in ("_qid", *cell)])
    reference = dealt(ref_cells, "_rid", "_r_share", "_q_share", [f"r_{f}" for f in features])
    types = {name: t for side in (queries, reference) for name, t in side.dtypes}
    return queries.groupBy("_group").cogroup(reference.groupBy("_group")).applyInArrow(
        _nearest_in_cells(k, features), f"_qid {types['_qid']}, _rid {types['_rid']}, dist double")


def exact_knn(queries: DataFrame, reference: DataFrame, qid: str, rid: str, features: list[str], k: int,
              grid: list[str] | None = None, width: float = 0.0, cell_capacity: int = CELL_CAPACITY) -> DataFrame:
    """Rows (qid, rid, dist, nn_rank) for the k nearest reference points of each query; ties go to the smaller rid.

    ``queries`` and ``reference`` carry their id column and the numeric
    ``features`` (no NULLs). ``grid`` names the features that are cut into
    boxes (default: all), and no box narrower than ``width`` is cut.
    """
    grid = grid or features
    finite = lambda side: F.forall(F.array(*[F.col(f"{side}_{f}").cast("double") for f in features]), lambda x: F.abs(x) < float("inf"))
    ref = reference.select(F.col(rid).alias("_rid"), *[F.col(f).cast("double").alias(f"r_{f}") for f in features])
    # Identical reference points sit at the same distance from any query and ties go to the
    # smaller id, so only the k smallest ids of each distinct point can ever be chosen. Keeping
    # those bounds the work of a point repeated in a large share of the rows.
    same_point = Window.partitionBy(*[f"r_{f}" for f in features]).orderBy("_rid")
    ref = checkpoint(ref.withColumn("_dup", F.row_number().over(same_point)).filter(F.col("_dup") <= k).drop("_dup"))
    points = queries.select(F.col(qid).alias("_qid"), *[F.col(f).cast("double").alias(f"q_{f}") for f in features])
    n_all, n_ref = ref.agg(F.count(F.lit(1)), F.count_if(finite("r"))).first()
    n_queries, n_finite = points.agg(F.count(F.lit(1)), F.count_if(finite("q"))).first()
    if n_finite < n_queries or n_ref < min(k, n_all):
        raise ValueError("features of a query or reference point are not finite numbers")
    ref = ref.filter(finite("r"))

    # The sample only places the cuts; every point is put into its box and compared.
    step = max(1, -(-n_ref // SAMPLE_ROWS))
    sample = ref.filter(F.pmod(F.xxhash64("_rid"), F.lit(step)) == 0).select(*[f"r_{f}" for f in grid]).limit(2 * SAMPLE_ROWS)
    cuts = _cuts(sample.toPandas().to_numpy(), max(cell_capacity // step, 50), k, width)
    ref_boxes = checkpoint(_in_boxes(ref, cuts, [f"r_{f}" for f in grid]))
    nearest = Window.partitionBy("_qid").orderBy("dist", "_rid")

    def best(candidates: DataFrame) -> DataFrame:
        return checkpoint(candidates.withColumn("nn_rank", F.row_number().over(nearest)).filter(F.col("nn_rank") <= k))

    own = checkpoint(_in_boxes(points, cuts, [f"q_{f}" for f in grid]))
    first = best(_candidates(own, ref_boxes, ["_box"], features, k, n_queries + n_ref))
    # A query's true k-th distance is at most the one in its own box, so no farther box can hold any of its k nearest.
    kth = first.filter(F.col("nn_rank") == k).select("_qid", F.col("dist").alias("_bound"))
    bounded = own.withColumnRenamed("_box", "_own").join(kth, "_qid", "left").fillna(float("inf"), ["_bound"])
    others = checkpoint(_in_boxes(bounded, cuts, [f"q_{f}" for f in grid], "_bound").filter(F.col("_box") != F.col("_own")).drop("_own"))
    more = _candidates(others, ref_boxes, ["_box"], features, k, others.count() + n_ref)
    return best(first.drop("nn_rank").unionByName(more)) \
        .select(F.col("_qid").alias(qid), F.col("_rid").alias(rid), "dist", "nn_rank")
