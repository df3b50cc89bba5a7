"""Exact nearest points on a plane, in tiles that hold about equally many places.

Places are sorted along a space-filling curve and cut into partitions of equal
size, so a crowded area is spread over many small tiles. Each place first
searches its own tile; the distance reached there tells which other tiles
could still hold a closer point, and only those are asked. A tile is known by
boxes in the squares that it fills, since one box around a winding tile covers
much of its neighbours. Points at one place count as one place with its few
smallest ids, so a place with very many points costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.lookup import collect_bounded
from quarry.session import checkpoint

TILE_PLACES = 50_000
# Neighbouring points that share a bounding box inside a tile, and places searched together.
BLOCK = 64
# Distances held at once.
MATRIX_CELLS = 2_000_000
# Places for each box in the outline of a tile; more of them when the outlines would have too many boxes.
BOX_PLACES = 500
OUTLINE_BOXES = 100_000
MAX_BOXES = 1_000_000
CURVE_BITS = 24

FOUND = T.StructField("found", T.ArrayType(T.StructType([
    T.StructField("distance", T.LongType()), T.StructField("id", T.LongType()), T.StructField("value", T.DoubleType())])))


@F.pandas_udf(T.LongType())
def curve_position(x: pd.Series, y: pd.Series) -> pd.Series:
    """Position along a Hilbert curve: close positions are close on the plane."""
    half = 1 << (CURVE_BITS - 1)
    x, y = (np.clip(c.to_numpy() + half, 0, 2 * half - 1) for c in (x, y))
    position = np.zeros(len(x), np.int64)
    for bit in reversed(range(CURVE_BITS)):
        right, upper = (x >> bit) & 1, (y >> bit) & 1
        position = position * 4 + (3 * right ^ upper)
        # The curve passes the lower quarters turned, and the right one of them mirrored as well.
        mirrored = (upper == 0) & (right == 1)
        x, y = np.where(mirrored, ~x, x), np.where(mirrored, ~y, y)
        x, y = np.where(upper == 0, y, x), np.where(upper == 0, x, y)
    return pd.Series(position)


def _gap(low_a, high_a, low_b, high_b):
    return np.maximum(np.maximum(low_b - high_a, low_a - high_b), 0)


class TilePoints:
    """The points of one tile and group, in blocks along the curve."""

    def __init__(self, places: pd.DataFrame):
        places = places.sort_values("curve")
        counts = places["ids"].map(len).to_numpy()
        self.x, self.y = (np.repeat(places[c].to_numpy(), counts) for c in ("x", "y"))
        self.ids = np.concatenate(places["ids"].to_list())
        self.values = np.concatenate(places["values"].to_list())
        starts = np.arange(0, len(self.x), BLOCK)
        self.low = [np.minimum.reduceat(c, starts) for c in (self.x, self.y)]
        self.high = [np.maximum.reduceat(c, starts) for c in (self.x, self.y)]

    def _members(self, blocks: np.ndarray) -> np.ndarray:
        at = (np.sort(blocks)[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        return at[at < len(self.x)]

    def nearest(self, x: np.ndarray, y: np.ndarray, k: int, limit: np.ndarray) -> list[list[tuple]]:
        """Up to ``k`` points (distance, id, value) within ``limit`` of each place; places should lie together."""
        gaps = sum(_gap(low, high, q.min(), q.max()) ** 2 for low, high, q in zip(self.low, self.high, (x, y)))
        closest = self._members(np.argsort(gaps, kind="stable")[:2 + k // BLOCK])
        squares = (x[:, None] - self.x[closest]) ** 2 + (y[:, None] - self.y[closest]) ** 2
        if len(closest) >= k:
            limit = np.minimum(limit, np.partition(squares, k - 1, axis=1)[:, k - 1])
        near = self._members(np.flatnonzero(gaps <= limit.max()))
        found = []
        step = max(1, MATRIX_CELLS // max(len(near), 1))
        for begin in range(0, len(x), step):
            part = slice(begin, begin + step)
            squares = (x[part, None] - self.x[near]) ** 2 + (y[part, None] - self.y[near]) ** 2
            for row, most in zip(squares, limit[part]):
                inside = np.flatnonzero(row <= most)
                at = near[inside]
                order = np.lexsort((self.ids[at], row[inside]))[:k]
                found.append(list(zip(row[inside[order]].tolist(), self.ids[at[order]].tolist(), self.values[at[order]].tolist())))
        return found


def _blocks_of(places: pd.DataFrame) -> Iterator[pd.DataFrame]:
    places = places.sort_values("curve")
    for begin in range(0, len(places), BLOCK):
        yield places.iloc[begin:begin + BLOCK]


NO_LIMIT = np.iinfo(np.int64).max


def _outline(box_places: int):
    """Boxes around the places of each group of a tile, one per square of the curve, about one for ``box_places`` places."""
    def boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = pd.concat(list(batches) or [pd.DataFrame({"group": []})])
        for group, inside in places.groupby("group"):
            square = inside["curve"].to_numpy()
            while len(np.unique(square)) > 1 + len(inside) // box_places:
                square = square // 4
            yield inside.groupby(square).agg(tile=("tile", "first"), low_x=("x", "min"), high_x=("x", "max"),
                                             low_y=("y", "min"), high_y=("y", "max")).assign(group=group)
    return boxes


def _own_tile(k: int, boxes):
    """Search the tile a place lies in, and name the other tiles that may hold closer points."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = pd.concat(list(batches) or [pd.DataFrame({"group": []})])
        for group, inside in places.groupby("group"):
            points, tiles = TilePoints(inside), boxes.value[group]
            for block in _blocks_of(inside):
                x, y = block["x"].to_numpy(), block["y"].to_numpy()
                found = points.nearest(x, y, k, np.full(len(x), NO_LIMIT))
                limit = np.array([f[-1][0] if len(f) == k else NO_LIMIT for f in found])
                gaps = (_gap(tiles["low_x"], tiles["high_x"], x.min(), x.max()) ** 2
                        + _gap(tiles["low_y"], tiles["high_y"], y.min(), y.max()) ** 2)
                near = {c: b[(gaps <= limit.max()) & (tiles["tile"] != block["tile"].iloc[0])] for c, b in tiles.items()}
                away = (_gap(near["low_x"], near["high_x"], x[:, None], x[:, None]) ** 2
                        + _gap(near["low_y"], near["high_y"], y[:, None], y[:, None]) ** 2)
                yield pd.DataFrame({"group": group, "x": x, "y": y, "curve": block["curve"], "found": found, "limit": limit,
                                    "ask": [np.unique(near["tile"][a]).tolist() for a in away <= limit[:, None]]})
    return search


def _other_tile(k: int):
    """Search a tile for places of other tiles, within the distance they reached at home."""
    def search(inside: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"group": [], "x": [], "y": [], "found": []}, dtype=object)]
        if len(inside) and len(asking):
            points = TilePoints(inside)
            for block in _blocks_of(asking):
                found = points.nearest(block["x"].to_numpy(), block["y"].to_numpy(), k, block["limit"].to_numpy())
                parts.append(pd.DataFrame({"group": block["group"], "x": block["x"], "y": block["y"], "found": found}))
        return pd.concat(parts[1:] or parts)
    return search


def nearest_points(points: DataFrame, k: int, tile_places: int = TILE_PLACES) -> DataFrame:
    """The ``k`` nearest points of the same group for every place that holds a point.

    ``points`` has ``group``, whole coordinates ``x`` and ``y`` (a few million at
    most), a unique ``id`` and a ``value``; none is null. Returns ``group``, ``x``,
    ``y`` and ``found``: squared distance, id and value of up to ``k`` points in
    that order, the place's own points included.
    """
    spark = points.sparkSession
    first_ids = Window.partitionBy("group", "x", "y").orderBy("id")
    places = points.withColumn("_place", F.row_number().over(first_ids)).filter(F.col("_place") <= k).groupBy("group", "x", "y").agg(
        F.array_sort(F.collect_list(F.struct("id", F.col("value").cast("double").alias("value")))).alias("points"))
    places = checkpoint(places.select("group", "x", "y", F.col("points.id").alias("ids"), F.col("points.value").alias("values"),
                                      curve_position("x", "y").alias("curve")))
    n_places = places.count()
    tiles = max(1, -(-n_places // tile_places))
    tiled = checkpoint(places.repartitionByRange(tiles, "group", "curve").withColumn("tile", F.spark_partition_id()))
    where = [T.StructField(c, tiled.schema[c].dataType) for c in ("group", "x", "y")]
    outline = T.StructType([where[0], tiled.schema["tile"], *[T.StructField(c, T.LongType()) for c in ("low_x", "high_x", "low_y", "high_y")]])
    extent = tiled.select("group", "x", "y", "curve", "tile").mapInPandas(_outline(max(BOX_PLACES, n_places // OUTLINE_BOXES)), outline)
    boxes = pd.DataFrame([r.asDict() for r in collect_bounded(extent, MAX_BOXES)], columns=outline.names)
    by_group = {group: {c: b[c].to_numpy() for c in b.columns} for group, b in boxes.groupby("group")}
    searched = T.StructType([*where, tiled.schema["curve"], FOUND, T.StructField("limit", T.LongType()),
                             T.StructField("ask", T.ArrayType(T.IntegerType()))])
    home = checkpoint(tiled.mapInPandas(_own_tile(k, spark.sparkContext.broadcast(by_group)), searched))
    asking = home.select("group", "x", "y", "curve", "limit", F.explode("ask").alias("tile"))
    more = tiled.groupBy("group", "tile").cogroup(asking.groupBy("group", "tile")).applyInPandas(
        _other_tile(k), T.StructType([*where, FOUND]))
    # Only places that asked other tiles have lists to merge.
    found, asked = home.select("group", "x", "y", "found"), F.size(home["ask"]) > 0
    merged = found.filter(asked).unionByName(more).groupBy("group", "x", "y").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return found.filter(~asked).unionByName(merged)
