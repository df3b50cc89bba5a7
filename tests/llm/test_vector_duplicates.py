"""Embedding links and connected components against brute force."""

import brute
import numpy as np

from quarry.llm import vector_duplicates as module
from quarry.llm.components import connected_components
from quarry.llm.graph_index import GraphIndex
from quarry.llm.vector_duplicates import vector_duplicates


def test_links_equal_the_full_matrix(spark):
    rng = np.random.default_rng(2)
    rows = {i: rng.normal(size=16).tolist() for i in range(300)}
    centre = rng.normal(size=16)
    rows |= {1000 + i: (centre + 0.35 * rng.normal(size=16)).tolist() for i in range(150)}
    rows |= {2000: None, 2001: [], 2002: [0.0] * 16, 2003: [float("nan")] * 16, 2004: [None] * 16, 2005: rows[5]}
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows.items()], "vec_id long, embedding array<double>, links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(frame).collect()}
    assert got == brute.vector_links(rows)
    assert vector_duplicates(frame.filter("false")).count() == 0


def test_repeated_ids_and_tiny_vectors(spark):
    one, other = [3.0, 1.0, 0.0], [3.0, 1.1, 0.0]
    rows = [(1, one), (1, one), (2, other), (3, [0.0, 0.0, 1e-200]), (4, [0.0, 0.0, 1e200]), (5, one), (5, [0.0, -1.0, 0.0])]
    got = vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 3), (4, 1, 3), (5, 0, 1), (5, 2, 1)]


def test_many_shards_and_blocks_with_rare_links(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(2000, 24))
    x[1980:] = x[:20] + 0.1 * rng.normal(size=(20, 24))
    rows = {i: v.tolist() for i, v in enumerate(x)}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(frame).collect()}
    assert got == brute.vector_links(rows)


def test_searches_for_a_vector_do_not_grow_with_the_shards(spark, monkeypatch):
    monkeypatch.setattr(module, "CENTRE_ROWS", 50)
    rng = np.random.default_rng(9)
    groups = rng.normal(size=(100, 24))
    x = np.repeat(groups, 40, axis=0) + 0.7 * rng.normal(size=(4000, 24))
    x[3900:] = x[:100] + 0.1 * rng.normal(size=(100, 24))
    rows = {i: v.tolist() for i, v in enumerate(x)}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    routed = module._with_centres(frame.selectExpr("vec_id", "vec_id AS twin", "embedding", "size(embedding) AS width"), len(x))
    visits, centres = routed.selectExpr("avg(size(visits))", "count(DISTINCT home)").first()
    assert centres > 60 and visits < centres / 4
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(x)
    assert 0.95 * links <= sum(r.n_links for r in vector_duplicates(frame).collect()) <= links


def test_stored_graph_is_the_same():
    x = np.random.default_rng(5).normal(size=(400, 8)).astype(np.float32)
    index = GraphIndex(x / np.linalg.norm(x, axis=1, keepdims=True))
    again = GraphIndex.restored(index.x, index.neighbours())
    assert all((a == b).all() for a, b in zip(index.search(index.x[:50], 16), again.search(index.x[:50], 16)))


class NarrowIndex(GraphIndex):
    """Finds nothing until the beam is wide."""

    def __init__(self, vectors):
        self.x = vectors

    def search(self, queries, beam, depth=0):
        sims = queries @ self.x.T
        ids = np.argsort(-sims, axis=1)[:, :beam]
        return ids, np.take_along_axis(sims, ids, 1) if beam >= 32 else np.full(ids.shape, -2.0)


def test_beam_widens_until_planted_links_are_found():
    x = np.random.default_rng(4).normal(size=(700, 32)).astype(np.float32)
    index = NarrowIndex(x / np.linalg.norm(x, axis=1, keepdims=True))
    assert module.needed_beam(index, np.arange(len(x))) == 32


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(100, 200)] + [(7, 7), (3, 2), (2, 3), (None, 1)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == brute.components({n for p in real for n in p}, real)
