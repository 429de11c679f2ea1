"""Near-identical vectors, clusters and components against plain versions."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from starloom.llm import centroids, components, near_vectors
from starloom.llm.hilbert import hilbert_keys

SCHEMA = "vec_id bigint, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def _near_copies(rng, count, noise):
    base = rng.normal(size=(count, 24))
    rows = np.repeat(base, rng.integers(1, 9, count), axis=0)
    return (rows + noise * rng.normal(size=rows.shape)).astype(np.float32)


def test_near_vectors_equal_all_pairs_compared(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 20)
    rng = np.random.default_rng(4)
    data = np.concatenate((_near_copies(rng, 60, 0.13), np.tile(_near_copies(rng, 1, 0)[:1], (5, 1)),
                           rng.normal(size=24) + 0.1 * rng.normal(size=(70, 24)))).astype(np.float32)
    labels = rng.integers(0, 2, len(data))
    rows = [(1000 - k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(data, labels))]
    odd = [None, [], [0.0] * 24, [NAN] + [1.0] * 23, [INF] * 24, [None] * 24]
    rows += [(2000 + k, v, 1) for k, v in enumerate(odd)] + [(2010, rows[0][1], None), (2011, None, None), (None, rows[0][1], 1)]
    rows += [(2020, [3.0], 1), (2021, [4.0], 1), (2022, [1e-30, 0.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS cap", "'x' AS component_id")
    units = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = np.array([row[0] for row in rows[:len(data)]])
    while True:
        least = np.minimum(root, np.where(near, root, 10**6).min(axis=1))
        if (least == root).all():
            break
        root = least
    want = {rows[k][0]: (int(near[k].sum()), int(root[k])) for k in range(len(data))}
    want |= {k: (0, k) for k in [*range(2000, 2006), 2010, 2011, 2022]} | {2020: (1, 2020), 2021: (1, 2020)}
    got = near_vectors.link_near_vectors(vectors).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want and len(got) == len(want)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert near_vectors.link_near_vectors(vectors.where("vec_id < 0")).count() == 0


def test_rows_that_share_an_id_are_linked_each(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 2.0], 0), (2, [0.0, 2.0], 0)]
    got = sorted(tuple(r) for r in near_vectors.link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 0, 1, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]


def test_caps_are_the_nearest_directions():
    units = np.random.default_rng(1).normal(size=(50, 9))
    units /= np.linalg.norm(units, axis=1)[:, None]
    first, last = near_vectors._codes(9, 8)
    every = (units[:, :5] @ first.T)[:, :, None] + (units[:, 5:] @ last.T)[:, None, :]
    nearest = np.sort(np.argsort(-every.reshape(50, -1), axis=1)[:, :12], axis=1)
    assert (near_vectors.caps_of(units, 8) == nearest).all()


def test_long_chains_connect_in_few_rounds(spark, monkeypatch):
    rounds, keep = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: rounds.append(name) or keep(df, name))
    chain = list(range(1000))
    random.Random(3).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (2000, 2001), (2001, 2000), (3000, 3000)]
    got = {r["id"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == dict.fromkeys(chain, 0) | {2000: 2000, 2001: 2000, 3000: 3000}
    assert len(rounds) < 20


def test_the_curve_moves_one_cell_at_a_time():
    for size, bits in ((2, 4), (3, 3), (5, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), axis=-1).reshape(-1, size)
        keys = hilbert_keys(grid, bits)
        path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
        assert len(set(keys)) == len(grid) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _plain_clusters(points, count, rounds):
    """Clusters by comparing every vector with every centroid."""
    centres = [points[k] for k in sorted(points, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:count]]

    def assign():
        squares = {k: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for k, v in points.items()}
        return {k: (s.index(min(s)), min(s)) for k, s in squares.items()}

    for _ in range(rounds):
        of = assign()
        for c in range(len(centres)):
            members = [points[k] for k in points if of[k][0] == c]
            if members:
                centres[c] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centres


def test_clusters_equal_every_centroid_compared(spark):
    rng = np.random.default_rng(6)
    data = (rng.normal(size=(9, 8))[rng.integers(0, 9, 1500)] + 0.2 * rng.normal(size=(1500, 8))).astype(np.float32)
    data[100:600] = data[100]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(data)]
    points = {k: [math.floor(64 * float(x)) for x in v] for k, v in enumerate(data)}
    odd = [None, [], [1.0] * 7, [NAN] * 8, [INF] * 8, [1e30] * 8, [None] * 8]
    table = spark.createDataFrame(rows + [(5000 + k, v, 0) for k, v in enumerate(odd)] + [(None, [1.0] * 8, 0)], SCHEMA)
    of, centres = _plain_clusters(points, 16, 3)
    got = centroids.cluster_vectors(table.selectExpr("*", "1 AS cluster", "2 AS place"), size=8).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == of
    for r in got:
        assert r["centroid"] == centres[r["cluster"]] and r["inertia"] == sum(d for _, d in of.values())
        assert r["cluster_inertia"] == sum(d for c, d in of.values() if c == r["cluster"])
    few = centroids.cluster_vectors(table.where("vec_id < 3"), size=8).collect()
    assert sorted((r["cluster"], r["distance"]) for r in few) == [(0, 0), (1, 0), (2, 0)]
    assert centroids.cluster_vectors(table.where("vec_id < 0"), size=8).count() == 0


def test_boxes_rule_centroids_out():
    low, high = np.array([0, 0]), np.array([4, 4])
    centres = np.array([[2, 2], [5, 5], [40, 40]])
    assert centroids.candidates(low, high, centres).tolist() == [0, 1]
