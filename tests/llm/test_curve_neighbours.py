from itertools import product

import numpy as np

from bookpulse.llm.curve_neighbours import hilbert_index, nearest_neighbours


def exact(vectors, k=10, every=100):
    ids, points = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], float)
    found = {}
    for i, v in zip(ids, points):
        if i % every == 0:
            distance = np.sqrt(((points - v) ** 2).sum(axis=1))
            found[int(i)] = [int(ids[j]) for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
    return found


def test_neighbouring_places_on_the_curve_touch():
    for dimensions, depth in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(product(range(1 << depth), repeat=dimensions)))
        index = hilbert_index(cells, depth)
        assert sorted(index) == list(range(len(cells)))
        path = cells[np.argsort(index)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_against_all_distances(spark, data_root, run):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    expected = exact([(r["vec_id"], r["embedding"]) for r in table.collect()])
    found = {}
    for r in nearest_neighbours(table, run, least_window=0, block_rows=100).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert found.keys() == expected.keys()
    assert np.mean([len(found[q] & set(expected[q])) / 10 for q in expected]) >= 0.9


def test_recall_beside_very_long_vectors(spark, run):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(6000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[1:2000:500] *= 10_000
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    expected, found = exact(rows), {}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in nearest_neighbours(table, run, least_window=0, block_rows=50).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert np.mean([len(found[q] & set(expected[q])) / 10 for q in expected]) >= 0.9


def test_a_crowd_of_equal_vectors_has_its_smallest_ids_near(spark, run):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(200)] + [(i, [1.0, 0.0, 2.0, 1.0]) for i in range(400, 2400)]
    found = {}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in nearest_neighbours(table, run, least_window=64, block_rows=50).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    expected = exact(rows)
    assert found.keys() == expected.keys()
    assert all(found[q] == expected[q] for q in expected if q >= 400)


def test_odd_vectors(spark, run):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)] + [(i, [1.0] * 8) for i in range(100, 160)]
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [None] * 8), (205, [1.0] * 3)]
    odd += [(300, [float("inf")] * 8), rows[0], (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, rank int, curve int")
    found = {}
    for r in nearest_neighbours(table, run, query_every=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == exact(rows, every=10)
    assert nearest_neighbours(table.limit(0), run).count() == 0
    assert nearest_neighbours(table.where("vec_id < 3"), run, query_every=1).count() == 6


def test_curves_are_stored_without_vectors(spark, run):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(50)]
    table = spark.createDataFrame([*rows, *rows[:5]], "vec_id long, embedding array<double>")
    assert nearest_neighbours(table, run, query_every=10).count() == 50
    stored = spark.read.parquet(f"{run.path}/curves")
    assert stored.count() == 40 * 50
    assert "embedding" not in stored.columns
