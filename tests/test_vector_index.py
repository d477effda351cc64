"""The stored index against brute force, before and after additions."""

import os

import numpy as np

from bookpulse.operators.vector_index import VectorIndex

ROWS = "review_id long, reader string, text_embedding array<float>"


def made_up(rng, start, n, readers=200):
    """Vectors around thirty directions, some repeated, by readers of whom one writes a third."""
    centre = np.random.default_rng(0).normal(size=(30, 8))
    v = centre[rng.integers(0, 30, n)] + rng.normal(size=(n, 8)) / 3
    reader = np.where(rng.random(n) < 0.3, 0, rng.integers(0, readers, n))
    v[: n // 20] = v[0]
    return [(start + i, f"r{r}", x.tolist()) for i, (r, x) in enumerate(zip(reader, v.astype(np.float32)))]


def exact(rows, query, k):
    q, best = np.array(query) / np.linalg.norm(query), {}
    for i, reader, v in rows:
        v = np.array(v, np.float64)
        best[reader] = min(best.get(reader, (9, 0)), (-float(v @ q / np.linalg.norm(v)), i))
    return [(reader, s) for s, _, reader in sorted((s, i, r) for r, (s, i) in best.items())[:k]]


def recall(found, rows, queries, k=10):
    hits = total = 0
    vectors = {i: (r, np.array(v, np.float64)) for i, r, v in rows}
    for name, q in queries:
        mine = sorted((r for r in found if r["query_id"] == name), key=lambda r: r["rank"])
        want = exact(rows, q, k)
        assert len(mine) == len(want) == len({r["reader"] for r in mine})
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        for r in mine:
            reader, v = vectors[r["review_id"]]
            assert reader == r["reader"]
            assert abs(r["similarity"] - v @ q / np.linalg.norm(v) / np.linalg.norm(q)) < 1e-5
        hits += len({r["reader"] for r in mine} & {reader for reader, _ in want})
        total += len(want)
    return hits / total


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_build_search_and_add(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = made_up(rng, 0, 3000)
    queries = [(f"q{i}", rng.normal(size=8).tolist()) for i in range(25)]
    asked = spark.createDataFrame([*queries, ("zero", [0.0] * 8), ("null", None)], "query_id string, q array<double>")
    index = VectorIndex(spark, str(tmp_path / "index"))
    assert not index.is_tuned()
    bad = [(9001, "x", [0.0] * 8), (9002, "x", None)]
    index.build(spark.createDataFrame(rows + bad, ROWS), cell_rows=100)
    probes = index.tune(asked, 10)
    assert recall(index.search(asked).collect(), rows, queries) >= 0.9

    again = VectorIndex(spark, str(tmp_path / "index"))
    before = files(tmp_path)
    more = made_up(rng, 5000, 600)
    assert again.add(spark.createDataFrame(more + rows[:50], ROWS)) == 600
    assert before.items() <= files(tmp_path).items()  # nothing stored is written anew
    assert recall(again.search(asked).collect(), rows + more, queries) >= 0.9
    assert probes < 30
    one = again.search(asked.where("query_id = 'q1'"), probes=1)
    assert len(one.select("cell").distinct().collect()) >= 1


def test_few_rows(spark, tmp_path):
    rows = [(1, "a", [1.0, 0.0]), (2, "a", [1.0, 0.1]), (3, "b", [0.0, 1.0])]
    asked = spark.createDataFrame([("q", [1.0, 0.0])], "query_id string, q array<double>")
    index = VectorIndex(spark, str(tmp_path / "few"))
    index.build(spark.createDataFrame(rows, ROWS))
    index.tune(asked, 10)
    assert [(r["reader"], r["review_id"]) for r in index.search(asked).orderBy("rank").collect()] == [("a", 1), ("b", 3)]
    none = VectorIndex(spark, str(tmp_path / "none"))
    none.build(spark.createDataFrame([], ROWS))
    none.tune(asked, 10)
    assert none.search(asked).count() == 0


def test_a_query_travels_once_however_many_cells_it_reads(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = made_up(rng, 0, 1200)
    queries = [(f"q{i}", rng.normal(size=8).tolist()) for i in range(20)]
    index = VectorIndex(spark, str(tmp_path / "once"))
    index.build(spark.createDataFrame(rows, ROWS), cell_rows=200)
    found = index.search(spark.createDataFrame(queries, "query_id string, q array<double>"), probes=6)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert recall(found.collect(), rows, queries) == 1
