import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookpulse.llm.simhash import (
    allocate_thresholds,
    fingerprint,
    near_copies,
    remove_near_copies,
    search_plan,
    similar_fingerprints,
)
from bookpulse.llm.components import connected_components


def components(prints, distance):
    """Smallest fingerprint that links reach, comparing all with all."""
    prints = np.array(sorted(set(prints)), np.int64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    root = np.arange(len(prints))
    while True:
        reached = np.where(near, root[None, :], len(prints)).min(axis=1)
        if (reached == root).all():
            return dict(zip(prints.tolist(), prints[root].tolist()))
        root = reached


def test_fingerprint_counts_bits_of_spark_hashes(spark):
    text = "The quick brown\tfox  jumps over the quick brown fox É"
    words = text.translate({i: i + 32 for i in range(65, 91)}).split()
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert fingerprint(text, 3) & (2**64 - 1) == sum(1 << b for b in range(64) if bits[b])


def clustered(rng):
    """Dense balls of fingerprints, chains of near ones and scattered ones."""
    prints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(3):
        centre = rng.getrandbits(64)
        prints += [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(400)]
    for _ in range(20):
        at = rng.getrandbits(64)
        for _ in range(8):
            at ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.append(at)
    return [p - (1 << 64) if p >> 63 else p for p in prints]


@pytest.mark.parametrize("bucket_rows", [1000, 12])
def test_links_match_all_pairs(spark, run, bucket_rows):
    prints = clustered(random.Random(11))
    frame = spark.createDataFrame([(p,) for p in set(prints)], "fp long")
    edges = similar_fingerprints(frame, 2, run, bucket_rows)
    roots = {r["node"]: r["root"] for r in connected_components(edges, run).collect()}
    assert {p: roots.get(p, p) for p in set(prints)} == components(prints, 2)


def test_thresholds_have_the_least_cost_for_their_sum():
    costs = [[0, 9, 20, 90], [0, 1, 3, 50], [0, 8, 30, 99]]
    assert allocate_thresholds(costs, 0) == [-1, 1, 0] or sum(c[t + 1] for c, t in zip(costs, allocate_thresholds(costs, 0))) == 11
    assert sum(allocate_thresholds(costs, 0)) == 0


def test_plan_avoids_bits_that_never_differ(spark):
    rng = random.Random(2)
    same = spark.createDataFrame([(rng.getrandbits(40),) for _ in range(2000)], "fp long")
    assert all(bin(m & ((1 << 40) - 1)).count("1") >= 12 for m in search_plan(same, 2))


def test_documents(spark, sf01, run):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    prints = {r["doc_id"]: fingerprint(r["text"], 3) for r in docs.collect()}
    roots, first = components(prints.values(), 2), {}
    for i, p in prints.items():
        first[roots[p]] = min(i, first.get(roots[p], i))
    found = near_copies(docs, run).collect()
    assert len(found) == len(prints)
    for r in found:
        assert int(r["fingerprint"], 16) == prints[r["doc_id"]] & (2**64 - 1) and len(r["fingerprint"]) == 16
        assert r["component_id"] == first[roots[prints[r["doc_id"]]]]
    assert remove_near_copies(docs, run).count() == len(first.keys())


def test_odd_rows(spark, odd_docs, run):
    found = near_copies(odd_docs, run).collect()
    assert len(found) == odd_docs.count()
    assert {r["component_id"] for r in found if r["doc_id"] in (0, 1, 2)} == {0}
    assert {r["component_id"] for r in found if r["doc_id"] in (3, 4, 5, None)} == {3}
    assert near_copies(odd_docs.limit(0), run).count() == 0
    assert remove_near_copies(odd_docs, run).columns == odd_docs.columns
