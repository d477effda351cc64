"""Near-duplicate groups by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in few bits must agree closely on some
part of them.  The bits are parted into groups, correlated bits together, and
each group gets a threshold of its own: thresholds that sum to the maximum
distance minus the number of groups plus one still catch every pair.  The
thresholds are chosen by dynamic programming on the expected number of
candidates.  Fingerprints that agree within a group's threshold share a key,
and the candidates under a key are verified by their distance.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder, with_ids
from bookpulse.llm.components import connected_components

BITS = 64
SEED = 42
_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  Texts of fewer
    words are one shingle; texts without a word have the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter(map(_hash, shingles), np.uint64, len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j set."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    both = np.zeros(BITS * BITS)
    for row in prints.select("fp").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        both[row[0]] = row[1]
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Part the bits into groups of about equal size, correlated bits together."""
    share = both / max(n, 1)
    ones = share.diagonal()
    spread = np.sqrt(np.clip(ones * (1 - ones), 1e-9, None))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    left, parts = set(range(BITS)), []
    for k in range(groups):
        size = -(-len(left) // (groups - k))
        part = [min(left, key=lambda b: (-related[b, sorted(left - {b})].sum(), b))] if left else []
        left -= set(part)
        while len(part) < size:
            part.append(max(sorted(left), key=lambda b: related[b, part].sum()))
            left.discard(part[-1])
        parts.append(sorted(part))
    return parts


def within(ones: np.ndarray, distance: int) -> float:
    """The chance that two independent fingerprints differ in at most ``distance`` of the given bits."""
    chance = np.zeros(distance + 2)
    chance[0] = 1
    for p in ones:
        differ = 2 * p * (1 - p)
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return float(chance[: distance + 1].sum())


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds t_i >= -1 of sum ``total`` and least cost; ``costs[i][t + 1]`` is group i's at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for t, more in enumerate(group, start=-1):
                if done + t not in step or cost + more < step[done + t][0]:
                    step[done + t] = (cost + more, [*chosen, t])
        best = step
    return best[total][1]


def search_plan(prints: DataFrame, max_distance: int) -> list[tuple[int, int]]:
    """(bits compared, key number) masks: fingerprints that link agree on one of them at least."""
    n, both = bit_pairs(prints)
    ones = both.diagonal() / max(n, 1)
    parts = group_bits(n, both, max_distance + 1)
    held = prints.select(
        F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(_mask(p))) for p in parts))).alias("part", "value")
    )
    same = {r["part"]: float(r["pairs"]) for r in held.groupBy("part", "value").agg(F.count("*").alias("n")).groupBy("part").agg(F.sum(F.expr("double(n) * (n - 1) / 2")).alias("pairs")).collect()}
    costs = []
    for k, part in enumerate(parts):
        exact = max(within(ones[part], 0), 1e-30)
        pairs = [same.get(k, 0.0) * within(ones[part], t) / exact for t in range(max_distance + 1)]
        costs.append([0.0, *(p + n * comb(len(part), t) for t, p in enumerate(pairs))])
    thresholds = allocate_thresholds(costs, max_distance - len(parts) + 1)
    return [
        _mask(set(part) - set(free))
        for part, t in zip(parts, thresholds)
        if t >= 0
        for free in combinations(part, t)
    ]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _thirds(rest: int, parts: int) -> list[int]:
    bits = [b for b in range(BITS) if rest >> b & 1]
    return [_mask(bits[k::parts]) for k in range(parts)]


def link_bucket(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint of a bucket the smallest one that links reach inside it."""
    prints = np.sort(np.asarray(prints, np.int64))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_distance
    root = np.arange(len(prints))
    while True:
        reached = np.where(near, root[None, :], len(prints)).min(axis=1)
        reached = reached[reached]
        if (reached == root).all():
            return np.stack([prints, prints[root]], axis=1)[root != np.arange(len(prints))]
        root = reached


def similar_fingerprints(prints: DataFrame, max_distance: int, run: RunFolder, bucket_rows: int = 1000) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints ``fp`` linked at ``max_distance`` bits.

    A bucket of up to ``bucket_rows`` fingerprints is compared in place and
    gives fewer edges than it has members.  Larger buckets are parted again by
    the bits that are still free, until they fit: the same pigeonhole argument
    holds there, so no link is lost and no bucket is compared whole.
    """
    masks = search_plan(prints, max_distance)
    keyed = prints.select(
        "fp", F.explode(F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m).cast("long").alias("fixed")) for m in masks))).alias("m")
    ).select("fp", F.xxhash64("m.mask", F.col("fp").bitwiseAND(F.col("m.mask"))).alias("key"), "m.fixed")

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": int(a), "b": int(b)} for a, b in link_bucket(x, max_distance)] for x in buckets])

    @F.pandas_udf("array<long>")
    def parts_of(fixed: pd.Series) -> pd.Series:
        known = {m: _thirds(~int(m) & ((1 << 64) - 1), max_distance + 1) for m in fixed.unique()}
        return fixed.map(known)

    edges, depth = None, 0
    while True:
        keyed = run.save(keyed, f"keys-{depth}")
        sizes = run.save(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), f"sizes-{depth}")
        found = (
            keyed.join(sizes.where(F.col("n") <= bucket_rows), "key")
            .groupBy("key")
            .agg(F.collect_set("fp").alias("fps"))
            .select(F.explode(link("fps")).alias("e"))
            .select("e.a", "e.b")
        )
        found = run.save(found, f"links-{depth}")
        edges = found if edges is None else edges.union(found)
        large = sizes.where(F.col("n") > bucket_rows)
        if not large.limit(1).count():
            return edges
        keyed = (
            keyed.join(large.select("key"), "key")
            .select("fp", "key", "fixed", F.explode(parts_of("fixed")).alias("part"))
            .select(
                "fp",
                F.xxhash64("key", "part", F.col("fp").bitwiseAND(F.col("part"))).alias("key"),
                F.col("fixed").bitwiseOR(F.col("part")).alias("fixed"),
            )
        )
        depth += 1


def near_copies(docs: DataFrame, run: RunFolder, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_distance`` differing bits reach.  Null and blank texts have the
    fingerprint 0 and link like any other.  Repeated rows each get their row,
    null ids never name a component that has another id, and other columns are
    ignored.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = run.save(docs.select("doc_id", simhash("text").alias("fp")), "fingerprints")
    prints = run.save(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(similar_fingerprints(prints, max_distance, run), run)
    members = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    found = members.join(ids, "root").select("fp", "component_id")
    return rows.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def remove_near_copies(docs: DataFrame, run: RunFolder, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document, the smallest id, of each group of near copies."""
    found = near_copies(docs, run, shingle_words, max_distance)
    return with_ids(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
