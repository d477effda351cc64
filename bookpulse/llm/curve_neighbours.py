"""Approximate nearest neighbours along shifted space-filling curves.

Every curve orders all vectors by the Hilbert index of a random projection,
each with a shift of its own; equal vectors stand there once, with their smallest ids.  Vectors near each other in space are mostly near
each other on some curve.  A query's windows on all curves are searched, and
what they find is merged and ranked by the true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder, save_ranked

#: Projected dimensions and bits for each; together a curve's key has 63 bits at most.
DIMENSIONS = 7
DEPTH = 9
#: Steps in which the distribution of a projection is known.
RANK_STEPS = 64


def hilbert_index(cells: np.ndarray, depth: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid ``cells`` (n x dimensions, ``depth`` bits).

    The cells' Gray-coded axes are turned and mirrored level by level, from the
    largest cube down to the smallest.
    """
    axes = [a.astype(np.int64) for a in np.asarray(cells).T]
    for level in range(depth - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = axis >> level & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & below)
            first = np.where(high, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
            axes[0] = first
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(depth - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(flip)
    for level in range(depth - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> level & 1)
    return index


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` without null, zero and non-finite vectors.

    Distances need equal lengths: vectors of another length than most are left out.
    """
    values = vectors.select("vec_id", "embedding").where(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    sizes = values.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return values.where(F.size("embedding") == (sizes[0]["n"] if sizes else 0))


def projected_ranks(vectors: DataFrame, axes: np.ndarray) -> np.ndarray:
    """Values at equal steps of rank, from least to largest, of all vectors' projections.

    ``axes`` is curves x size x dimensions, the result curves x dimensions x
    steps.  Each batch is summed up by its own values at these steps, and the
    batches are merged by their weight, so a rank is off by about one step at
    most.  Equal vectors count once in a batch: a crowd of them would push
    apart the vectors around it.
    """
    at, dimensions = np.linspace(0, 1, RANK_STEPS + 1), axes.shape[2]

    def summarize(batches):
        for batch in batches:
            points = np.stack(list({v.tobytes(): v for v in batch["embedding"]}.values())).astype(np.float64)
            values = [np.quantile(points @ a, at, axis=0).T.ravel() for a in axes]
            yield pd.DataFrame({"curve": range(len(axes)), "n": len(points), "values": values})

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(parts["values"]).reshape(len(parts), dimensions, -1)
        weights, merged = np.repeat(parts["n"].to_numpy(np.float64), len(at)), []
        for k in range(dimensions):
            line = values[:, k].ravel()
            order = np.argsort(line)
            rank = np.cumsum(weights[order])
            merged.append(np.interp(at, (rank - rank[0]) / (rank[-1] - rank[0]), line[order]))
        return pd.DataFrame({"curve": [key[0]], "values": [np.concatenate(merged)]})

    parts = vectors.select("embedding").mapInPandas(summarize, "curve int, n long, values array<double>")
    found = parts.groupBy("curve").applyInPandas(merge, "curve int, values array<double>").collect()
    return np.array([r["values"] for r in sorted(found)]).reshape(-1, dimensions, len(at))


def nearest_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows of ``block`` other than itself, ties to the smaller id."""
    a, b = (np.stack(side["embedding"]).astype(np.float64) for side in (queries, block))
    ids, found = block["vec_id"].to_numpy(), []
    rough = (b**2).sum(axis=1) - 2 * a @ b.T
    rough[queries["vec_id"].to_numpy()[:, None] == ids[None, :]] = np.inf
    last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    for query, vector, row, end in zip(queries["vec_id"], a, rough, last):
        # the matrix product rounds, so all that might tie with the last are measured again
        near = np.flatnonzero((row <= end + 1e-9 * (1 + abs(end))) & np.isfinite(row))
        score = np.sqrt(((b[near] - vector) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], score))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def nearest_neighbours(
    vectors: DataFrame,
    run: RunFolder,
    query_every: int = 100,
    k: int = 10,
    curves: int = 40,
    window_share: float = 0.01,
    least_window: int = 256,
    block_rows: int = 4096,
    seed: int = 5,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the nearest found.

    Queries are the vectors whose id is divisible by ``query_every``.  On each
    curve a query searches ``window_share`` of all vectors to either side, at
    least ``least_window``.  Windows are searched block by block, so neither a
    curve nor a crowd of equal vectors meets in one task.  Vectors that
    :func:`usable_vectors` leaves out take no part, repeated ids count once,
    and an empty table has an empty result.
    """
    usable = run.save(usable_vectors(vectors).dropDuplicates(["vec_id"]), "usable")
    # Of equal vectors, k + 1 ids are enough for k neighbours of any one of them.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    ids = F.sort_array(F.collect_list("vec_id"))
    points = run.save(few.groupBy("embedding").agg(ids.alias("ids")).withColumn("vec_id", F.get("ids", 0)), "points")
    asked = usable.where(F.col("vec_id") % query_every == 0).withColumnRenamed("vec_id", "query_id")
    asked = run.save(asked.join(points.withColumnRenamed("vec_id", "point"), "embedding").select("query_id", "point"), "asked")
    searched = asked.select(F.col("point").alias("vec_id"), F.lit(True).alias("asked")).distinct()
    vectors = points.drop("ids").join(searched, "vec_id", "left")
    total = points.count()
    window = max(least_window, int(total * window_share))
    size = len(points.head(1)[0]["embedding"]) if total else 1
    random = np.random.default_rng(seed)
    axes = np.stack([np.linalg.qr(random.normal(size=(size, min(size, DIMENSIONS))))[0] for _ in range(curves)])
    shifts = random.uniform(size=(curves, axes.shape[2]))
    values, ranks = projected_ranks(points, axes), np.linspace(0, 1, RANK_STEPS + 1)

    def place(batches):
        for batch in batches:
            points = np.stack(batch["embedding"]).astype(np.float64)
            for curve in range(curves):
                # by rank the grid is finest where most vectors lie, however long a few of them are
                lines = zip((points @ axes[curve]).T, values[curve])
                unit = np.stack([np.interp(line, known, ranks) for line, known in lines], axis=1)
                # from 0..1, shifted within a cube of twice the size
                cells = ((unit + shifts[curve]) / 2 * ((1 << DEPTH) - 1)).astype(np.int64)
                yield pd.DataFrame({"curve": curve, "key": hilbert_index(cells, DEPTH), "vec_id": batch["vec_id"]})

    on_curves = points.select("vec_id", "embedding").mapInPandas(place, "curve int, key long, vec_id long")
    # only ids are sorted and stored for every curve; the vectors follow once their blocks are known
    ranked = save_ranked(on_curves, ["curve"], ["key", "vec_id"], run, "curves").join(vectors, "vec_id")
    block = F.floor(F.col("rank") / block_rows)
    first, last = (F.floor(F.greatest(F.lit(0), F.col("rank") + d) / block_rows) for d in (-window, window))
    same = [F.col(c).alias(c) for c in ("curve", "vec_id", "embedding")]
    queries = ranked.where("asked").select(
        *same, F.explode(F.sequence(first, last)).alias("block")
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(nearest_in_block(left[i : i + 256], right, k) for i in range(0, len(left), 256))

    found = (
        queries.groupBy("curve", "block")
        .cogroup(ranked.select("curve", block.alias("block"), "vec_id", "embedding").groupBy("curve", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))

    def best(rows: DataFrame, of: str, most: int) -> DataFrame:
        order = Window.partitionBy(of).orderBy("score", "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = best(merged, "query_id", k).select(F.col("query_id").alias("point"), "vec_id", "score")
    itself = searched.select(F.col("vec_id").alias("point"), "vec_id", F.lit(0.0).alias("score"))
    near = near.union(itself).join(points.select("vec_id", "ids"), "vec_id")
    near = best(near.select("point", F.explode("ids").alias("vec_id"), "score"), "point", k + 1).drop("rank")
    others = asked.join(near, "point").where(F.col("vec_id") != F.col("query_id"))
    return best(others, "query_id", k).select("query_id", "rank", "vec_id", "score")
