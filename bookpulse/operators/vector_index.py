"""A stored index of review vectors, built once and searched many times.

The vectors lie in cells around trained centres, one Parquet partition per
cell.  A search reads the cells nearest to its queries only; new vectors go to
the cells of the stored centres, so nothing is trained again.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.functions import vectors
from bookpulse.operators.neighbours import BLOCK_ROWS, _closeness, _meet, _probe_top_k
from bookpulse.sources.tables import CommitLog, collect_bounded, is_complete, write_complete

MAX_CELLS = 4096
FOUND = "query_id string, cell int, reader string, review_id long, similarity double"
FOUND_COLUMNS = [column.split()[0] for column in FOUND.split(", ")]


def nearest_cells(rows: pd.Series, centres: np.ndarray, take: int) -> np.ndarray:
    """The ``take`` cells whose centres lie nearest to each vector, nearest first."""
    half, found = (centres**2).sum(axis=1) / 2, []
    for at in range(0, len(rows), 1000):
        part = np.vstack(rows.iloc[at : at + 1000].to_numpy()).astype(np.float64)
        found.append(np.argsort(half - part @ centres.T, axis=1, kind="stable")[:, :take])
    return np.concatenate(found) if found else np.empty((0, take), int)


def best_readers(centres: np.ndarray, k: int):
    """Per query, the ``k`` readers with the most similar reviews among the rows of one block.

    A query (``review_id``, ``v``) is compared with the cells that its ``reach`` takes in.
    """
    probe = _probe_top_k(centres.astype(np.float32), k)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("review_id", ignore_index=True)  # equal similarities go by review_id
        reader, _ = pd.factorize(rows["reader"], use_na_sentinel=False)
        asked = queries.assign(review_id=-1 - np.arange(len(queries)))
        found = probe(asked, rows.assign(review_id=rows.index), reader)
        top = rows.loc[found["neighbour_id"], ["cell", "reader", "review_id"]]
        query_id = queries["review_id"].to_numpy()[-1 - found["review_id"].to_numpy()]
        return top.assign(query_id=query_id, similarity=found["similarity"].to_numpy())[FOUND_COLUMNS]

    return search


def best_of_blocks(k: int):
    """Picks each query's ``k`` best readers among what several blocks gave."""
    order = {"query_id": True, "similarity": False, "review_id": True}

    def pick(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(list(order), ascending=list(order.values()))
        return found.drop_duplicates(["query_id", "reader"]).groupby("query_id").head(k)

    return pick


class VectorIndex:
    """The index in ``folder``: centres, batches of vectors by cell, and how many cells to search.

    A batch counts once its entry in the log is written, so a stopped addition
    leaves the index as it was and can be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = CommitLog(spark, os.path.join(folder, "batches"))

    def _table(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def is_tuned(self) -> bool:
        """True once the index is built and knows how many cells to search."""
        return is_complete(self.spark, self._table("probes"))

    def centres(self) -> np.ndarray:
        rows = collect_bounded(self.spark.read.parquet(self._table("centres")), MAX_CELLS, "cell centres")
        return np.array([r["centre"] for r in sorted(rows, key=lambda r: r["cell"])], np.float64)

    def vectors(self) -> DataFrame | None:
        """``review_id``, ``reader``, unit vector ``v`` and ``cell`` of every indexed review."""
        batches = [r["folder"] for r in self.log.entries()]
        if not batches:
            return None
        return self.spark.read.option("basePath", self._table("vectors")).parquet(*batches).drop("batch")

    def build(self, rows: DataFrame, cell_rows: int = 256, sample_rows: int = 200_000, seed: int = 42) -> None:
        """Train the centres on about ``sample_rows`` of ``rows``, chosen by a hash of the id, and add all rows."""
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.functions import array_to_vector

        usable = self._usable(rows)
        n = usable.count()
        share = math.ceil((1 << 20) * min(1, sample_rows / max(n, 1)))
        sample = usable.where(F.pmod(F.xxhash64("review_id"), F.lit(1 << 20)) < share)
        cells = min(MAX_CELLS, n // cell_rows)
        if cells < 2:
            found = [[0.0]] if not n else [usable.first()["v"]]
        else:
            means = KMeans(k=cells, seed=seed, maxIter=10, featuresCol="f")
            found = means.fit(sample.select(array_to_vector("v").alias("f"))).clusterCenters()
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(found)]
        table = self.spark.createDataFrame(centres, "cell int, centre array<double>")
        write_complete(self.spark, table, self._table("centres"))
        self.add(rows)

    @staticmethod
    def _usable(rows: DataFrame) -> DataFrame:
        v = F.col("text_embedding")
        return rows.where(vectors.norm(v) > 0).select("review_id", "reader", vectors.unit(v).alias("v"))

    def add(self, rows: DataFrame) -> int:
        """Index the reviews of ``rows`` (``review_id``, ``reader``, ``text_embedding``) that aren't yet; returns how many."""
        centres, held = self.centres(), self.vectors()
        fresh = self._usable(rows).dropDuplicates(["review_id"])
        if held is not None:
            fresh = fresh.join(held.select("review_id"), "review_id", "left_anti")

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(cell=nearest_cells(batch["v"], centres, 1)[:, 0])

        placed = fresh.mapInPandas(place, "review_id long, reader string, v array<float>, cell int")
        newest = self.log.newest()
        version = newest["version"] + 1 if newest else 1
        folder = os.path.join(self._table("vectors"), f"batch={version}")
        # one file per cell, more for a large one
        placed.hint("rebalance", "cell").write.mode("overwrite").partitionBy("cell").parquet(folder)
        added = self.spark.read.schema("review_id long").parquet(folder).count()
        if added:
            self.log.append(version, self.spark.createDataFrame([(folder, added)], "folder string, rows long"))
        return added

    def tune(self, queries: DataFrame, k: int, recall: float = 0.95, sample: int = 256) -> int:
        """Learn how many cells a search must read to find the share ``recall`` of the true answers.

        At most ``sample`` of ``queries``, chosen by a hash, are answered from all cells.
        """
        some = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(sample)
        centres = self.centres()
        true = self.search(some, k, probes=len(centres)).select("query_id", "cell").toPandas()
        asked = self._queries(some).toPandas()
        probes = 1
        if len(true):
            places = np.argsort(nearest_cells(asked["q"], centres, len(centres)), axis=1)
            row = pd.Series(np.arange(len(asked)), index=asked["query_id"])
            needed = np.sort(places[row.reindex(true["query_id"]).to_numpy(), true["cell"].to_numpy()])
            probes = int(needed[math.ceil(recall * len(needed)) - 1]) + 1
        write_complete(self.spark, self.spark.createDataFrame([(probes,)], "probes int"), self._table("probes"))
        return probes

    @staticmethod
    def _queries(queries: DataFrame) -> DataFrame:
        q = F.col("q")
        return queries.where(vectors.norm(q) > 0).select("query_id", vectors.unit(q, precision="double").alias("q"))

    def search(self, queries: DataFrame, k: int = 10, probes: int | None = None) -> DataFrame:
        """Per query (``query_id``, ``q``), the ``k`` readers with the most similar indexed reviews.

        Returns ``query_id``, ``rank``, ``reader``, ``review_id``, ``similarity``
        (cosine) and ``cell``; a reader stands once per query, with the most
        similar review, and equal ones go by ``review_id``.  Only ``probes`` cells per query are
        read (what :meth:`tune` learned, unless given); queries that find fewer
        than ``k`` readers there are answered from all cells.
        """
        centres, data = self.centres(), self.vectors()
        if data is None:
            return self.spark.createDataFrame([], f"{FOUND}, rank int")
        if probes is None:
            probes = self.spark.read.parquet(self._table("probes")).head()["probes"]
        asked = self._queries(queries)
        found = self._ranked(self._candidates(asked, data, centres, probes, k), k)
        if probes >= len(centres):
            return found
        found = found.checkpoint()
        full = found.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
        short = asked.join(full, "query_id", "left_anti")
        if not short.limit(1).count():
            return found
        rest = self._ranked(self._candidates(short, data, centres, len(centres), k), k)
        return found.join(full, "query_id", "left_semi").unionByName(rest)

    @staticmethod
    def _ranked(found: DataFrame, k: int) -> DataFrame:
        order = [F.desc("similarity"), "review_id"]
        per_reader = Window.partitionBy("query_id", "reader").orderBy(*order)
        once = found.withColumn("_n", F.row_number().over(per_reader)).where("_n = 1").drop("_n")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order)).cast("int")
        return once.withColumn("rank", rank).where(F.col("rank") <= k)

    def _candidates(self, asked: DataFrame, data: DataFrame, centres: np.ndarray, probes: int, k: int) -> DataFrame:
        centres32 = centres.astype(np.float32)

        def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    part = batch.iloc[at : at + 1000]
                    close = _closeness(np.vstack(part["v"].to_numpy()), centres32)
                    yield part.assign(reach=np.partition(close, -probes, axis=1)[:, -probes])

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"cell": np.unique(nearest_cells(batch["v"], centres, probes))})

        probes = min(probes, len(centres))
        asked = asked.select(F.col("query_id").alias("review_id"), F.col("q").alias("v"))
        if probes < len(centres):
            wanted = asked.select("v").mapInPandas(choose, "cell int").distinct()
            cells = [r["cell"] for r in collect_bounded(wanted, MAX_CELLS, "cells to read")]
            data = data.where(F.col("cell").isin(cells))
        asked = asked.mapInPandas(reach, "review_id string, v array<double>, reach float")
        return _meet(asked, data, best_readers(centres, k), BLOCK_ROWS, best_of_blocks(k), FOUND)
