"""What the corpus operators share: run folders, table access, text rules."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.sources.tables import shared_root, table_path, write_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    Texts of ASCII characters only take the faster built-in ``lower``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def fold(doc_id: Column, modulus: int) -> Column:
    """Which of ``modulus`` folds a document belongs to: crc32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` (null included) is in ``ids``.

    The ids are the hashed side of the join, so the texts are not sorted.
    """
    wanted = ids.select(F.col("doc_id").alias("_wanted_id")).hint("shuffle_hash")
    return docs.join(wanted, docs["doc_id"].eqNullSafe(F.col("_wanted_id")), "left_semi")


class RunFolder:
    """A folder of one run's intermediate tables in the cluster's shared folder.

    Written tables cut the lineage, so a lost executor costs a reread and not
    a recomputation.  ``drop`` deletes a table that this run wrote and no
    longer needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = os.path.join(shared_root(spark), "corpus-runs", f"{job}-{uuid.uuid4().hex[:16]}")
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.path, name)
        write_table(df, path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, name))
                path.getFileSystem(conf).delete(path, True)
                self._made.discard(name)


def save_ranked(df: DataFrame, by: list[str], order: list[str], run: RunFolder, name: str) -> DataFrame:
    """``df`` written in order, with ``rank`` from 0 within each group of ``by``.

    The rows are range-partitioned by ``by`` and ``order``; a row's rank is its
    place in its partition plus what earlier partitions hold of its group, so
    a group of any size is ranked by many tasks.
    """
    row = F.monotonically_increasing_id()
    placed = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order).withColumn("_at", row)
    placed = run.save(placed, name)
    part = F.shiftright("_at", 33)
    held = placed.groupBy(*by, part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_part")) - F.col("_n")
    starts = held.select(*by, "_part", (before - F.col("_first")).alias("_shift"))
    ranked = placed.withColumn("_part", part).join(starts, [*by, "_part"])
    return ranked.withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
