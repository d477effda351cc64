"""Vectors kept by what was encoded, so that no text is encoded twice.

A vector belongs to an encoder version and the hash of its text.  Rows with
the same text share it, within a run and across runs.  New vectors are written
to a folder of their own, which a log names once it is whole.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators.encoders import Encoder
from bookpulse.sources.tables import CommitLog, write_table

SCHEMA = "text_sha256 string, text_embedding array<float>"


class VectorStore:
    """The vectors that one encoder version has made, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, encoder_version: str):
        self.spark = spark
        self.folder = os.path.join(folder, hashlib.sha256(encoder_version.encode()).hexdigest()[:16])
        self.log = CommitLog(spark, os.path.join(self.folder, "written"))

    def vectors(self) -> DataFrame:
        """One vector for each text encoded so far."""
        parts = [os.path.join(self.folder, e["part"]) for e in self.log.entries()]
        if not parts:
            return self.spark.createDataFrame([], SCHEMA)
        # runs that overlapped may both have encoded a text
        return self.spark.read.schema(SCHEMA).parquet(*parts).dropDuplicates(["text_sha256"])

    def encode(self, rows: DataFrame, column: str, encoder: Encoder) -> DataFrame:
        """``rows`` with ``text_embedding``; only texts that have no vector yet reach the encoder.

        A null text counts as empty.
        """
        text = F.coalesce(F.col(column), F.lit(""))
        keyed = rows.withColumn("text_sha256", F.sha2(text, 256))
        texts = keyed.select("text_sha256", text.alias("text"))
        new = texts.join(self.vectors(), "text_sha256", "left_anti").dropDuplicates(["text_sha256"])
        part = f"part-{uuid.uuid4().hex}"
        path = os.path.join(self.folder, part)
        write_table(new.select("text_sha256", encoder(F.col("text")).cast("array<float>").alias("text_embedding")), path)
        if self.spark.read.schema(SCHEMA).parquet(path).limit(1).count():
            self.log.append(time.time_ns() // 1000, self.spark.createDataFrame([(part,)], "part string"))
        return keyed.join(self.vectors(), "text_sha256").drop("text_sha256")
