"""Merge review deliveries into a keyed review table, in load order.

Deliveries are kept once each in an append-only change log, one folder per
commit, and a log entry names the last UTC load day that the commit covers.
The table is the latest delivery of every review over all committed folders.
A later run logs the deliveries that aren't logged yet, those of earlier days
included, because files may come late.  So a replay changes nothing and a stop
before the log entry loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.sources.feed import load_day, merge_latest
from bookpulse.sources.tables import CommitLog, write_table

UPSERT_COLUMNS = ["review_id", "Id", "Title", "User_id", "score", "summary", "text", "loaded_at"]
DELIVERY = ["review_id", "loaded_at"]


class DailyUpsert:
    """The change log under ``path`` and the review table that follows from it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log = CommitLog(spark, os.path.join(path, "commits"))

    def _folder(self, version: int) -> str:
        return os.path.join(self.path, "deliveries", f"v{version:06d}")

    def committed(self) -> list[tuple[int, object]]:
        """(version, last load day) of every commit, in order."""
        return [(int(r["version"]), r["last_day"]) for r in self.log.entries()]

    def deliveries(self, history: list[tuple[int, object]]) -> DataFrame:
        return self.spark.read.parquet(*(self._folder(version) for version, _ in history))

    def run(self, feed: DataFrame) -> DataFrame:
        """Log what ``feed`` holds beyond the committed deliveries; returns the table."""
        pending = feed.select(*UPSERT_COLUMNS).dropDuplicates(DELIVERY)
        history = self.committed()
        version = 1
        if history:
            version = history[-1][0] + 1
            pending = pending.join(self.deliveries(history).select(*DELIVERY), DELIVERY, "left_anti")
        write_table(pending, self._folder(version))
        day = self.spark.read.parquet(self._folder(version)).agg(F.max(load_day(F.col("loaded_at"))).alias("d")).head()["d"]
        if day is not None:
            self.log.append(version, self.spark.createDataFrame([(day,)], "last_day date"))
            history = [*history, (version, day)]
        rows = self.deliveries(history) if history else pending
        return merge_latest(None, rows, UPSERT_COLUMNS).select(*UPSERT_COLUMNS, "versions")
