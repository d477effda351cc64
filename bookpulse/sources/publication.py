"""Tables that are published together.

Each publication lies in a folder of its own; readers find the newest one
through a log whose entries are written last.  So they see all tables of one
publication, whole, and can finish on it while the next one is written.
Folders of earlier publications stay until their owner removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from bookpulse.sources.tables import CommitLog, write_table


class Publication:
    """The tables published in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = CommitLog(spark, os.path.join(folder, "published"))

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write all ``tables``, then switch readers to them; returns what a reader finds."""
        name = uuid.uuid4().hex
        for table, df in tables.items():
            write_table(df, os.path.join(self.folder, name, table))
        newest = self.log.newest()
        version = max(time.time_ns() // 1000, newest["version"] + 1 if newest else 0)
        entry = self.spark.createDataFrame([(name, list(tables))], "publication string, tables array<string>")
        self.log.append(version, entry)
        return self.read()

    def newest(self) -> str | None:
        """The name of the publication in force."""
        entry = self.log.newest()
        return entry["publication"] if entry else None

    def read(self) -> dict[str, DataFrame] | None:
        """All tables of the publication in force, or nothing before the first."""
        entry = self.log.newest()
        if entry is None:
            return None
        base = os.path.join(self.folder, entry["publication"])
        return {t: self.spark.read.parquet(os.path.join(base, t)) for t in entry["tables"]}
