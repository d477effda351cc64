"""The review feed as a Structured Streaming source, and a micro-batch sink."""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bookpulse.sources.schemas import BOOK_REVIEWS
from bookpulse.sources.tables import write_table


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a review feed.

    ``path`` is a folder of feed files, or one file (its folder is watched
    for that file name only).
    """
    reader = spark.readStream.schema(BOOK_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_folder(changes: str, batch_id: int) -> str:
    return os.path.join(changes, f"batch={batch_id:09d}")


def log_changes(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], folder: str) -> str:
    """Log what ``reduce`` leaves of each micro-batch until caught up; returns the log's folder.

    Each micro-batch has a folder of its own, which a replay overwrites, so a
    restart neither loses nor doubles rows.  The stream itself remembers no
    rows, however long it runs: readers merge the log by key.
    """
    changes = os.path.join(folder, "batches")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(reduce(batch), batch_folder(changes, batch_id))

    query = (
        stream.writeStream.option("checkpointLocation", os.path.join(folder, "_progress"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return changes


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_changes(spark: SparkSession, changes: str, schema) -> DataFrame:
    """All rows written by the changelog sink (empty when none yet)."""
    try:
        return spark.read.schema(schema).parquet(changes)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
