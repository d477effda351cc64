"""Streaming ingestion: a deduplicated table of current reviews.

Each micro-batch is reduced to the delivery with the greatest loaded_at per
review_id (copies collapse, late rows are kept) and logged.  The current table
is the latest version per review over the log.  The checkpoint holds which
files were read, so a restart neither loses nor doubles a review.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bookpulse.sources.feed import current_reviews
from bookpulse.sources.tables import Workspace, state_folder, table_path, write_table
from bookpulse.streaming.source import log_changes, read_changes, review_stream

CURRENT_COLUMNS = ["review_id", "Id", "User_id", "score", "summary", "text", "loaded_at"]

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("Id", T.StringType()),
        T.StructField("User_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def latest_versions(batch: DataFrame) -> DataFrame:
    """The delivery with the greatest loaded_at per review_id."""
    return current_reviews(batch.select(*CURRENT_COLUMNS))


def current_table(spark: SparkSession, changes: str) -> DataFrame:
    """Current reviews: the latest changelog version per review_id."""
    return current_reviews(read_changes(spark, changes, CURRENT_SCHEMA)).select(*CURRENT_COLUMNS)


def stream_current_reviews(spark: SparkSession, source: str, folder: str, max_files_per_trigger=None) -> DataFrame:
    """Run the stream until caught up, then compact the current table."""
    changes = log_changes(review_stream(spark, source, max_files_per_trigger), latest_versions, folder)
    path = os.path.join(folder, "reviews")
    write_table(current_table(spark, changes), path)
    return spark.read.parquet(path)


def stream_current_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_ingest_reviews", data_dir)
    source = table_path(data_dir, "book_reviews")
    return stream_current_reviews(spark, source, state_folder(spark, source, ws.base))
