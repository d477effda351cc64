"""Streaming daily review counts with a lateness allowance.

A review belongs to the UTC day of its review time (valid when 0 < time
and not after the delivery's loaded_at; other rows are ignored).  It
arrives with its earliest delivery.  A review counts for its day when it
arrives at most ``allowance`` after the day ends, otherwise it is late.

Each micro-batch is reduced to the earliest arrival per (day, review) and
logged.  Counts are derived from the logged pairs, so they do not depend on arrival order or batch split.  A
day is final once the stream has seen a delivery later than the day's end
plus the allowance; ``final`` marks it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse.sources.feed import valid_time
from bookpulse.sources.tables import Workspace, state_folder, table_path, write_table
from bookpulse.streaming.source import log_changes, read_changes, review_stream

ALLOWANCE_DAYS = 3

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
    ]
)


def review_days(feed: DataFrame) -> DataFrame:
    """(day, review_id, loaded_at) of deliveries with a valid review time."""
    t = valid_time(F.col("time"), F.col("loaded_at"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
    return feed.filter(t.isNotNull()).select(day.alias("day"), "review_id", "loaded_at")


def earliest_arrivals(batch: DataFrame) -> DataFrame:
    """Earliest arrival per (day, review_id)."""
    return review_days(batch).groupBy("day", "review_id").agg(F.min("loaded_at").alias("arrival"))


def day_counts(pairs: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Per day: on-time reviews, late reviews, and whether the day is final."""
    first = pairs.groupBy("day", "review_id").agg(F.min("arrival").alias("arrival"))
    # a later delivery may correct the day, but the review arrived with its first one
    first = first.withColumn("arrival", F.min("arrival").over(Window.partitionBy("review_id")))
    deadline = F.timestamp_seconds(
        (F.unix_date(F.col("day")).cast("bigint") + 1 + allowance_days) * 86400
    )
    on_time = F.col("arrival") <= deadline
    seen = pairs.agg(F.max("arrival")).collect()[0][0]
    counts = first.groupBy("day").agg(
        F.count_if(on_time).cast("bigint").alias("reviews"),
        F.count_if(~on_time).cast("bigint").alias("late_reviews"),
    )
    final = (deadline < F.lit(seen)) if seen is not None else F.lit(False)
    return counts.select(
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        "reviews",
        "late_reviews",
        final.alias("final"),
    )


def daily_review_counts(spark: SparkSession, source: str, folder: str, max_files_per_trigger=None) -> DataFrame:
    """Run the stream until caught up; write and return the day counts."""
    changes = log_changes(review_stream(spark, source, max_files_per_trigger), earliest_arrivals, folder)
    path = os.path.join(folder, "daily_counts")
    write_table(day_counts(read_changes(spark, changes, PAIR_SCHEMA)), path)
    return spark.read.parquet(path)


def daily_review_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "daily_review_counts", data_dir)
    source = table_path(data_dir, "book_reviews")
    counts = daily_review_counts(spark, source, state_folder(spark, source, ws.base))
    return counts.select("day", "reviews", "late_reviews")
