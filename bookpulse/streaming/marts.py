"""The author satisfaction mart kept up to date from the streamed feed.

Each micro-batch of deliveries is applied as one incremental refresh (see
``bookpulse.plans.incremental``): touched editions are re-cleaned and
re-scored and touched authors re-aggregated.  The refresh state is versioned
by batch id, so a batch replayed after a restart is recognised and skipped;
the stream checkpoint records which files were consumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bookpulse.plans.incremental import STATE_LAYOUT, MartState, refresh_marts
from bookpulse.sources.tables import Workspace, state_folder, table_path
from bookpulse.streaming.source import review_stream, run_until_caught_up


def start_mart_stream(spark: SparkSession, data_dir: str, source: str, folder: str, max_files_per_trigger=None):
    state_dir = os.path.join(folder, "state")

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_marts(spark, data_dir, state_dir, batch, batch_id + 1)

    return (
        review_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", os.path.join(folder, "_checkpoint"))
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


def author_metrics_stream(
    spark: SparkSession, data_dir: str, source: str, folder: str, max_files_per_trigger=None
) -> DataFrame:
    """Run until caught up with the feed; the current author mart."""
    run_until_caught_up(start_mart_stream(spark, data_dir, source, folder, max_files_per_trigger))
    state = MartState(spark, os.path.join(folder, "state"))
    version = state.version()
    if version is None:
        raise RuntimeError("the review stream delivered no rows")
    return state.tables(version)["author_metrics"]


def stream_author_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_author_metrics", data_dir, version=STATE_LAYOUT)
    source = table_path(data_dir, "book_reviews")
    return author_metrics_stream(spark, data_dir, source, state_folder(spark, source, ws.base))
