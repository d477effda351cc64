"""Ingestion of the raw review feed and the raw catalogue.

The feed delivers a review more than once: exact copies, and later
re-deliveries of an edited review.  The current version of a review is its
delivery with the greatest ``loaded_at``; copies share review_id and
loaded_at and are identical, so any of them may stand for the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions import lists

REVIEW_COLUMNS = [
    "review_id",
    "Id",
    "Title",
    "Price",
    "User_id",
    "profileName",
    "score",
    "time",
    "summary",
    "text",
    "loaded_at",
]

CATALOG_COLUMNS = [
    "Title",
    "description",
    "authors",
    "image",
    "previewLink",
    "publisher",
    "publishedDate",
    "infoLink",
    "categories",
    "ratingsCount",
]


def current_reviews(feed: DataFrame, key: str = "review_id", order: str = "loaded_at") -> DataFrame:
    """One row per review: the delivery with the greatest ``loaded_at``.

    A row_number() = 1 filter lets Spark insert a partial group limit before
    the shuffle on the review key, so repeated deliveries are cut map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return feed.withColumn("_version", F.row_number().over(w)).filter("_version = 1").drop("_version")


def valid_time(time_col: F.Column, loaded_at: F.Column) -> F.Column:
    """Review time as a UTC instant when 0 < time and not after loaded_at."""
    ok = (time_col > 0) & (time_col <= F.unix_seconds(loaded_at))
    return F.when(ok, F.timestamp_seconds(time_col))


def unusable_time(feed: DataFrame) -> DataFrame:
    """Feed rows whose time is null, not positive, or after their loaded_at."""
    bad = F.col("time").isNull() | (F.col("time") <= 0) | (
        F.col("time") > F.unix_seconds(F.col("loaded_at"))
    )
    return feed.filter(bad)


def ingest_reviews(feed: DataFrame) -> DataFrame:
    """Typed current reviews with their parsed review time and delivery count."""
    latest = Window.partitionBy("review_id").orderBy(F.col("loaded_at").desc())
    per_review = Window.partitionBy("review_id")
    return (
        feed.withColumn("_version", F.row_number().over(latest))
        .withColumn("deliveries", F.count(F.lit(1)).over(per_review))
        .filter("_version = 1")
        .select(
            "review_id",
            "Id",
            "Title",
            "Price",
            "User_id",
            "profileName",
            "score",
            "summary",
            "text",
            valid_time(F.col("time"), F.col("loaded_at")).alias("review_time"),
            "loaded_at",
            F.col("deliveries").cast("bigint"),
        )
    )


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """The catalogue with exact repeated rows counted once."""
    return catalog.select(*CATALOG_COLUMNS).distinct()


def ingest_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct catalogue rows with parsed author and category lists.

    ``n_rows`` counts the identical raw rows; lists are parsed without
    filling, so unparsable or null text gives a null list.
    """
    return (
        catalog.groupBy(*CATALOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            *CATALOG_COLUMNS,
            lists.parse_list(F.col("authors")).alias("authors_list"),
            lists.parse_list(F.col("categories")).alias("categories_list"),
            "n_rows",
        )
    )


def load_day(loaded_at: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86400).cast("int"))


def merge_latest(target: DataFrame | None, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Merge a batch of deliveries into a review table keyed by review_id.

    A new id is inserted; an existing id is replaced when the incoming
    loaded_at is later, otherwise kept.  ``versions`` counts distinct
    loaded_at values seen; incoming rows not later than the stored version
    are replays and add nothing, so re-applying a batch is a no-op.
    """
    incoming = batch.select(*columns).dropDuplicates(["review_id", "loaded_at"])
    if target is None:
        w = Window.partitionBy("review_id")
        return current_reviews(
            incoming.withColumn("versions", F.count(F.lit(1)).over(w).cast("bigint"))
        )
    stored = target.select(*columns, "versions")
    newer = (
        incoming.alias("i")
        .join(stored.select("review_id", F.col("loaded_at").alias("_stored_at")), "review_id", "left")
        .filter(F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at")))
        .drop("_stored_at")
    )
    added = newer.groupBy("review_id").agg(F.count(F.lit(1)).alias("_added"))
    latest_new = current_reviews(newer)
    merged = (
        stored.join(latest_new.select(*columns).alias("n"), "review_id", "full_outer")
        .join(added, "review_id", "left")
    )
    pick_new = F.col("n.loaded_at").isNotNull()
    out = [F.col("review_id")]
    for c in columns:
        if c == "review_id":
            continue
        out.append(F.when(pick_new, F.col(f"n.{c}")).otherwise(stored[c]).alias(c))
    out.append(
        (F.coalesce(stored["versions"], F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0)))
        .cast("bigint")
        .alias("versions")
    )
    return merged.select(*out)
