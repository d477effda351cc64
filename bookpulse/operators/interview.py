"""Interview pool and the promoters and detractors picked from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions import text

POOL_COLUMNS = [
    "review_id",
    "clean_authors",
    "Title",
    "profileName",
    "User_id",
    "score",
    "text",
    "sentiment_score",
    "aspect_plot",
    "aspect_style",
    "aspect_pacing",
]

ASPECTS = ["aspect_plot", "aspect_style", "aspect_pacing"]
#: Picked reviews that every task can hold beside its share of the pool.
PICKS_HELD = 1_000_000
PICK_COLUMNS = ["review_id", "display_name", "score", "text", "aspect_plot", "aspect_style", "aspect_pacing"]


def interview_pool(analyzed: DataFrame) -> DataFrame:
    """One row per (review, author list) with reader, score and aspects."""
    return (
        analyzed.filter(F.col("clean_authors").isNotNull())
        .select(*POOL_COLUMNS)
        .dropDuplicates(["review_id", "clean_authors"])
    )


def with_reviews(picked: DataFrame, pool: DataFrame) -> DataFrame:
    """The ``pool`` rows of the picked reviews, beside the columns of ``picked``.

    Picks are few and texts are long, so the picks go to where the texts lie,
    unless there are too many for every task to hold.
    """
    picked = picked.checkpoint()
    return pool.join(F.broadcast(picked) if picked.count() <= PICKS_HELD else picked, "review_id")


def pick_per_author(pool: DataFrame, keep: F.Column, author: str | None = None, k: int = 1) -> DataFrame:
    """Per author, the ``k`` kept reviews with the greatest plot, then style,
    then pacing aspect (compared in that order), then the smallest review_id.

    Reviews are ranked by their aspects alone; Spark keeps each task's ``k``
    best of an author before the shuffle, so a prolific author does not skew
    the ranking.  Names and texts are joined to the picked reviews.
    """
    candidates = pool.where(keep).select(F.explode("clean_authors").alias("author"), "review_id", *ASPECTS)
    candidates = candidates.where(F.col("author").isNotNull() if author is None else F.col("author") == author)
    order = Window.partitionBy("author").orderBy(*map(F.desc, ASPECTS), "review_id")
    # a review listed twice has one dense rank
    picked = candidates.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k)
    name = text.display_name(F.col("profileName"), F.col("User_id")).alias("display_name")
    details = pool.select("review_id", name, "score", "text", *ASPECTS)
    return (
        with_reviews(picked.select("author", "review_id"), details)
        .dropDuplicates(["author", "review_id"])
        .select("author", *PICK_COLUMNS)
    )


def promoters(pool: DataFrame, high: float = 4, author: str | None = None, k: int = 1) -> DataFrame:
    """Per author (or for one), the ``k`` satisfied readers (score >= high) to interview."""
    return pick_per_author(pool, F.col("score") >= high, author, k)


def detractors(pool: DataFrame, low: float = 2, author: str | None = None, k: int = 1) -> DataFrame:
    """Per author (or for one), the ``k`` dissatisfied readers (score <= low) to interview."""
    return pick_per_author(pool, F.col("score") <= low, author, k)


def interview_shortlist(
    pool: DataFrame, author: str | None = None, k: int = 5, low: float = 2, high: float = 4
) -> DataFrame:
    """Up to ``k`` promoters and ``k`` detractors to invite, of one author or of all.

    Each known reader stands for their review that says most about plot, then
    style, then pacing (ties: smallest review_id).  Readers are ranked before
    titles and texts are joined, so no text is shuffled for a reader not picked.
    """
    side = F.when(F.col("score") >= high, "promoter").when(F.col("score") <= low, "detractor")
    reviews = pool.where(F.col("User_id") != "Unknown").select(
        F.explode("clean_authors").alias("author"),
        side.alias("side"),
        "User_id",
        F.struct(*[(-F.col(c)).alias(c) for c in ASPECTS], "review_id").alias("place"),
    )
    reviews = reviews.where(F.col("author").isNotNull() & F.col("side").isNotNull())
    if author is not None:
        reviews = reviews.where(F.col("author") == author)
    readers = reviews.groupBy("author", "side", "User_id").agg(F.min("place").alias("place"))
    order = Window.partitionBy("author", "side").orderBy("place")
    picked = (
        readers.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("author", "side", "rank", F.col("place.review_id").alias("review_id"))
    )
    name = text.display_name(F.col("profileName"), F.col("User_id")).alias("display_name")
    return (
        with_reviews(picked, pool)
        .dropDuplicates(["author", "side", "rank"])
        .select("author", "side", "rank", "User_id", name, "review_id", "Title", "score", "text", *ASPECTS)
    )


def reviews_by_author(pool: DataFrame, author: str) -> DataFrame:
    """Pool reviews whose author list holds ``author`` exactly, once each."""
    return (
        pool.filter(F.exists("clean_authors", lambda x: x == F.lit(author)))
        .select(
            "review_id",
            "Title",
            "profileName",
            "User_id",
            "score",
            "sentiment_score",
            "aspect_plot",
            "aspect_style",
            "aspect_pacing",
        )
        .dropDuplicates(["review_id"])
    )


def author_dashboard(top: DataFrame, author_marts: DataFrame, promoter: DataFrame, detractor: DataFrame) -> DataFrame:
    """Top authors with their measures and the promoter and detractor."""
    t = top.filter(F.col("level") == "author").select("rank", F.col("entity").alias("author"))
    m = author_marts.withColumnRenamed("clean_authors", "author")
    p = promoter.select(
        "author", F.col("review_id").alias("promoter_review_id"), F.col("display_name").alias("promoter_name")
    )
    d = detractor.select(
        "author", F.col("review_id").alias("detractor_review_id"), F.col("display_name").alias("detractor_name")
    )
    return (
        t.join(m, "author", "left")
        .join(p, "author", "left")
        .join(d, "author", "left")
        .select(
            "rank",
            "author",
            "reviews",
            "avg_score",
            "satisfaction_rate",
            "polarization",
            "plot",
            "style",
            "pacing",
            "promoter_review_id",
            "promoter_name",
            "detractor_review_id",
            "detractor_name",
        )
    )
