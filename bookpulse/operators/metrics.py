"""Satisfaction marts per author, genre and author-genre pair.

A review counts once per entity however many catalogue matches or category
terms gave it rows.  De-duplication is keyed by (entity, review_id), which
never skews, and the per-entity aggregate runs with map-side partial
aggregation, so a best-selling author costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions import labels
from bookpulse.operators.cleaning import eligible

MEASURES = ["reviews", "avg_score", "satisfaction_rate", "polarization", "plot", "style", "pacing"]
MIN_REVIEWS = 20
# Dashboard labels of the three aspect dimensions.
ASPECT_LABELS = {"plot": "Narrativa", "style": "Escrita", "pacing": "Ritmo"}


def coerce_metrics(df: DataFrame) -> DataFrame:
    """Drop the vector; score and aspects become double (non-numbers null)."""
    out = df.drop("text_embedding")
    for c in ["score", "aspect_plot", "aspect_style", "aspect_pacing"]:
        if c in out.columns:
            out = out.withColumn(c, F.col(c).try_cast("double"))
    return out


def rating_flags(df: DataFrame, low: float = 2, high: float = 4) -> DataFrame:
    """is_positive (score >= high) and is_extreme (<= low or >= high) as 0/1."""
    return df.withColumn("is_positive", labels.is_positive(F.col("score"), high)).withColumn(
        "is_extreme", labels.is_extreme(F.col("score"), low, high)
    )


def _measures() -> list:
    return [
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.avg(labels.is_positive(F.col("score"))).alias("satisfaction_rate"),
        F.avg(labels.is_extreme(F.col("score"))).alias("polarization"),
        F.avg("aspect_plot").alias("plot"),
        F.avg("aspect_style").alias("style"),
        F.avg("aspect_pacing").alias("pacing"),
    ]


def entity_metrics(pairs: DataFrame, keys: list[str], min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Seven measures per entity over (entity, review) rows, one per review.

    ``pairs`` may repeat a (keys, review_id) combination; each counts once.
    """
    once = pairs.dropDuplicates([*keys, "review_id"])
    return once.groupBy(*keys).agg(*_measures()).filter(F.col("reviews") >= min_reviews)


def _scored(df: DataFrame) -> list:
    return ["review_id", "score", "aspect_plot", "aspect_style", "aspect_pacing"]


def author_pairs(analyzed: DataFrame) -> DataFrame:
    """(review, author) rows: one per element of clean_authors, nulls skipped."""
    return analyzed.select(*_scored(analyzed), F.explode("clean_authors").alias("clean_authors")).filter(
        F.col("clean_authors").isNotNull()
    )


def author_metrics(analyzed: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    return entity_metrics(author_pairs(analyzed), ["clean_authors"], min_reviews).select("clean_authors", *MEASURES)


def genre_metrics(analyzed: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    pairs = analyzed.select(*_scored(analyzed), "categories_clean").filter(F.col("categories_clean").isNotNull())
    return entity_metrics(pairs, ["categories_clean"], min_reviews).select("categories_clean", *MEASURES)


def author_genre_metrics(analyzed: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    pairs = analyzed.select(
        *_scored(analyzed), F.explode("clean_authors").alias("clean_authors"), "categories_clean"
    ).filter(F.col("clean_authors").isNotNull() & F.col("categories_clean").isNotNull())
    return entity_metrics(pairs, ["clean_authors", "categories_clean"], min_reviews).select(
        "clean_authors", "categories_clean", *MEASURES
    )


def stacked_marts(authors: DataFrame, genres: DataFrame) -> DataFrame:
    """Author and genre marts as (level, entity, measures...) rows."""
    a = authors.select(F.lit("author").alias("level"), F.col("clean_authors").alias("entity"), *MEASURES)
    g = genres.select(F.lit("genre").alias("level"), F.col("categories_clean").alias("entity"), *MEASURES)
    return a.unionByName(g)


def top_entities(marts: DataFrame, k: int = 50) -> DataFrame:
    """Per level, the k entities with most reviews (ties: entity ascending).

    Each level is cut with a distributed top-k before ranking, so no task
    ever sees all entities of a level.
    """
    levels = []
    for level in ["author", "genre"]:
        top = (
            marts.filter(F.col("level") == level)
            .select("level", "entity", "reviews")
            .orderBy(F.col("reviews").desc(), F.col("entity").asc())
            .limit(k)
        )
        levels.append(top)
    top = reduce(DataFrame.unionByName, levels)
    w = Window.partitionBy("level").orderBy(F.col("reviews").desc(), F.col("entity").asc())
    return top.select("level", F.row_number().over(w).cast("int").alias("rank"), "entity", "reviews")


def entity_profile(marts: DataFrame, author: str | None = None, genre: str | None = None) -> DataFrame:
    """The marts row of one author and of one genre (absent ones give none)."""
    cond = F.lit(False)
    if author is not None:
        cond = cond | ((F.col("level") == "author") & (F.col("entity") == author))
    if genre is not None:
        cond = cond | ((F.col("level") == "genre") & (F.col("entity") == genre))
    return marts.filter(cond)


def aspect_profile(marts: DataFrame) -> DataFrame:
    """Wide -> long: plot, style and pacing as labelled rows for charting."""
    renamed = marts.select(
        "level", "entity", *[F.col(src).alias(dst) for src, dst in ASPECT_LABELS.items()]
    )
    return renamed.unpivot(["level", "entity"], list(ASPECT_LABELS.values()), "dimension", "value")


def publisher_metrics(analyzed: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """The seven measures per publisher, in lower case; books without one count under 'unknown'."""
    publisher = F.coalesce(F.lower("publisher"), F.lit("unknown")).alias("publisher")
    pairs = analyzed.select(*_scored(analyzed), publisher)
    return entity_metrics(pairs, ["publisher"], min_reviews).select("publisher", *MEASURES)


def aspect_satisfaction(analyzed: DataFrame, marts: DataFrame) -> DataFrame:
    """Per author and genre of ``marts``, how satisfied readers are by what their reviews are mainly about.

    A review is about its strongest aspect, of equal ones the first of plot,
    style and pacing; reviews without a vector or with no aspect are left out.
    """
    strongest = F.greatest(*[f"aspect_{a}" for a in ASPECT_LABELS])
    aspect = F.coalesce(*[F.when(F.col(f"aspect_{a}") == strongest, F.lit(a)) for a in ASPECT_LABELS])
    rows = coerce_metrics(analyzed.where("text_embedding IS NOT NULL")).where(strongest > 0)
    entity = F.explode(
        F.concat(
            F.transform("clean_authors", lambda a: F.struct(F.lit("author").alias("level"), a.alias("entity"))),
            F.array(F.struct(F.lit("genre").alias("level"), F.col("categories_clean").alias("entity"))),
        )
    )
    pairs = rows.select("review_id", "score", aspect.alias("aspect"), entity.alias("e")).select("*", "e.*")
    once = pairs.dropDuplicates(["level", "entity", "review_id"]).join(marts, ["level", "entity"], "left_semi")
    return once.groupBy("level", "entity", "aspect").agg(
        F.count("*").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.avg(labels.is_positive(F.col("score"))).alias("satisfaction_rate"),
    )


def author_coverage(
    clean: DataFrame, analyzed: DataFrame, aspects: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Author measures over all cleaned reviews, beside how many the author mart can see.

    ``categorized`` counts the reviews that kept a genre, ``scored`` the
    eligible ones with a usable vector (a row in ``aspects``).  Aspect means
    are taken over scored reviews only, without defaults.
    """

    def pairs(rows: DataFrame, categorized: bool) -> DataFrame:
        return rows.select(
            "review_id",
            "score",
            eligible(rows).alias("eligible"),
            F.lit(categorized).alias("categorized"),
            F.explode("clean_authors").alias("clean_authors"),
        )

    once = (
        pairs(clean, False)
        .unionByName(pairs(analyzed, True))
        .where(F.col("clean_authors").isNotNull())
        .groupBy("clean_authors", "review_id")
        .agg(*[F.max(c).alias(c) for c in ("score", "eligible", "categorized")])
    )
    names = {"plot": "aspect_plot", "style": "aspect_style", "pacing": "aspect_pacing"}
    scored = F.col("eligible") & F.col("aspect_plot").isNotNull()
    return (
        once.join(aspects, "review_id", "left")
        .groupBy("clean_authors")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if("categorized").alias("categorized"),
            F.count_if(scored).alias("scored"),
            F.avg("score").alias("avg_score"),
            F.avg(labels.is_positive(F.col("score"))).alias("satisfaction_rate"),
            F.avg(labels.is_extreme(F.col("score"))).alias("polarization"),
            *[F.avg(F.when(scored, F.col(c))).alias(name) for name, c in names.items()],
        )
        .where(F.col("reviews") >= min_reviews)
    )


def _genre_months(analyzed: DataFrame, review_times: DataFrame, *columns: str) -> DataFrame:
    """One row per (review, genre) with its UTC ``month``; reviews without a usable time are left out."""
    pairs = (
        analyzed.select("review_id", "categories_clean", *columns)
        .filter(F.col("categories_clean").isNotNull())
        .dropDuplicates(["review_id", "categories_clean"])
    )
    timed = pairs.join(review_times.select("review_id", "review_time"), "review_id", "inner").filter(
        F.col("review_time").isNotNull()
    )
    month = F.date_format(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("review_time")) / 86400).cast("int")), "yyyy-MM"
    )
    return timed.withColumn("month", month)


def monthly_genre_trend(analyzed: DataFrame, review_times: DataFrame) -> DataFrame:
    """Reviews, mean score and satisfaction per genre and UTC month."""
    return _genre_months(analyzed, review_times, "score").groupBy("categories_clean", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.avg(labels.is_positive(F.col("score"))).alias("satisfaction_rate"),
    )


def genre_sentiment_trend(analyzed: DataFrame, review_times: DataFrame) -> DataFrame:
    """Per genre and UTC month, satisfaction by stars beside the share of positive summaries.

    Only ``scored`` (eligible) reviews have a sentiment of their own, so the
    share is taken over them.
    """
    rows = _genre_months(analyzed, review_times, "score", "eligible", "sentiment_text")
    positive = (F.col("sentiment_text") == labels.POSITIVE).cast("double")
    return rows.groupBy("categories_clean", "month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(labels.is_positive(F.col("score"))).alias("satisfaction_rate"),
        F.count_if("eligible").alias("scored"),
        F.avg(F.when(F.col("eligible"), positive)).alias("positivo_share"),
    )
