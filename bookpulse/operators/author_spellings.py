"""Spellings of one author's name, merged so that they no longer split the author.

Only whole-table counts decide, and every step groups by a name or a part of
one, so no task sees all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.operators.metrics import MEASURES, MIN_REVIEWS, author_pairs, entity_metrics


def author_spellings(pairs: DataFrame) -> DataFrame:
    """(name, author): every name of ``pairs`` and the spelling that stands for its author.

    ``pairs`` has ``review_id`` and ``clean_authors``, a name a row.  Names of
    the same words in any order become the one with the most reviews (ties: the
    first in byte order).  Then a name like ``i valdacott`` becomes the one
    name left with the same last word and a first word that its letter begins,
    where there is exactly one.
    """
    counts = pairs.groupBy(F.col("clean_authors").alias("name")).agg(F.count_distinct("review_id").alias("reviews"))
    words = F.split("name", " ")
    counts = counts.withColumn("words", F.array_sort(words))
    turned = counts.groupBy("words").agg(F.min(F.struct(-F.col("reviews"), "name"))["name"].alias("kept"))

    first, last = F.get(F.split("kept", " "), F.lit(0)), F.get(F.split("kept", " "), F.lit(1))
    short = turned.where(F.size("words") == 2).select(
        "kept", F.left(first, F.lit(1)).alias("letter"), last.alias("last"), (F.length(first) == 1).alias("initial")
    )
    full = short.where(~F.col("initial")).groupBy("letter", "last").agg(F.count("*").alias("n"), F.min("kept").alias("author"))
    expanded = short.where("initial").join(full.where("n = 1"), ["letter", "last"]).select("kept", "author")
    return (
        counts.join(turned, "words")
        .join(expanded, "kept", "left")
        .select("name", F.coalesce("author", "kept").alias("author"))
    )


def unified_author_metrics(analyzed: DataFrame, spellings: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """The author mart over merged names, with all spellings of each; a review naming several counts once."""
    named = author_pairs(analyzed).withColumnRenamed("clean_authors", "name")
    mart = entity_metrics(named.join(spellings, "name").drop("name"), ["author"], min_reviews)
    names = spellings.groupBy("author").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return mart.join(names, "author").select("author", "names", *MEASURES)
