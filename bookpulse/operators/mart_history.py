"""The author mart as it stood at the end of each month.

A month's end differs from the one before only by the reviews that were loaded
in between.  So each version of a review is added to its authors in its own
month and taken back in the month of the next version, and the running sums
over an author's months give every past state of the mart in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions import labels
from bookpulse.operators.metrics import MIN_REVIEWS
from bookpulse.sources.feed import load_day

#: What is averaged of a score.
MEASURED = {
    "avg_score": lambda s: s,
    "satisfaction_rate": labels.is_positive,
    "polarization": labels.is_extreme,
}


def load_month(loaded_at: Column) -> Column:
    """UTC calendar month of a timestamp, counted from the year 0."""
    day = load_day(loaded_at)
    return F.year(day) * 12 + F.month(day) - 1


def monthly_changes(deliveries: DataFrame, titles: DataFrame) -> DataFrame:
    """(author, month, sign, score): versions that came into force or went out of it.

    Of several versions loaded in one month, only the last is ever in force at a
    month's end.
    """
    facts = deliveries.select("review_id", "Title", "score", "loaded_at", load_month(F.col("loaded_at")).alias("month"))
    newest = Window.partitionBy("review_id", "month").orderBy(F.desc("loaded_at"))
    versions = facts.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
    until = F.lead("month").over(Window.partitionBy("review_id").orderBy("month"))
    event = lambda month, sign: F.struct(month.alias("month"), F.lit(sign).alias("sign"))
    events = F.array(event(F.col("month"), 1), event(F.col("until"), -1))
    return (
        versions.withColumn("until", until)
        .select("Title", F.col("score").try_cast("double").alias("score"), F.inline(events))
        .where("month IS NOT NULL")
        .join(titles.select("Title", F.array_distinct("authors").alias("authors")), "Title")
        .select(F.explode("authors").alias("clean_authors"), "month", "sign", "score")
        .where("clean_authors IS NOT NULL")
    )


def author_mart_history(deliveries: DataFrame, titles: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Per author and month with any delivery, the mart's figures at that month's end.

    ``deliveries`` holds all versions of the reviews and ``titles`` the credited
    ``authors`` of each title.  An author is listed from the month in which
    ``min_reviews`` are reached, also in months without new reviews.
    """
    values = {name: fn(F.col("score")).try_cast("decimal(18,6)") for name, fn in MEASURED.items()}
    # decimals, so that what was added is taken back without a rest
    sums = [F.sum(v * F.col("sign")).alias(f"sum_{name}") for name, v in values.items()]
    rated = F.sum(F.when(values["avg_score"].isNotNull(), F.col("sign")).otherwise(0)).alias("rated")
    changes = monthly_changes(deliveries, titles).groupBy("clean_authors", "month").agg(
        F.sum("sign").alias("reviews"), rated, *sums
    )
    by_month = Window.partitionBy("clean_authors").orderBy("month")
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    months = deliveries.select(load_month(F.col("loaded_at")).alias("month")).distinct()
    last = deliveries.agg(F.max(load_month(F.col("loaded_at")))).head()[0] or 0
    states = changes.select(
        "clean_authors",
        "month",
        F.coalesce(F.lead("month").over(by_month) - 1, F.lit(last)).alias("until"),
        *[total(c).alias(c) for c in ("reviews", "rated", *(f"sum_{m}" for m in MEASURED))],
    ).where(F.col("reviews") >= min_reviews)
    mean = lambda m: (F.col(f"sum_{m}").cast("double") / F.when(F.col("rated") > 0, F.col("rated"))).alias(m)
    return (
        states.withColumn("month", F.explode(F.sequence("month", "until")))
        .join(months, "month", "left_semi")
        .select(
            "clean_authors",
            F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
            F.col("reviews").cast("bigint").alias("reviews"),
            *map(mean, MEASURED),
        )
    )
