"""Words that dissatisfied readers use more often than satisfied ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complaint_terms(analyzed: DataFrame, genres: DataFrame, k: int = 20, low: float = 2, high: float = 4) -> DataFrame:
    """Per genre of ``genres``, the ``k`` words with the greatest excess among detractors.

    A word's excess is its share of the genre's detractor reviews less its
    share of the promoter reviews.  Within a genre all excesses have the same
    denominator, so words are compared by their whole numerators.
    """
    reviews = (
        analyzed.where((F.col("score") <= low) | (F.col("score") >= high))
        .select("review_id", "categories_clean", "clean_text", (F.col("score") <= low).alias("against"))
        .dropDuplicates(["review_id", "categories_clean"])
    )
    sides = [F.count_if("against"), F.count_if(~F.col("against"))]
    totals = (
        reviews.groupBy("categories_clean")
        .agg(sides[0].alias("detractors"), sides[1].alias("promoters"))
        .where("detractors > 0 AND promoters > 0")
        .join(genres.select("categories_clean"), "categories_clean", "left_semi")
    )
    words = (
        reviews.select("categories_clean", "against", F.explode(F.array_distinct(F.split("clean_text", " "))).alias("word"))
        .where("word <> ''")
        .groupBy("categories_clean", "word")
        .agg(sides[0].alias("detractor_reviews"), sides[1].alias("promoter_reviews"))
    )
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("detractor_reviews", "promoter_reviews", "detractors", "promoters")}
    numerator = whole["detractor_reviews"] * whole["promoters"] - whole["promoter_reviews"] * whole["detractors"]
    order = Window.partitionBy("categories_clean").orderBy(F.desc("numerator"), "word")
    return (
        words.join(totals, "categories_clean")
        .withColumn("numerator", numerator)
        .where("numerator > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "categories_clean",
            "rank",
            "word",
            "detractor_reviews",
            "promoter_reviews",
            F.expr("detractor_reviews / detractors - promoter_reviews / promoters").alias("excess"),
        )
    )
