"""Reports and imports checked on small tables with results worked out by hand.

All rows, reviews and names are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bookpulse.operators import audit, complaints, interview, metrics


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_titles_are_repaired_by_case_and_spacing_only(spark):
    catalog = spark.createDataFrame([("The Sea",), ("THE  SEA",), ("Café",), (" ",), (None,), ("The Sea",)], "Title string")
    typed = ["the sea ", "The Sea", "Cafe", "\tCAFÉ", "", None, "the-sea"]
    reviews = spark.createDataFrame([(i, "E", t) for i, t in enumerate(typed)], "review_id long, Id string, Title string")
    assert rows(audit.repair_titles(reviews, catalog), "review_id", "catalog_title") == [
        (0, "THE  SEA", "E", "the sea "),
        (0, "The Sea", "E", "the sea "),
        (3, "Café", "E", "\tCAFÉ"),
    ]


SCORED = (
    "review_id long, score double, clean_authors array<string>, User_id string, ratingsCount long, publisher string, "
    "categories_clean string, sentiment_text string, clean_text string, aspect_plot double"
)


@pytest.fixture
def scored(spark):
    data = [
        (1, 5.0, ["ann"], "u", 40, "Halnor", "art", "positivo", "slow good", 0.5),
        (1, 5.0, ["ann"], "u", 40, "HALNOR", "war", "positivo", "slow good", 0.5),
        (2, 1.0, ["ann", "bo"], "v", 40, None, "art", "neutro", "slow slow dull", 0.0),
        (3, None, ["bo"], "Unknown", 40, "Halnor", "art", "neutro", None, 0.0),
        (4, 2.0, ["bo"], "w", 3, "halnor", "art", "neutro", "bad dull", 0.0),
    ]
    df = spark.createDataFrame(data, SCORED)
    df = df.withColumn("eligible", (F.col("User_id") != "Unknown") & (F.col("ratingsCount") >= 30))
    return df.withColumn("aspect_style", F.lit(0.0)).withColumn("aspect_pacing", F.lit(0.0))


def test_publishers_count_each_review_once(scored):
    found = metrics.publisher_metrics(scored, min_reviews=1)
    assert rows(found.select("publisher", "reviews", "avg_score", "satisfaction_rate", "polarization"), "publisher") == [
        ("halnor", 3, 3.5, 0.5, 1.0),
        ("unknown", 1, 1.0, 0.0, 1.0),
    ]


def test_coverage_keeps_reviews_without_a_genre_or_vector(spark, scored):
    aspects = spark.createDataFrame(
        [(1, 0.5, 0.1, 0.2), (4, 0.9, 0.9, 0.9)], "review_id long, aspect_plot double, aspect_style double, aspect_pacing double"
    )
    found = metrics.author_coverage(scored, scored.where("review_id <> 2"), aspects, min_reviews=1)
    found = found.select("clean_authors", "reviews", "categorized", "scored", "avg_score", "plot")
    assert rows(found, "clean_authors") == [("ann", 2, 1, 1, 3.0, 0.5), ("bo", 3, 2, 0, 1.5, None)]


def test_sentiment_trend_takes_its_share_over_scored_reviews(spark, scored):
    times = spark.createDataFrame(
        [(1, datetime(2020, 1, 31)), (2, datetime(2020, 1, 1)), (3, datetime(2020, 2, 1)), (4, None)],
        "review_id long, review_time timestamp",
    )
    found = metrics.genre_sentiment_trend(scored, times)
    assert rows(found, "categories_clean", "month") == [
        ("art", "2020-01", 2, 0.5, 2, 0.5),
        ("art", "2020-02", 1, None, 0, None),
        ("war", "2020-01", 1, 1.0, 1, 1.0),
    ]


def test_complaints_rank_words_by_exact_excess(spark, scored):
    genres = spark.createDataFrame([("art",), ("war",)], "categories_clean string")
    # art: detractors 2 and 4, promoter 1; "slow" has half of the one and all of the other
    assert rows(complaints.complaint_terms(scored, genres), "rank") == [
        ("art", 1, "dull", 2, 0, 1.0),
        ("art", 2, "bad", 1, 0, 0.5),
    ]
    assert complaints.complaint_terms(scored, genres.where("categories_clean = 'war'")).count() == 0


def test_shortlist_invites_each_reader_once_per_side(spark):
    pool = [
        (1, ["ann"], "u", "", 5.0, 0.5), (2, ["ann"], "u", "", 4.0, 0.9), (3, ["ann", "bo"], "v", "Vi", 4.0, 0.9),
        (3, ["ann"], "v", "Vi", 4.0, 0.9), (4, ["ann"], "Unknown", "X", 5.0, 1.0), (5, ["ann"], "u", "", 1.0, 0.0),
        (6, ["ann"], "w", "W", 4.0, 0.1), (7, ["ann"], "w", "W", 3.0, 0.99),
    ]
    df = spark.createDataFrame(
        pool, "review_id long, clean_authors array<string>, User_id string, profileName string, score double, aspect_plot double"
    ).select("*", *[F.lit(0.0).alias(c) for c in ("aspect_style", "aspect_pacing")], F.lit("t").alias("Title"), F.lit("x").alias("text"))
    everyone = interview.interview_shortlist(df, k=2).select("author", "side", "rank", "display_name", "review_id")
    assert rows(everyone, "author", "side", "rank") == [
        ("ann", "detractor", 1, "u", 5),
        ("ann", "promoter", 1, "u", 2),
        ("ann", "promoter", 2, "Vi", 3),
        ("bo", "promoter", 1, "Vi", 3),
    ]
    assert interview.interview_shortlist(df, "bo").count() == 1


@pytest.mark.parametrize("pick", [interview.interview_shortlist, interview.detractors])
def test_texts_stay_where_they_lie_when_readers_are_picked(spark, pick):
    # made-up reviews
    rows = [(i, ["ann"], "T", f"p{i}", f"u{i}", 1.0, f"text {i}", "negativo", i / 9, 0.0, 0.0) for i in range(9)]
    types = "long, array<string>, string, string, string, double, string, string, double, double, double".split(", ")
    pool = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(interview.POOL_COLUMNS, types)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a pool too large to send around
    try:
        found = pick(pool)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert "text 8" in {r["text"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
