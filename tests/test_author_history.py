"""The author mart over merged names and month by month."""

import random
from collections import defaultdict

from compare import mismatches
from pyspark.sql import functions as F

from bookpulse.operators.author_spellings import author_spellings, unified_author_metrics
from bookpulse.operators.mart_history import author_mart_history
from bookpulse.plans import jobs
from bookpulse.plans.pipeline import Enrichment

FIGURES = ["clean_authors", "reviews", "avg_score", "satisfaction_rate", "polarization"]


def test_every_month_equals_a_mart_of_its_own(spark, sf01):
    history = jobs.author_mart_history(spark, sf01)
    feed = spark.read.parquet(f"{sf01}/book_reviews.parquet")
    months = [r[0] for r in history.select("month").distinct().orderBy("month").collect()]
    for month in (months[len(months) // 2], months[-1]):
        until = feed.where(F.date_format("loaded_at", "yyyy-MM") <= month)
        mart = Enrichment(spark, sf01, "test-history", feed=until).marts().authors
        found = history.where(F.col("month") == month).select(*FIGURES)
        assert found.count() > 0
        assert mismatches(map(tuple, found.collect()), map(tuple, mart.select(*FIGURES).collect())) == []


def test_edits_count_from_their_own_month(spark):
    # made up for the test: an edit, a copy, two versions in one month, a null score, a new title
    rows = [
        (1, "A", 5.0, "2020-01-31 23:59:59"), (1, "A", 1.0, "2020-03-01 00:00:00"),
        (2, "A", 3.0, "2020-01-05 00:00:00"), (2, "A", 3.0, "2020-01-05 00:00:00"), (2, "A", 4.0, "2020-01-06 00:00:00"),
        (3, "A", None, "2020-03-02 00:00:00"), (4, "B", 2.0, "2020-01-02 00:00:00"), (4, "A", 2.0, "2020-05-02 00:00:00"),
        (5, None, 2.0, "2020-06-02 00:00:00"),
    ]
    feed = spark.createDataFrame(rows, "review_id long, Title string, score double, at string")
    feed = feed.withColumn("loaded_at", F.to_timestamp("at"))
    titles = spark.createDataFrame([("A", ["x", "x", None]), ("B", ["y"])], "Title string, authors array<string>")
    found = {(r[0], r[1]): tuple(r[2:]) for r in author_mart_history(feed, titles, 1).collect()}
    assert found == {
        ("x", "2020-01"): (2, 4.5, 1.0, 1.0),
        ("x", "2020-03"): (3, 2.5, 0.5, 1.0),
        ("x", "2020-05"): (4, 7 / 3, 1 / 3, 1.0),
        ("x", "2020-06"): (4, 7 / 3, 1 / 3, 1.0),
        ("y", "2020-01"): (1, 2.0, 0.0, 1.0),
        ("y", "2020-03"): (1, 2.0, 0.0, 1.0),
    }
    assert author_mart_history(feed.limit(0), titles, 1).count() == 0


def plain_spellings(reviews: dict) -> dict:
    """The spelling that stands for each name, from the names' numbers of reviews."""
    groups = defaultdict(list)
    for name in reviews:
        groups[tuple(sorted(name.split(" ")))].append(name)
    kept = {n: min(g, key=lambda m: (-reviews[m], m)) for g in groups.values() for n in g}
    left, out = set(kept.values()), {}
    for name, stands in kept.items():
        words = stands.split(" ")
        if len(words) == 2 and len(words[0]) == 1:
            full = [m for m in left if len(w := m.split(" ")) == 2 and w[1] == words[1] and len(w[0]) > 1 and w[0][0] == words[0]]
            stands = full[0] if len(full) == 1 else stands
        out[name] = stands
    return out


def test_spellings_match_plain_comparison(spark):
    draw = random.Random(3)
    names = ["ana vel", "vel ana", "a vel", "i valdacott", "imre valdacott", "valdacott imre", "ida valdacott",
             "j tor", "jan tor", "jan", "", "jr tor", "ana maria vel", "vel maria ana", "o", "b b", "bo b"]
    pairs = [(i, draw.choice(names)) for i in range(300)] + [(1, "jan tor"), (1, "j tor")]
    df = spark.createDataFrame(pairs, "review_id long, clean_authors string")
    reviews = defaultdict(set)
    for i, name in pairs:
        reviews[name].add(i)
    want = plain_spellings({n: len(r) for n, r in reviews.items()})
    spellings = author_spellings(df)
    assert {r["name"]: r["author"] for r in spellings.collect()} == want

    analyzed = df.select("review_id", F.array("clean_authors").alias("clean_authors"), F.lit(4.0).alias("score"),
                         *[F.lit(0.5).alias(f"aspect_{a}") for a in ("plot", "style", "pacing")])
    for row in unified_author_metrics(analyzed, spellings, 1).collect():
        assert row["names"] == sorted(n for n in want if want[n] == row["author"])
        assert row["reviews"] == len(set().union(*(reviews[n] for n in row["names"])))


def test_merged_mart_covers_the_author_mart(spark, sf001):
    merged = jobs.unify_authors(spark, sf001)
    names = [n for r in merged.select("names").collect() for n in r["names"]]
    assert len(names) == len(set(names))
    assert {r[0] for r in jobs.author_metrics(spark, sf001).select("clean_authors").collect()} <= set(names)
