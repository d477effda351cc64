"""Marts refreshed load by load against marts built at once."""

import os

from compare import mismatches
from pyspark.sql import functions as F

from bookpulse.plans.incremental import MartState, live_facts, refresh_marts

MARTS = ["author_metrics", "genre_metrics"]


def rows(tables):
    return [tuple(r) for name in MARTS for r in tables[name].collect()]


def modified(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_small_loads_write_little_and_equal_one_build(spark, sf01, tmp_path):
    feed = spark.read.parquet(f"{sf01}/book_reviews.parquet")
    cut = feed.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.99)).head()[0]
    late = F.unix_micros("loaded_at") > cut
    # made up for the test: every hundredth review is delivered again with one star
    edits = feed.where(~late & (F.pmod("review_id", F.lit(100)) == 0))
    edits = edits.withColumn("score", F.lit(1.0)).withColumn("loaded_at", F.expr("loaded_at + interval 40 years"))
    loads, folder = [feed.where(~late), feed.where(late), edits], str(tmp_path / "loads")
    for version, load in enumerate(loads, 1):
        before = modified(folder)
        found = refresh_marts(spark, sf01, folder, load, version)
        assert before.items() <= modified(folder).items()  # written tables stay as they are
    once = refresh_marts(spark, sf01, str(tmp_path / "once"), feed.unionByName(edits), 1)
    assert mismatches(rows(found), rows(once)) == []

    facts = MartState(spark, folder).read(3).facts
    sizes = [spark.read.parquet(f).count() for f in facts]
    assert len(sizes) == 3 and sum(sizes[1:]) <= 0.03 * sizes[0]
    assert live_facts(spark, facts).count() == feed.select("review_id").distinct().count()

    # a replayed or repeated load changes nothing
    assert rows(refresh_marts(spark, sf01, folder, edits, 3)) == rows(found)
    assert mismatches(rows(refresh_marts(spark, sf01, folder, edits, 4)), rows(found)) == []


def test_large_loads_are_merged(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/book_reviews.parquet")
    half = F.pmod(F.xxhash64("review_id", "loaded_at"), F.lit(2)) == 0
    refresh_marts(spark, sf001, str(tmp_path), feed.where(half), 1)
    refresh_marts(spark, sf001, str(tmp_path), feed.where(~half), 2)
    state = MartState(spark, str(tmp_path)).read(2)
    assert len(state.facts) == 1
    assert spark.read.parquet(*state.facts).count() == feed.select("review_id").distinct().count()
