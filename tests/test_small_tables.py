"""Steps of cleaning, scoring, marts and audits on tables small enough to work out by hand.

All rows are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from bookpulse.operators import audit, cleaning, interview, metrics, scoring
from bookpulse.sources.tables import state_folder


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_missing_text_becomes_unknown_and_numbers_stay_null(spark):
    df = spark.createDataFrame([(None, None, None), ("T", "", 3.0)], "Title string, summary string, score double")
    assert rows(cleaning.fill_unknown(df), "Title") == [("T", "", 3.0), ("Unknown", "Unknown", None)]


def test_features_reach_every_category_row_and_have_defaults(spark):
    mapped = spark.createDataFrame([(1, "art"), (1, "war"), (2, "art")], "review_id long, categories string")
    names = "review_length long, unique_words long, aspect_plot double, aspect_style double, aspect_pacing double"
    features = spark.createDataFrame([(1, 5, 4, 0.5, 0.0, 0.1, "positivo")], f"review_id long, {names}, sentiment_text string")
    attached = scoring.attach_features(mapped, features)
    assert rows(attached.where("review_id = 2")) == [(2, "art", None, None, None, None, None, None)]
    assert rows(scoring.fill_feature_defaults(attached), "review_id", "categories") == [
        (1, "art", 5, 4, 0.5, 0.0, 0.1, "positivo"),
        (1, "war", 5, 4, 0.5, 0.0, 0.1, "positivo"),
        (2, "art", 0, 0, 0.0, 0.0, 0.0, "neutro"),
    ]


def test_interview_pool_lists_a_review_once_per_author_list(spark):
    data = [(1, ["ann", "bo"], "art"), (1, ["ann", "bo"], "war"), (2, ["ann lee"], "art"), (3, None, "art")]
    df = spark.createDataFrame(data, "review_id long, clean_authors array<string>, categories string")
    for name in interview.POOL_COLUMNS[2:]:
        df = df.withColumn(name, F.lit("x"))
    pool = interview.interview_pool(df)
    assert pool.columns == interview.POOL_COLUMNS
    assert rows(pool.select("review_id", "clean_authors"), "review_id") == [(1, ["ann", "bo"]), (2, ["ann lee"])]
    assert [r.review_id for r in interview.reviews_by_author(pool, "ann").collect()] == [1]


def test_marts_are_ranked_per_level_with_ties_by_name(spark):
    data = [("author", "a", 5), ("author", "b", 7), ("author", "c", 5), ("genre", "a", 1)]
    marts = spark.createDataFrame(data, "level string, entity string, reviews long")
    assert rows(metrics.top_entities(marts, k=2), "level", "rank") == [
        ("author", 1, "b", 7),
        ("author", 2, "a", 5),
        ("genre", 1, "a", 1),
    ]
    assert rows(metrics.entity_profile(marts, author="a")) == [("author", "a", 5)]
    assert rows(metrics.entity_profile(marts, author="none", genre="a")) == [("genre", "a", 1)]


def test_author_audits(spark):
    data = [("A", "['Zed']"), ("A", "['Bo']"), ("A", None), ("B", "['Unknown']"), ("C", "['Al-Ma']"), ("C", "['Al-Ma']")]
    catalog = spark.createDataFrame(data, "Title string, authors string")
    lookup = audit.author_lookup(catalog)
    assert rows(lookup, "Title") == [("A", "['Bo']"), ("C", "['Al-Ma']")]
    assert rows(audit.hyphenated_authors(catalog)) == [("C", "['Al-Ma']")]
    assert rows(audit.unknown_author_variants(catalog), "authors") == [(None, ["unknown"]), ("['Unknown']", ["unknown"])]
    joined = spark.createDataFrame([(1, "A", None), (2, "A", "['Bo']"), (3, "B", None)], "review_id long, Title string, authors string")
    assert rows(audit.recover_authors(joined, lookup)) == [(1, "A", None, "['Bo']")]


def test_values_are_counted_per_row_and_list_element(spark):
    df = spark.createDataFrame([(["ann", "bo"], "x"), (["ann"], None), (None, "x")], "authors array<string>, genre string")
    assert rows(audit.value_counts(df, "authors", "author"), "author") == [("ann", 2), ("bo", 1)]
    assert rows(audit.value_counts(df, "genre")) == [("x", 2)]


def test_graded_terms_keep_unknown_comparisons_null(spark):
    grades = spark.createDataFrame(
        [("a", "x", True), ("b", "y", False), ("c", "z", None)], "categories string, categories_clean string, correct boolean"
    )
    mapping = spark.createDataFrame([("a", "x"), ("b", "q"), ("d", "x")], "term string, genre string")
    assert rows(audit.mapping_accuracy(grades, mapping), "categories") == [
        ("a", "x", True, "x", True),
        ("b", "y", False, "q", False),
        ("c", "z", None, None, None),
    ]


def test_state_continues_with_new_files_and_restarts_for_replaced_ones(spark, tmp_path):
    source, folder = tmp_path / "source", str(tmp_path / "state")
    source.mkdir()

    def deliver(name, text):
        # only the files' names, times and lengths matter here
        (source / name).write_text(text)
        return os.path.basename(state_folder(spark, str(source), folder))

    assert deliver("a.parquet", "1") == "state-1"
    assert deliver("b.parquet", "1") == "state-1"
    assert deliver("a.parquet", "22") == "state-2"
    assert deliver("c.parquet", "1") == "state-2"
    assert deliver("b.parquet", "333") == "state-3"
