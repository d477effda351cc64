"""Similar titles, author name search and publications."""

import re

import pytest
from pyspark.sql import functions as F

from bookpulse.operators import title_match
from bookpulse.operators.audit import author_lookup, find_author_names
from bookpulse.operators.title_match import recover_by_similar_title
from bookpulse.plans import jobs
from bookpulse.plans.pipeline import Sources
from bookpulse.sources.publication import Publication


def triples(title):
    title = re.sub(r"\s+", " ", title.lower()).strip()
    return {title[i : i + 3] for i in range(len(title) - 2)}


def all_pairs(reviews, lookup, least):
    titles, found = {}, set()
    for t in reviews:
        if t is not None and t not in lookup:
            titles[t] = titles.get(t, 0) + 1
    sets = {t: triples(t) for t in [*titles, *lookup]}
    for t, n in titles.items():
        for c, authors in lookup.items():
            either = len(sets[t] | sets[c])
            share = len(sets[t] & sets[c]) / either if either else 0
            if share >= least:
                found.add((t, c, n, authors, share))
    return found


@pytest.mark.parametrize("least", [0.3, 0.7])
def test_similar_titles_equal_all_pairs_on_made_up_titles(spark, least):
    titles = ["The Salt Map", "the  salt map ", "The Salt Mapp", "The Salt Map: A Novel", "Salt", "Sa", "", None, "aaaaaa", "Über Öl"]
    known = ["The Salt Map!", "THE SALT MAP", "Salty", "Sa", "aaa", "The Salt", "über öl", "Map of the Salt"]
    reviews = spark.createDataFrame([(t,) for t in titles + titles[:2]], "Title string")
    lookup = spark.createDataFrame([(t, f"['{i}']") for i, t in enumerate(known)], "Title string, authors_gabarito string")
    found = {tuple(r) for r in recover_by_similar_title(reviews, lookup, least).collect()}
    assert found == all_pairs(titles + titles[:2], {t: f"['{i}']" for i, t in enumerate(known)}, least)


def test_titles_of_the_same_few_words_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(title_match, "LEFT_TOGETHER", 10)
    monkeypatch.setattr(title_match, "RIGHT_TOGETHER", 15)
    # made-up titles in which no triple is rare
    titles = [f"The {a} {b} of {c}" for a in ("Salt", "Iron", "Glass") for b in ("Map", "Tide") for c in ("Lope", "Pelo", "Vetelo", "Lovete")]
    known = {t.replace("The ", "A "): f"['{i}']" for i, t in enumerate(titles * 2)}
    reviews = spark.createDataFrame([(t,) for t in titles], "Title string")
    lookup = spark.createDataFrame(list(known.items()), "Title string, authors_gabarito string")
    found = [tuple(r) for r in recover_by_similar_title(reviews, lookup, 0.5).collect()]
    assert len(found) == len(set(found))
    assert set(found) == all_pairs(titles, known, 0.5)


def test_similar_titles_equal_all_pairs(spark, sf001):
    src = Sources(spark, sf001)
    reviews = [r[0] for r in src.current_reviews().select("Title").collect()]
    lookup = {r[0]: r[1] for r in author_lookup(src.book_catalog).collect()}
    found = [tuple(r) for r in jobs.recover_authors_by_similar_title(spark, sf001).collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == all_pairs(reviews, lookup, 0.5)


def test_reviews_are_read_once_to_match_titles(spark, sf001):
    # all that is left to do when the result is read starts from the titles, not from the tables
    assert jobs.recover_authors_by_similar_title(spark, sf001).inputFiles() == []


def test_author_names(spark):
    rows = [("A", "['J. R. Tor', 'Ana Vel']"), ("B", "['j. r. tor']"), ("C", "['J. R. Tor']"), ("A", "['J. R. Tor']"), ("D", None)]
    catalog = spark.createDataFrame(rows, "Title string, authors string")
    found = {tuple(r) for r in find_author_names(catalog, ["R.", "é", "vel", "vel"]).collect()}
    assert found == {("R.", "J. R. Tor", 2), ("R.", "j. r. tor", 1), ("vel", "Ana Vel", 1)}
    assert find_author_names(catalog, []).count() == 0


def test_readers_see_one_publication_whole(spark, tmp_path):
    shelf, numbers = Publication(spark, str(tmp_path)), spark.range(10)
    assert shelf.read() is None
    shelf.publish({"a": numbers, "b": numbers})
    reader = shelf.read()
    broken = numbers.select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        shelf.publish({"a": numbers.limit(1), "b": broken})
    assert shelf.read()["a"].count() == 10
    before = shelf.newest()
    shelf.publish({"a": numbers.limit(3), "b": numbers.limit(3)})
    assert shelf.newest() != before
    assert [reader[t].count() for t in "ab"] == [10, 10]
    assert [shelf.read()[t].count() for t in "ab"] == [3, 3]
