"""Operators on small hand-built tables, checked against direct computation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bookpulse.operators import audit, cleaning, encoders, interview, metrics, taxonomy
from bookpulse.sources import feed
from bookpulse.sources.schemas import BOOK_REVIEWS

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def review(rid, loaded_days, score=4.0, title="T", rid_id="E1", user="U1", time=1500000000, text="good"):
    return (rid, rid_id, title, None, user, "P", score, time, "s", text, T0 + dt.timedelta(days=loaded_days))


def test_current_reviews_keeps_latest_and_collapses_copies(spark):
    rows = [review(1, 0, 3.0), review(1, 0, 3.0), review(1, 2, 5.0), review(2, 1, 1.0)]
    cur = feed.current_reviews(spark.createDataFrame(rows, BOOK_REVIEWS))
    got = {r.review_id: r.score for r in cur.collect()}
    assert got == {1: 5.0, 2: 1.0}
    ing = {r.review_id: r.deliveries for r in feed.ingest_reviews(spark.createDataFrame(rows, BOOK_REVIEWS)).collect()}
    assert ing == {1: 3, 2: 1}


def test_review_time_validity(spark):
    rows = [
        review(1, 0, time=None),
        review(2, 0, time=0),
        review(3, 0, time=int(T0.timestamp()) + 10),
        review(4, 0, time=int(T0.timestamp())),
    ]
    df = spark.createDataFrame(rows, BOOK_REVIEWS)
    got = {r.review_id: r.review_time for r in feed.ingest_reviews(df).collect()}
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is not None
    assert sorted(r.review_id for r in feed.unusable_time(df).collect()) == [1, 2, 3]


def test_merge_latest_is_idempotent(spark):
    cols = ["review_id", "Id", "Title", "User_id", "score", "summary", "text", "loaded_at"]
    first = spark.createDataFrame([review(1, 0, 3.0), review(2, 0, 2.0)], BOOK_REVIEWS)
    second = spark.createDataFrame([review(1, 5, 5.0), review(3, 5, 4.0)], BOOK_REVIEWS)
    t1 = feed.merge_latest(None, first, cols)
    t2 = feed.merge_latest(t1, second, cols)
    t3 = feed.merge_latest(t2, second, cols)
    want = {1: (5.0, 2), 2: (2.0, 1), 3: (4.0, 1)}
    assert {r.review_id: (r.score, r.versions) for r in t2.collect()} == want
    assert {r.review_id: (r.score, r.versions) for r in t3.collect()} == want


def test_join_catalog_fan_out_and_null_title(spark):
    reviews = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "review_id long, Title string")
    catalog = spark.createDataFrame([("A", "x"), ("A", "y"), (None, "z")], "Title string, authors string")
    out = cleaning.join_catalog(reviews, catalog)
    got = sorted((r.review_id, r.authors, r.matched) for r in out.collect())
    assert got == [(1, "x", True), (1, "y", True), (2, None, False), (3, None, False)]
    counted = cleaning.ratings_count(out.withColumn("Id", F.lit("E")))
    assert {r.ratingsCount for r in counted.collect()} == {4}


def test_drop_unknown_authors(spark):
    df = spark.createDataFrame(
        [(1, ["a"]), (2, ["a", "unknown"]), (3, []), (4, ["unknown"]), (5, [""]), (6, ["a", None])],
        "review_id long, clean_authors array<string>",
    )
    kept = sorted(r.review_id for r in cleaning.drop_unknown_authors(df).collect())
    assert kept == [1, 5, 6]


def scored_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "review_id long, clean_authors array<string>, categories_clean string, score double, "
        "aspect_plot double, aspect_style double, aspect_pacing double",
    )


def test_entity_metrics_example(spark):
    rows = [(i, ["ann"], "g", s, 0.5, 0.0, 0.0) for i, s in enumerate([5.0, 4.0, 3.0, 1.0, None])]
    rows.append((0, ["ann"], "g2", 5.0, 0.5, 0.0, 0.0))  # same review under a second genre
    out = metrics.author_metrics(scored_rows(spark, rows), min_reviews=1).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.reviews, r.avg_score, r.satisfaction_rate, r.polarization) == (5, 3.25, 0.5, 0.75)
    assert metrics.author_metrics(scored_rows(spark, rows)).count() == 0


def test_min_reviews_boundary(spark):
    rows = [(i, ["ann"], "g", 4.0, 0.0, 0.0, 0.0) for i in range(20)]
    rows += [(100 + i, ["bob"], "g", 4.0, 0.0, 0.0, 0.0) for i in range(19)]
    got = {r.clean_authors for r in metrics.author_metrics(scored_rows(spark, rows)).collect()}
    assert got == {"ann"}


def test_promoters_compare_aspects_in_order(spark):
    pool = spark.createDataFrame(
        [
            (1, ["ann"], "T", "P1", "U1", 5.0, "x", "positivo", 0.5, 0.1, 0.0),
            (2, ["ann"], "T", "", "U2", 4.0, "y", "positivo", 0.4, 0.9, 0.9),
            (3, ["ann"], "T", "P3", "U3", 3.0, "z", "neutro", 0.9, 0.9, 0.9),
            (4, ["ann"], "T", "", "U4", 1.0, "w", "negativo", 0.2, 0.0, 0.0),
            (5, ["ann"], "T", "P5", "U5", 2.0, "v", "negativo", 0.2, 0.0, 0.0),
        ],
        "review_id long, clean_authors array<string>, Title string, profileName string, User_id string, "
        "score double, text string, sentiment_score string, aspect_plot double, aspect_style double, aspect_pacing double",
    )
    p = interview.promoters(pool).collect()[0]
    d = interview.detractors(pool).collect()[0]
    assert (p.review_id, p.display_name) == (1, "P1")
    both = interview.promoters(pool.union(pool), author="ann", k=2)
    assert sorted((r.review_id, r.text) for r in both.collect()) == [(1, "x"), (2, "y")]
    assert interview.promoters(pool, author="bo").count() == 0
    assert (d.review_id, d.display_name) == (4, "U4")


def test_nearest_anchor_example(spark):
    anchors = spark.createDataFrame([(1, "a"), (2, "b")], "rank int, term string")
    vecs = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("t1", [1.0, 2.0]), ("t2", [1.0, 1.0]), ("t3", [-1.0, 0.0])],
        "term string, text_embedding array<float>",
    )
    terms = spark.createDataFrame([("a",), ("b",), ("t1",), ("t2",), ("t3",), ("t4",)], "term string")
    got = {r.term: r.genre for r in taxonomy.nearest_anchor(terms, anchors, vecs).collect()}
    assert got == {"a": "a", "b": "b", "t1": "b", "t2": "a", "t3": "unknown", "t4": "unknown"}


def test_top_anchors_ties_by_term(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "term string, rows long")
    got = [(r.rank, r.term) for r in taxonomy.top_anchors(counts, k=2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_audit_sample_is_repeatable_and_exact(spark):
    pairs = spark.createDataFrame([(f"t{i}", "g") for i in range(50)], "categories string, categories_clean string")
    a = [tuple(r) for r in audit.audit_sample(pairs, n=20).collect()]
    b = [tuple(r) for r in audit.audit_sample(pairs.repartition(7), n=20).collect()]
    assert len(a) == 20 and len(set(a)) == 20 and sorted(a) == sorted(b)
    assert audit.audit_sample(pairs.limit(5), n=20).count() == 5


def random_unit_table(spark, n, dim=8, seed=1):
    rng = np.random.default_rng(seed)
    m = rng.normal(size=(n, dim))
    m[3] = 0.0  # an all-zero vector neither queries nor matches
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1
    m = (m / norms).astype(np.float32)
    m[7] = m[5]  # an exact duplicate makes a tie
    rows = [(i * 10, [float(x) for x in m[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "review_id long, text_embedding array<float>"), m


def brute_force(m, k):
    ids = np.arange(len(m)) * 10
    v = m.astype(np.float64)
    live = np.linalg.norm(v, axis=1) > 0
    out = {}
    for i in np.where(live)[0]:
        sims = v @ v[i]
        cand = [(-sims[j], ids[j]) for j in np.where(live)[0] if j != i]
        cand.sort()
        out[ids[i]] = [int(c[1]) for c in cand[:k]]
    return out


def test_backfill_encodes_only_what_lacks_a_vector(spark):
    reviews = spark.createDataFrame([(1, "E", "good"), (2, "E", "x" * 200), (3, "F", "dull")], "review_id long, Id string, text string")
    terms = spark.createDataFrame([("art",), ("war",)], "term string")
    vector = [1.0] + [0.0] * 31
    delivered = [(1, "E", vector), (1, "E", vector), (2, "E", None), (3, "F", vector[:31]), (4, "G", [0.0] * 32)]
    review_vectors = spark.createDataFrame(delivered, "review_id long, Id string, text_embedding array<float>")
    term_vectors = spark.createDataFrame([("art", vector)], "term string, text_embedding array<float>")
    encoder = encoders.batch_encoder(lambda: lambda texts: np.array([[len(t)] * 32 for t in texts]))
    new = encoders.missing_vectors(reviews, terms, review_vectors, term_vectors, encoder)
    assert sorted((r.kind, r.key, r.Id, r.text_embedding[31]) for r in new.collect()) == [
        ("review", "2", "E", 140.0),
        ("review", "3", "F", 4.0),
        ("term", "war", None, 3.0),
    ]
    completed = encoders.completed_vectors(new, review_vectors, term_vectors)
    assert sorted(r.review_id for r in completed[0].collect()) == [1, 2, 3, 4]
    assert encoders.missing_vectors(reviews, terms, *completed, encoder).count() == 0


def test_recovery_report_limits_examples(spark):
    rows = [(i, f"T{i % 13:02d}", None, "['X']") for i in range(40)]
    df = spark.createDataFrame(rows, "review_id long, Title string, authors string, authors_gabarito string")
    out = audit.recovery_report(df).orderBy("Title").collect()
    assert len(out) == 10
    assert out[0].Title == "T00" and out[0].review_id == 0
    assert {r.recoverable_rows for r in out} == {40}


def test_aspect_profile_labels(spark):
    marts = spark.createDataFrame(
        [("author", "ann", 1.0, 2.0, None)], "level string, entity string, plot double, style double, pacing double"
    )
    got = {(r.dimension, r.value) for r in metrics.aspect_profile(marts).collect()}
    assert got == {("Narrativa", 1.0), ("Escrita", 2.0), ("Ritmo", None)}


def test_stop_words_are_removed_and_too_many_refused(spark, monkeypatch):
    reviews = spark.createDataFrame(
        [(1, "The plot is not good", "A bad end"), (2, None, ""), (3, "the the", "x")],
        "review_id long, text string, summary string",
    )
    stops = spark.createDataFrame([("the",), ("is",), ("a",)], "word string")
    got = {r.review_id: (r.clean_text, r.clean_summary) for r in cleaning.clean_text_columns(reviews, stops).collect()}
    assert got == {1: ("plot not good", "bad end"), 2: (None, ""), 3: ("", "x")}
    monkeypatch.setattr(cleaning, "MAX_STOP_WORDS", 2)
    with pytest.raises(ValueError, match="stop-word list"):
        cleaning.clean_text_columns(reviews, stops)


def test_read_csv_lenient(spark, tmp_path):
    from bookpulse.sources.schemas import BOOK_REVIEWS
    from bookpulse.sources.tables import read_csv_lenient

    # made-up rows for the test: columns out of order, a quoted multi-line
    # cell with doubled quotes, and a score that is not a number
    path = tmp_path / "reviews.csv"
    path.write_text(
        "text,score,review_id,Title\n"
        '"Line one\nline ""two""",4.0,1,A\n'
        "plain,not-a-number,2,B\n"
    )
    df = read_csv_lenient(spark, str(path), BOOK_REVIEWS)
    assert df.columns == ["review_id", "Title", "score", "text"]
    rows = {r.review_id: r for r in df.collect()}
    assert rows[1].text == 'Line one\nline "two"' and rows[1].score == 4.0
    assert rows[2].score is None and rows[2].Title == "B"
