"""Jobs on the test folders: reference SQL, laws, restarts and plans."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bookpulse.plans import jobs
from bookpulse.plans.reference_sql import reference_sql
from bookpulse.sources.tables import table_path
from bookpulse.streaming.ingest import stream_current_reviews
from compare import duck_connection, mismatches


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf01, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf01).collect()]
    want = duck_connection(sf01).sql(reference_sql()[name]).fetchall()
    assert mismatches(got, want) == []


def test_analyze_keeps_rows_and_laws(spark, sf001):
    mapped = jobs.normalize_genres(spark, sf001)
    analyzed = jobs.analyze_reviews(spark, sf001)
    assert analyzed.count() == mapped.count()
    assert analyzed.filter(F.col("unique_words") > F.col("review_length")).count() == 0
    for a in ["aspect_plot", "aspect_style", "aspect_pacing"]:
        assert analyzed.filter((F.col(a) < 0) | (F.col(a) > 1)).count() == 0
    norms = analyzed.filter(F.col("text_embedding").isNotNull()).select(
        F.aggregate("text_embedding", F.lit(0.0), lambda acc, x: acc + x * x).alias("n2")
    )
    assert norms.filter((F.abs(F.col("n2") - 1) > 1e-5) & (F.col("n2") != 0)).count() == 0


def test_marts_laws(spark, sf001):
    marts = jobs.build_marts(spark, sf001)
    bad = marts.filter(
        (F.col("satisfaction_rate") < 0)
        | (F.col("satisfaction_rate") > F.col("polarization"))
        | (F.col("polarization") > 1)
        | (F.col("reviews") < 20)
    )
    assert bad.count() == 0
    assert marts.count() > 0


def test_incremental_refresh_equals_full_build(spark, sf001):
    full = [tuple(r) for r in jobs.build_marts(spark, sf001).collect()]
    inc = [tuple(r) for r in jobs.refresh_marts_incremental(spark, sf001).collect()]
    assert mismatches(inc, full) == []


def test_streamed_author_mart_equals_batch(spark, sf001):
    batch = [tuple(r) for r in jobs.author_metrics(spark, sf001).collect()]
    streamed = [tuple(r) for r in jobs.stream_author_metrics(spark, sf001).collect()]
    assert mismatches(streamed, batch) == []


def test_stream_restart_neither_loses_nor_doubles(spark, sf001, tmp_path):
    feed_dir = tmp_path / "feed"
    feed = spark.read.parquet(table_path(sf001, "book_reviews"))
    # deliver the feed as four files in a shuffled order
    parts = feed.withColumn("_p", F.pmod(F.xxhash64("review_id", "loaded_at"), F.lit(4)))
    for p in [2, 0]:
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(str(feed_dir / f"part{p}"))
        for f in os.listdir(feed_dir / f"part{p}"):
            if f.endswith(".parquet"):
                shutil.copy(feed_dir / f"part{p}" / f, feed_dir / f"p{p}-{f}")
    work = str(tmp_path / "work")
    first = stream_current_reviews(spark, str(feed_dir), work, max_files_per_trigger=1)
    assert first.count() > 0
    for p in [3, 1]:
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(str(feed_dir / f"part{p}"))
        for f in os.listdir(feed_dir / f"part{p}"):
            if f.endswith(".parquet"):
                shutil.copy(feed_dir / f"part{p}" / f, feed_dir / f"p{p}-{f}")
    after = [tuple(r) for r in stream_current_reviews(spark, str(feed_dir), work, max_files_per_trigger=1).collect()]
    want = [tuple(r) for r in jobs.stream_ingest_reviews(spark, sf001).collect()]
    assert mismatches(after, want) == []


def test_run_enrichment_resumes_after_a_stop(spark, sf001, tmp_path, monkeypatch):
    from bookpulse.plans import pipeline

    whole = [tuple(r) for r in jobs.run_enrichment(spark, sf001).collect()]
    for name in os.listdir(sf001):  # the same tables in a folder without any finished stage
        os.symlink(os.path.join(sf001, name), tmp_path / name)
    write, written = pipeline.write_complete, []

    def stops(at):
        def write_or_stop(spark_, df, path):
            if len(written) == at:
                os.makedirs(path.removeprefix("file:") + ".state", exist_ok=True)  # stopped inside the marker
                raise KeyboardInterrupt
            written.append(os.path.basename(path))
            write(spark_, df, path)

        return write_or_stop

    for at in (1, 3, 5):
        monkeypatch.setattr(pipeline, "write_complete", stops(at))
        with pytest.raises(KeyboardInterrupt):
            jobs.run_enrichment(spark, str(tmp_path))
    monkeypatch.setattr(pipeline, "write_complete", stops(-1))
    assert mismatches([tuple(r) for r in jobs.run_enrichment(spark, str(tmp_path)).collect()], whole) == []
    assert len(written) == len(set(written)) and written[:2] == ["ingested_reviews", "unusable_times"]


def test_dashboard_questions_read_published_marts(spark, sf001, monkeypatch):
    from bookpulse.plans import pipeline

    published = jobs.build_marts(spark, sf001).count()

    def refuse(spark_, data_dir, name):
        raise AssertionError(f"{name} was read")

    monkeypatch.setattr(pipeline, "read_table", refuse)
    assert jobs.aspect_profile(spark, sf001).count() == 3 * published
    for question in (jobs.top_entities, jobs.author_dashboard, jobs.promoters, jobs.detractors, jobs.reviews_by_author):
        question(spark, sf001).collect()


def test_classifier_quality(spark, sf01):
    out = jobs.train_rating_classifier(spark, sf01).toPandas()
    assert (out["review_id"] % 5 == 0).all()
    labels = out["label"].to_numpy().astype(int)
    probs = out["probability"].to_numpy()
    order = np.argsort(probs)
    ranks = np.empty(len(probs))
    ranks[order] = np.arange(1, len(probs) + 1)
    pos = labels.sum()
    auc = (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(labels) - pos))
    assert auc >= 0.80
    accuracy = (out["predicted"] == out["label"]).mean()
    assert accuracy >= max(labels.mean(), 1 - labels.mean())


def test_approx_distinct_reviewers_error(spark, sf01):
    approx = {r.Id: r.reviewers for r in jobs.approx_distinct_reviewers(spark, sf01).collect()}
    cur = spark.read.parquet(table_path(sf01, "book_reviews"))
    exact = {r.Id: r.n for r in cur.groupBy("Id").agg(F.count_distinct("User_id").alias("n")).collect()}
    errs = [abs(approx[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errs) <= 0.10 and np.mean(np.array(errs) <= 0.05) >= 0.99


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_product(spark, sf001):
    for name in ["author_metrics", "nearest_anchor", "search_ip", "coverage_counts", "recovery_report"]:
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_scans_are_pruned(spark, sf001):
    plan = plan_text(jobs.rating_label(spark, sf001))
    assert "ReadSchema: struct<review_id:bigint,score:double,loaded_at:timestamp>" in plan


def _folders(data_root):
    names = ["sf0.001", "sf0.01", "odd"]
    return [os.path.join(data_root, n) for n in names if os.path.isdir(os.path.join(data_root, n))]


def test_length_quantiles_within_rank_window(spark, sf01):
    got = {r.categories_clean: (r.p50, r.p90, r.p99) for r in jobs.approx_text_length_quantiles(spark, sf01).collect()}
    analyzed = jobs.analyze_reviews(spark, sf01).select("review_id", "categories_clean").distinct()
    texts = spark.read.parquet(table_path(sf01, "book_reviews"))
    current = texts.withColumn(
        "_n", F.row_number().over(Window.partitionBy("review_id").orderBy(F.col("loaded_at").desc()))
    ).filter("_n = 1")
    lengths = (
        analyzed.join(current.filter(F.col("text").isNotNull()).select("review_id", F.length("text").alias("n")), "review_id")
        .groupBy("categories_clean")
        .agg(F.sort_array(F.collect_list("n")).alias("ns"))
        .collect()
    )
    assert {r.categories_clean for r in lengths} == set(got)
    for r in lengths:
        n = len(r.ns)
        for q, value in zip((0.5, 0.9, 0.99), got[r.categories_clean]):
            target = int(np.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(r.ns) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_upsert_keeps_a_second_load_of_the_same_day(spark, tmp_path):
    from bookpulse.plans.upsert import UPSERT_COLUMNS, DailyUpsert

    def load(*rows):
        rows = [(i, "E", "T", "U", score, None, None, f"2024-05-{at}") for i, score, at in rows]
        kinds = "review_id long, Id string, Title string, User_id string, score double, summary string, text string"
        frame = spark.createDataFrame(rows, f"{kinds}, loaded_at string")
        return frame.withColumn("loaded_at", F.to_timestamp("loaded_at")).select(*UPSERT_COLUMNS)

    def table():
        return {r.review_id: (r.score, r.versions) for r in DailyUpsert(spark, str(tmp_path)).run(feed).collect()}

    feed = load((1, 5.0, "01 08:00:00"))
    assert table() == {1: (5.0, 1)}
    feed = load((2, 3.0, "01 20:00:00"), (1, 4.0, "01 21:00:00"))
    assert table() == {1: (4.0, 2), 2: (3.0, 1)}
    assert table() == {1: (4.0, 2), 2: (3.0, 1)}
    feed = load((1, 4.0, "01 21:00:00"), (3, 1.0, "02 00:00:00"))
    assert table() == {1: (4.0, 2), 2: (3.0, 1), 3: (1.0, 1)}
    feed = load((4, 2.0, "01 09:00:00"), (1, 9.0, "01 07:00:00"))  # a late file of an earlier day
    assert table() == {1: (4.0, 3), 2: (3.0, 1), 3: (1.0, 1), 4: (2.0, 1)}


def test_a_review_arrives_once_however_often_its_day_is_corrected(spark):
    from bookpulse.streaming.daily import day_counts

    rows = [("2024-05-10", 1, "2024-05-11"), ("2024-05-02", 1, "2024-05-20"), ("2024-05-02", 2, "2024-05-20")]
    pairs = spark.createDataFrame(rows, "day string, review_id long, arrival string")
    pairs = pairs.select(F.to_date("day").alias("day"), "review_id", F.to_timestamp("arrival").alias("arrival"))
    found = {r["day"]: (r["reviews"], r["late_reviews"]) for r in day_counts(pairs).collect()}
    assert found == {"2024-05-10": (1, 0), "2024-05-02": (0, 2)}
    # the same review delivered in time for another day first
    earlier = pairs.where("day = '2024-05-10'").withColumn("arrival", F.to_timestamp(F.lit("2024-05-03")))
    found = {r["day"]: (r["reviews"], r["late_reviews"]) for r in day_counts(pairs.union(earlier)).collect()}
    assert found == {"2024-05-10": (1, 0), "2024-05-02": (1, 1)}


def test_streams_keep_no_rows_in_their_state(spark, sf001, tmp_path):
    from bookpulse.streaming.daily import daily_review_counts

    source = table_path(sf001, "book_reviews")
    for name, run in (("current", stream_current_reviews), ("daily", daily_review_counts)):
        folder = tmp_path / name
        first = sorted(map(str, run(spark, source, str(folder)).collect()))
        assert first and not (folder / "_progress" / "state").exists()
        assert sorted(map(str, run(spark, source, str(folder)).collect())) == first
