import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bookpulse.llm.mixing import DIMENSIONS, WIDTH, describe, directions, learn_topics, mix, rake, sample_mix, tempered_targets


def test_raked_weights_meet_all_targets(spark, sf01, run):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = mix(docs, run, temperature=0.5, keep_share=0.4).cache()
    assert rows.count() == docs.count()
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"), F.max("weight").alias("weight"))
    for name, target in tempered_targets(cells, 0.5).items():
        held = cells.groupBy(name).agg(F.sum("weight").alias("held"))
        for r in held.join(target, name).collect():
            assert r["held"] == pytest.approx(r["target"], rel=0.02)
    kept = rows.agg(F.sum(F.col("n_tokens") * F.col("probability")) / F.sum("n_tokens")).first()[0]
    assert kept == pytest.approx(0.4, abs=0.01)
    sampled = rows.where("sampled").agg(F.sum("n_tokens")).first()[0] / rows.agg(F.sum("n_tokens")).first()[0]
    assert sampled == pytest.approx(0.4, abs=0.06)


def test_topics_follow_content_and_reach_their_targets(spark, run):
    # made-up texts of three subjects that hold 60, 30 and 10 percent of the corpus
    random = np.random.default_rng(4)
    subjects = random.choice(3, 1200, p=[0.6, 0.3, 0.1])
    words = [[f"common{k}" for k in random.integers(0, 20, 40)] + [f"s{s}w{k}" for k in random.integers(0, 60, 40)] for s in subjects]
    docs = spark.createDataFrame([(i, " ".join(w), "en", "web") for i, w in enumerate(words)], "doc_id long, text string, lang string, source string")
    rows = pd.DataFrame([r.asDict() for r in mix(docs, run, temperature=0.5).collect()])
    rows["subject"] = subjects[rows["doc_id"]]
    assert rows.groupby("topic")["subject"].agg(lambda s: s.value_counts(normalize=True).iloc[0]).min() > 0.95
    rate = rows.groupby("subject")["probability"].mean()
    assert rate[2] > 1.3 * rate[0]


def test_topics_are_learned_from_every_document(spark, run):
    # made-up texts: 40 documents with words of their own among 8,000 others
    texts = [" ".join(f"common{(i + k) % 30}" for k in range(20)) for i in range(8000)]
    texts += [" ".join(f"rare{(i + k) % 25}" for k in range(20)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.select("*", F.lit("en").alias("lang"), F.lit("web").alias("source")).repartition(5)
    described = describe(docs, run).toPandas()
    words = spark.read.parquet(f"{run.path}/words")
    rarity, centres = learn_topics(words)["en"]
    rows = words.toPandas()
    holders = np.bincount(np.frombuffer(b"".join(rows["places"]), np.int16), minlength=WIDTH)
    assert rarity == pytest.approx(np.log((1 + len(texts)) / (1 + holders)) + 0.01, rel=1e-5)
    topic = rows["doc_id"].map(described.set_index("doc_id")["topic"])
    for k, centre in enumerate(centres):
        mean = directions(rows[topic == f"en {k}"], rarity).mean(axis=0)
        assert centre @ mean / np.linalg.norm(mean) > 0.999


def test_given_targets(spark, run):
    cells = spark.createDataFrame(
        [("a", "x", 90), ("a", "y", 10), ("b", "x", 5), ("b", "y", 5)], "source string, lang string, tokens long"
    )
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, target double"),
        "lang": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "lang string, target double"),
    }
    found = {(r["source"], r["lang"]): r["weight"] for r in rake(cells, targets, run, tolerance=1e-6, rounds=60).collect()}
    assert found["a", "x"] + found["a", "y"] == pytest.approx(0.5, abs=1e-4)
    assert found["a", "x"] + found["b", "x"] == pytest.approx(0.3, abs=1e-4)
    # raking keeps the odds ratio of the cells
    ratio = found["a", "x"] * found["b", "y"] / (found["a", "y"] * found["b", "x"])
    assert ratio == pytest.approx(9, rel=1e-3)


def test_odd_rows(spark, odd_docs, run):
    rows = mix(odd_docs, run).collect()
    assert len(rows) == odd_docs.count()
    assert {r["source"] for r in rows} == {"(none)", "s"}
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert sample_mix(odd_docs, run).columns == odd_docs.columns
    assert mix(odd_docs.limit(0), run).count() == 0
    assert mix(odd_docs.select("doc_id", F.lit(None).cast("string").alias("text"), "lang", "source"), run).count() == len(rows)
