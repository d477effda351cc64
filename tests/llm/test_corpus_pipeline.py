import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from bookpulse.llm import mixing
from bookpulse.llm.common import read


def test_documents_stay_where_none_says_its_language(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    labelled = corpus_pipeline.identify_language(spark, odd_docs, "")
    texts = sorted(r["text"] for r in kept.collect())
    assert texts == sorted(r["text"] for r in labelled.collect())
    assert "Same text here" in texts and "42 !! 17" not in texts


def test_missing_languages_are_filled_in(spark, sf01):
    docs = read(spark, sf01, "documents").where("lang IS NOT NULL")
    unsaid = docs.withColumn("lang", F.when(F.pmod("doc_id", F.lit(4)) > 0, F.col("lang")))
    said = docs.select("doc_id", F.col("lang").alias("said"))
    found = corpus_pipeline.identify_language(spark, unsaid, "").join(said, "doc_id")
    assert found.where("lang IS NULL").count() == 0
    assert found.where("lang <> said").count() <= 0.02 * found.count()


def test_all_stages(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in read(spark, sf001, "documents").collect()}
    rows = corpus_pipeline.run(spark, sf001).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept and kept <= set(docs)
    assert len({(docs[i] or "").lower() for i in kept}) == len(kept)
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for found in places.values():
        ends = [0]
        for offset, length in sorted(found):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_mixing_learns_topics_from_all_documents(spark, monkeypatch):
    learned, learn = [], mixing.learn_topics
    monkeypatch.setattr(mixing, "learn_topics", lambda docs: learned.append(learn(docs)) or learned[-1])
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('word', id % 7, ' text') AS text", "'en' AS lang", "'web' AS source")
    assert 0 < corpus_pipeline.mix_sources(spark, docs, "").count() < 5000
    # words that no document holds are as rare as the number of documents allows
    assert abs(learned[0]["en"][0].max() - np.log(5001) - 0.01) < 1e-4
