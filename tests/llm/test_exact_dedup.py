import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from bookpulse.llm.exact_dedup import bucket_directory, copy_groups, directory_slot, remove_copies

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_groups_match_plain_comparison(spark, sf01, run):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    groups = defaultdict(list)
    texts = {r["doc_id"]: (r["text"] or "").translate(FOLD) for r in docs.collect()}
    for i, t in texts.items():
        groups[t].append(i)
    found = copy_groups(docs, run, bucket_capacity=20).collect()
    assert len(found) == len(texts)
    for r in found:
        same = groups[texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_directory_splits_only_full_buckets(spark):
    # half of the keys share their leading bits
    keys = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.shiftrightunsigned(F.xxhash64("id"), 4)).otherwise(F.xxhash64("id")).alias("key")
    )
    directory, depth = bucket_directory(keys, 4000, capacity=500)
    slots = directory.count()
    buckets = keys.join(directory, directory_slot("key", depth) == directory["slot"]).groupBy("bucket").count().collect()
    assert sum(r["count"] for r in buckets) == 4000
    assert len(buckets) < slots
    # the crowded sixteenth is split further than the rest
    assert all(r["count"] < 600 for r in buckets)
    crowded = [r for r in buckets if r["bucket"] >> (depth - 4) == 0]
    assert len(crowded) > 3 and len(buckets) - len(crowded) <= 15


def test_odd_rows(spark, odd_docs, run):
    found = copy_groups(odd_docs, run).collect()
    assert len(found) == odd_docs.count()
    same = [r for r in found if r["group_size"] == 5]
    assert len(same) == 5 and {r["keep_id"] for r in same} == {5} and sum(r["kept"] for r in same) == 1
    assert {r["keep_id"] for r in found if r["doc_id"] in (0, 1)} == {1}
    kept = remove_copies(odd_docs, run)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({(r["text"] or "").translate(FOLD) for r in odd_docs.collect()})
    assert copy_groups(odd_docs.limit(0), run).count() == 0
    assert remove_copies(odd_docs.limit(0), run).count() == 0


def test_repeated_row_is_kept_once(spark, run):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(r["text"] for r in remove_copies(docs, run).collect()) == ["a", "b"]


def test_different_texts_under_one_id_all_stay(spark, run):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (1, "B"), (2, "a"), (1, "c")], "doc_id long, text string")
    kept = [(r["doc_id"], r["text"].lower()) for r in remove_copies(docs, run).collect()]
    assert sorted(kept) == [(1, "b"), (1, "c"), (2, "a")]


def test_columns_with_clashing_names_stay(spark, run):
    rows = [(1, "a", "mine", "x"), (2, "A", "yours", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string, _kept_text string")
    assert [tuple(r) for r in remove_copies(docs, run).collect()] == rows[1:]


def test_large_and_small_groups_are_looked_up(spark, run):
    # a third of all rows are copies of one text, and most other groups are too small to be hot
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.floor(F.col("id") / 6).cast("string")).alias("text")
    )
    found = copy_groups(docs, run)
    assert found.count() == 6000
    assert found.where("kept").count() == 1001
    hot = found.where("doc_id % 3 = 0").select("keep_id", "group_size").distinct().collect()
    assert [tuple(r) for r in hot] == [(5997, 2000)]
    assert found.where("doc_id % 3 <> 0 AND (group_size <> 4 OR keep_id <> floor(doc_id / 6) * 6 + 5)").count() == 0
