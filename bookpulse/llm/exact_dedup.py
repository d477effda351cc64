"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A-Z.  Every text
has a 64-bit key.  A directory maps the key's leading bits to buckets: where a
bucket would hold more than its capacity, the directory doubles there, so the
bucket splits in two by the next bit.  Each bucket is a range of keys, and each
range has one task that owns it and writes its part of the index.

Copies are counted where they are read, by comparing their bytes, so the owner
of a bucket gets a short entry for each text and not the texts.  It settles which
row of a text stays.  Different texts under one key form a chain: they lie side
by side in the bucket, told apart by their SHA-256.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder, ascii_lower

#: The finest directory is this many times finer than the buckets needed on average.
SPARE_BITS = 4
#: Buckets grow with the table beyond this number, so the directory has at most
#: 2 * MOST_BUCKETS * 2 ** SPARE_BITS slots and can be sent to every task.
MOST_BUCKETS = 4096
#: Groups with more than this share of all rows are looked up apart; there are fewer than its inverse.
HOT_SHARE = 0.001


def bucket_directory(keys: DataFrame, n: int, capacity: int) -> tuple[DataFrame, int]:
    """(slot, bucket) for every used slot of the directory of ``n`` keys, and its depth in bits.

    ``keys`` has a column ``key``.  A bucket is named by its first slot; it
    covers all slots that share its leading bits.
    """
    capacity = max(capacity, math.ceil(n / MOST_BUCKETS))
    depth = max(0, math.ceil(math.log2(max(1, n / capacity)))) + SPARE_BITS
    slots = keys.groupBy(directory_slot("key", depth).alias("slot")).agg(
        F.approx_count_distinct("key").alias("held")
    )
    levels = slots.select(
        "slot", "held", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")
    ).withColumn("first", F.expr(f"shiftleft(shiftright(slot, {depth} - bits), {depth} - bits)"))
    fitting = (
        levels.groupBy("bits", "first")
        .agg(F.sum("held").alias("held"))
        .where((F.col("held") <= capacity) | (F.col("bits") == depth))
        .select("bits", "first")
    )
    directory = (
        levels.join(fitting, ["bits", "first"])
        .groupBy("slot")
        .agg(F.min_by("first", "bits").alias("bucket"))
    )
    return directory, depth


def directory_slot(key: str, depth: int):
    """The leading ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(F.col(key), 64 - depth) if depth else F.lit(0).cast("long")


def normalized_text():
    """What is compared of a row: its text with A-Z lower-cased, empty where null."""
    return ascii_lower(F.coalesce(F.col("text"), F.lit("")))


def copy_groups(docs: DataFrame, run: RunFolder, bucket_capacity: int = 100_000) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.  A
    null text counts as empty.  If the largest id occurs in several rows, one
    of them is kept; a null id is smaller than any other.  An empty table gives
    an empty result, and other columns are ignored.
    """
    text = normalized_text()
    rows = run.save(
        docs.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text")
        ).select("doc_id", "row", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")),
        "keys",
    )
    n = rows.count()
    directory, depth = bucket_directory(rows, n, bucket_capacity)
    # Copies meet in their own task first, so a group of any size reaches the
    # bucket as one row per task; grouping by the text itself compares bytes.
    entries = (
        docs.select(text.alias("text"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "group_size")
    )
    last = rows.groupBy("key", "text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last"))
    index = run.save(
        entries.unionByName(last, allowMissingColumns=True)
        .withColumn("slot", directory_slot("key", depth))
        .join(F.broadcast(directory), "slot")
        .repartitionByRange("bucket", "key")
        .groupBy("bucket", "key", "text_sha256")
        .agg(F.max("group_size").alias("group_size"), F.max("last").alias("last"))
        .sortWithinPartitions("bucket", "key", "text_sha256"),
        "index",
    )
    hot = F.col("group_size") > HOT_SHARE * n
    found = index.select("key", "text_sha256", "group_size", "last")
    large = F.broadcast(found.where(hot))
    at = ["key", "text_sha256"]
    looked_up = rows.join(large, at).unionByName(rows.join(large, at, "left_anti").join(found.where(~hot), at))
    return looked_up.select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )


def remove_copies(docs: DataFrame, run: RunFolder) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    Rows are matched by id and text, so different texts under one id all stay.
    """
    groups = run.save(copy_groups(docs, run), "groups")
    # a name that no column of docs has
    text = "_text".ljust(max(map(len, docs.columns)) + 1, "_")
    marked = docs.withColumn(text, F.sha2(normalized_text(), 256))
    # The ids are the hashed side of the join, so the texts are not sorted.
    kept = groups.where("kept").select(F.col("doc_id").alias(f"{text}id"), F.col("text_sha256").alias(f"{text}kept"))
    same = F.col("doc_id").eqNullSafe(F.col(f"{text}id")) & (F.col(text) == F.col(f"{text}kept"))
    out = marked.join(kept.hint("shuffle_hash"), same, "left_semi")
    repeats = groups.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n")).where("n > 1")
    if repeats.limit(1).count():
        out = out.dropDuplicates(["doc_id", text])
    return out.drop(text)
