"""Removing passages that occur more than once, by suffix arrays over shards of the corpus.

A passage is a string of ``WINDOW`` bytes.  Every place where one starts
belongs to an anchor, the least hash among the short strings inside the
passage; equal passages have equal anchors.  Neighbouring places with the same
anchor make a stretch of text.  Stretches whose anchor occurs once hold nothing
repeated, and equal stretches are repeated whole.  What is left, different
stretches with a common anchor, is dealt out in shards by anchor.  Each shard
is sorted by a suffix array, and a passage is repeated where the common prefix
with its neighbour in the array is long enough.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder
from bookpulse.llm.suffix_array import common_prefixes, suffix_array

WINDOW = 200
#: Bytes of the short strings among which anchors are chosen.
GRAM = 32
#: Places looked at together; a place has to fit beside its hash into 64 bits.
PIECE = (1 << 20) - WINDOW
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15 | 1


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, and a number for each byte."""
    n = PIECE + WINDOW
    powers, inverse = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    values = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
    return np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64), values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on."""
    powers, inverse, values = _powers()
    sums = np.append(np.uint64(0), np.cumsum(values[data] * powers[: len(data)], dtype=np.uint64))
    found = (sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1]
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def stretches(data: bytes) -> list[tuple[int, int, int]]:
    """(first, last, anchor): passages start at ``first`` to ``last`` and share the anchor.

    Every place where a passage starts is in exactly one stretch.
    """
    raw, found = np.frombuffer(data, np.uint8), []
    for at in range(0, len(data) - WINDOW + 1, PIECE):
        hashes = gram_hashes(raw[at : at + PIECE + WINDOW - 1])
        places = np.arange(len(hashes), dtype=np.uint64)
        # of equal hashes in a passage the last one is the anchor
        least = (hashes & ~_PLACE) | (_PLACE - places)
        width, span = 1, WINDOW - GRAM + 1
        while width * 2 <= span:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < span:
            least = np.minimum(least[: width - span], least[span - width :])
        anchor = (_PLACE - (least & _PLACE)).astype(np.int64)
        starts = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
        ends = np.append(starts[1:], len(anchor)) - 1
        keys = hashes[anchor[starts]].view(np.int64)
        found += zip((starts + at).tolist(), (ends + at).tolist(), keys.tolist())
    return found


def text_key(text):
    """What stands for a text where only its stretches are moved: a hash and the length."""
    return F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes"))


def find_stretches(docs: DataFrame) -> DataFrame:
    """One row for each stretch of each text: ``key``, ``first``, ``last``, ``anchor``, ``content``."""

    def find(batches):
        for batch in batches:
            rows = []
            for h, n, text in zip(batch["hash"], batch["bytes"], batch["text"]):
                data = text.encode()
                for first, last, anchor in stretches(data):
                    content = xxhash.xxh3_64_intdigest(data[first : last + WINDOW])
                    rows.append((h, n, first, last, anchor, content))
            table = pd.DataFrame(rows, columns=["hash", "bytes", "first", "last", "anchor", "content"])
            yield table.astype({"content": "uint64"}).astype({"content": "int64"})

    texts = docs.where(F.octet_length("text") >= WINDOW).select(text_key(F.col("text")).alias("key"), "text")
    found = texts.select("key.*", "text").mapInPandas(
        find, "hash long, bytes int, first int, last int, anchor long, content long"
    )
    return found.select(F.struct("hash", "bytes").alias("key"), "first", "last", "anchor", "content")


def mark_stretches(found: DataFrame, run: RunFolder) -> DataFrame:
    """The stretches whose anchor occurs again, with what is known of them.

    ``repeated``: an equal stretch exists, so all of it is repeated.
    ``compare``: different stretches share the anchor, and this one stands for
    all equal ones in the comparison.
    """
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")
    )
    shared = run.save(found.join(anchors.where("n > 1").select("anchor", "mixed"), "anchor"), "shared")
    alike = shared.where("mixed").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("one")
    )
    compared = shared.where("mixed").join(alike, ["anchor", "content"])
    return compared.select(
        "key",
        F.struct(
            "first", "last", "anchor", "content",
            (F.col("n") > 1).alias("repeated"),
            (F.struct("key", "first") == F.col("one")).alias("compare"),
        ).alias("stretch"),
    ).union(
        shared.where("NOT mixed").select(
            "key",
            F.struct("first", "last", "anchor", "content", F.lit(True).alias("repeated"), F.lit(False).alias("compare")),
        )
    )


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each stretch's text the places where a passage starts that also starts in another place."""
    if not texts:
        return []
    joined = b"\0".join(texts)
    sizes = np.array([len(t) for t in texts])
    offsets = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(np.frombuffer(joined, np.uint8), 256)
    begins = np.zeros(len(joined), bool)
    for offset, size in zip(offsets, sizes):
        begins[offset : offset + size - WINDOW + 1] = True
    order = order[begins[order]]
    same = common_prefixes(joined, order, WINDOW) >= WINDOW
    again = np.zeros(len(joined), bool)
    again[order[same | np.append(same[1:], False)]] = True
    return [np.flatnonzero(again[o : o + s]) for o, s in zip(offsets, sizes)]


def compare_stretches(stretches: DataFrame, run: RunFolder, shard_rows: int = 4000) -> DataFrame:
    """``anchor``, ``content`` and ``starts`` of the stretches (with their ``text``) that hold repeated passages.

    Anchors are dealt out to shards of about ``shard_rows`` stretches.  An
    anchor with more than a shard's worth would not fit into one task; its
    passages are told apart by their hashes, counted over all tasks.
    """
    shards = stretches.count() // shard_rows + 1
    counts = stretches.groupBy("anchor").agg(F.count("*").alias("n"))
    crowded = run.save(counts.where(F.col("n") > shard_rows).select("anchor"), "crowded")

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        starts = [s.tolist() for s in repeated_starts(list(rows["text"]))]
        return rows[["anchor", "content"]].assign(starts=starts)

    sorted_ = (
        stretches.join(crowded, "anchor", "left_anti")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .applyInPandas(sort, "anchor long, content long, starts array<int>")
        .where("size(starts) > 0")
    )
    if not crowded.limit(1).count():
        return sorted_
    passages = stretches.join(crowded, "anchor").select(
        "anchor", "content", "text", F.explode(F.sequence(F.lit(0), F.octet_length("text") - WINDOW)).alias("start")
    )
    passages = passages.select(
        "anchor", "content", "start", F.md5(F.substring("text", F.col("start") + 1, F.lit(WINDOW))).alias("passage")
    )
    again = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    counted = passages.join(again, "passage").groupBy("anchor", "content").agg(F.collect_list("start").alias("starts"))
    return sorted_.union(counted)


def cut(data: bytes, starts: np.ndarray) -> tuple[int, int, str]:
    """Removed bytes, maximal removed runs, and the SHA-256 of what stays."""
    if not len(starts):
        return 0, 0, hashlib.sha256(data).hexdigest()
    change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + WINDOW, minlength=len(data) + 1)
    gone = np.cumsum(change)[: len(data)] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()


RESULT = "n_removed long, n_spans long, kept_sha256 string"


def remove_repeated(docs: DataFrame, run: RunFolder) -> DataFrame:
    """What is left of each ``text`` without the bytes of passages that also start elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed) and ``kept_sha256`` for every row.  Passages are judged on the
    input, in the same text or another, and never cross texts.  A null text is
    empty; repeated rows repeat all of their passages; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marks = mark_stretches(run.save(find_stretches(texts), "stretches"), run)
    by_text = marks.groupBy("key").agg(F.collect_set("stretch").alias("stretches"))
    by_text = by_text.select("key.*", "stretches").hint("shuffle_hash")
    keyed = texts.withColumn("key", text_key(F.col("text"))).select("doc_id", "text", "key.*")

    @F.pandas_udf(f"{RESULT}, starts array<int>, open array<struct<first: int, anchor: long, content: long, text: binary, waits: boolean>>")
    def settle(texts: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        """Finish texts whose repeats are known; give out what has to be compared."""
        rows = []
        for text, marked in zip(texts, stretches):
            data, marked = text.encode(), marked if marked is not None else ()
            known = [np.arange(m["first"], m["last"] + 1) for m in marked if m["repeated"]]
            known = np.concatenate(known) if known else np.empty(0, np.int64)
            opened = [
                {
                    "first": m["first"], "anchor": m["anchor"], "content": m["content"], "waits": not m["repeated"],
                    "text": data[m["first"] : m["last"] + WINDOW] if m["compare"] else None,
                }
                for m in marked if m["compare"] or not m["repeated"]
            ]
            waits = any(o["waits"] for o in opened)
            rows.append((*((None,) * 3 if waits else cut(data, known)), known.tolist() if waits else None, opened))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256", "starts", "open"])

    joined = keyed.join(by_text, ["hash", "bytes"], "left")
    settled = joined.select(
        "doc_id", "bytes", F.monotonically_increasing_id().alias("row"), "text", settle("text", "stretches").alias("s")
    )
    waiting = F.col("s.starts").isNotNull()
    settled = run.save(
        settled.select("doc_id", "bytes", "row", "s.*", F.when(waiting, F.col("text")).alias("text")), "settled"
    )
    opened = settled.select("row", F.explode("open").alias("o")).select("row", "o.*")
    different = opened.where("text IS NOT NULL").dropDuplicates(["anchor", "content"])
    found = run.save(compare_stretches(run.save(different.select("anchor", "content", "text"), "compare"), run), "found")
    more = (
        opened.where("waits")
        .select("row", "first", "anchor", "content")
        .join(found, ["anchor", "content"])
        .groupBy("row")
        .agg(F.flatten(F.collect_list(F.expr("transform(starts, s -> s + first)"))).alias("more"))
    )

    @F.pandas_udf(RESULT)
    def finish(texts: pd.Series, starts: pd.Series, more: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, starts, more):
            parts = [np.asarray(x, np.int64) for x in (a, b) if x is not None and len(x)]
            rows.append(cut(text.encode(), np.concatenate(parts) if parts else np.empty(0, np.int64)))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    columns = ["doc_id", F.col("bytes").cast("long").alias("n_bytes")]
    late = settled.where("starts IS NOT NULL").join(more, "row", "left")
    late = late.select(*columns, finish("text", "starts", "more").alias("r")).select("doc_id", "n_bytes", "r.*")
    return settled.where("starts IS NULL").select(*columns, "n_removed", "n_spans", "kept_sha256").union(late)
