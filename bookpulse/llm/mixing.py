"""Mixing sources to target weights by iterative proportional fitting.

The corpus is counted in tokens per cell of source, language and topic.  The
cells' weights are raked: scaled to the targets of one dimension after the
other, again and again, until all of them hold.  Documents are then sampled
with probabilities proportional to their cell's weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder, with_ids

DIMENSIONS = ("source", "lang", "topic")
#: Stands for a null source or language.
NONE = "(none)"
#: Cells in each partition while they are raked.
CELLS_TOGETHER = 200_000
#: Hashed word frequencies that describe a text's content.
WIDTH = 1024
#: Topics of a language, and how many searches for them run side by side.
TOPICS = 4
STARTS = 4
#: Documents whose directions a task holds at once.
ROWS_TOGETHER = 2000
#: Sums over documents are added up in whole steps of this size, so their order doesn't matter.
STEP = 2.0**-20


def word_frequencies(text: str | None) -> tuple[int, bytes, bytes]:
    """The number of words, which of ``WIDTH`` hashes they fall on, and how often on each; see :func:`unpack`."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    found = np.bincount(hashes % WIDTH, minlength=WIDTH)
    places = np.flatnonzero(found)
    return len(words), places.astype(np.int16).tobytes(), found[places].astype(np.float32).tobytes()


def unpack(places: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and their frequencies, of one document or of several joined."""
    return np.frombuffer(places, np.int16), np.frombuffer(counts, np.float32)


def directions(docs: pd.DataFrame, rarity: np.ndarray) -> np.ndarray:
    """A row of length 1 for each document with words, in which rare words count more and repeats less."""
    rows = np.zeros((len(docs), WIDTH), np.float32)
    row = np.repeat(np.arange(len(docs)), docs["places"].map(len) // 2)
    places, counts = unpack(b"".join(docs["places"]), b"".join(docs["counts"]))
    rows[row, places] = np.sqrt(counts)
    rows *= rarity
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_language(batches: Iterator[pd.DataFrame], rarity: dict[str, np.ndarray]) -> Iterator[tuple]:
    """Some documents of one language at a time: the language, their rows and their directions."""
    for batch in batches:
        for lang, docs in batch.groupby("lang"):
            for at in range(0, len(docs), ROWS_TOGETHER):
                part = docs.iloc[at : at + ROWS_TOGETHER]
                yield lang, part, directions(part, rarity[lang])


def word_rarity(words: DataFrame) -> dict[str, np.ndarray]:
    """For each language how rare the words of each hash are among all of its documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, docs in batch.groupby("lang"):
                places = np.frombuffer(b"".join(docs["places"]), np.int16)
                held = np.append(np.bincount(places, minlength=WIDTH), len(docs))
                found[lang] = found.get(lang, 0) + held
        for lang, held in found.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(WIDTH + 1), "n": held})

    counted = words.select("lang", "places").mapInPandas(count, "lang string, place int, n long")
    counts: dict[str, np.ndarray] = {}
    for r in counted.groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(r["lang"], np.zeros(WIDTH + 1))[r["place"]] = r["n"]
    return {lang: (np.log((1 + n[-1]) / (1 + n[:-1])) + 0.01).astype(np.float32) for lang, n in counts.items()}


def draw_centres(words: DataFrame, rarity: dict, centres: dict[str, list[np.ndarray]], turn: int) -> DataFrame:
    """One more centre for each language and start: a document, likelier the farther it is from those before."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, docs, rows in by_language(batches, rarity):
            for start, known in enumerate(centres[lang]):
                far = 1 - (rows @ known.T).max(axis=1, initial=0)
                ids = docs["draw"].to_numpy().astype(np.uint64) + np.uint64(turn * STARTS + start)
                luck = (pd.util.hash_array(ids) + 1.0) / 2.0**64
                wait = np.where(far > 1e-5, -np.log(luck) / np.maximum(far, 1e-5), np.inf)
                first = wait.argmin()
                if np.isfinite(wait[first]):
                    yield pd.DataFrame({"lang": [lang], "start": start, "wait": wait[first], "centre": [rows[first]]})

    drawn = words.mapInPandas(draw, "lang string, start int, wait double, centre array<float>")
    return drawn.groupBy("lang", "start").agg(F.min_by("centre", "wait").alias("centre"))


def sum_topics(words: DataFrame, rarity: dict, centres: dict[str, list[np.ndarray]]) -> DataFrame:
    """``sums`` over the documents nearest to each centre: their number, their closeness and their directions."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for lang, _, rows in by_language(batches, rarity):
            for start, known in enumerate(centres[lang]):
                near = rows @ known.T
                member = (near.argmax(axis=1)[:, None] == np.arange(len(known))).astype(np.float32)
                found = np.column_stack([member.sum(axis=0), (near * member).sum(axis=0), member.T @ rows])
                sums[lang, start] = sums.get((lang, start), 0.0) + found.astype(np.float64)
        for (lang, start), found in sums.items():
            steps = np.rint(found / STEP).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "start": start, "centre": np.arange(len(steps)), "sums": list(steps)})

    def total(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, np.sum(parts["sums"].to_numpy(), axis=0))], columns=["lang", "start", "centre", "sums"])

    schema = "lang string, start int, centre int, sums array<long>"
    return words.mapInPandas(add, schema).groupBy("lang", "start", "centre").applyInPandas(total, schema)


def learn_topics(words: DataFrame, turns: int = 30, gain: float = 1e-3) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each value of ``lang`` the words' rarity and the topics' centres, the largest topic first.

    Spherical k-means over all documents (``lang``, ``places``, ``counts``,
    ``draw``).  Only sums for each centre leave the tasks.  Centres move until
    no start's closeness grows by more than the share ``gain``; the start with
    the greatest closeness counts.
    """
    rarity = word_rarity(words)
    centres = {lang: [np.empty((0, WIDTH), np.float32)] * STARTS for lang in rarity}
    for turn in range(TOPICS if rarity else 0):
        for r in draw_centres(words, rarity, centres, turn).collect():
            known = centres[r["lang"]]
            known[r["start"]] = np.vstack([known[r["start"]], np.array(r["centre"], np.float32)])
    held = {lang: [np.zeros(len(c)) for c in starts] for lang, starts in centres.items()}
    close = {lang: np.zeros(STARTS) for lang in centres}
    for _ in range(turns if rarity else 0):
        before, close = close, {lang: np.zeros(STARTS) for lang in centres}
        for r in sum_topics(words, rarity, centres).collect():
            lang, start, centre = r["lang"], r["start"], r["centre"]
            n, closeness, *sums = np.array(r["sums"]) * STEP
            held[lang][start][centre] = n
            close[lang][start] += closeness
            if n:
                centres[lang][start][centre] = sums / np.linalg.norm(sums)
        if all((close[lang] <= before[lang] * (1 + gain)).all() for lang in close):
            break
    best = {lang: int(close[lang].argmax()) for lang in centres}
    return {lang: (rarity[lang], centres[lang][k][np.argsort(-held[lang][k], kind="stable")]) for lang, k in best.items()}


def describe(docs: DataFrame, run: RunFolder) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens`` (words) of every row.

    Where ``docs`` has no ``topic``, the documents of each language are parted
    by content: into clusters of similar vocabulary, as large as they come.
    """

    @F.pandas_udf("n_tokens long, places binary, counts binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(word_frequencies, texts), columns=["n_tokens", "places", "counts"])

    named = [F.coalesce(F.col(c).cast("string"), F.lit(NONE)).alias(c) for c in DIMENSIONS if c in docs.columns]
    counted = docs.select("doc_id", *named, F.xxhash64("doc_id", "text").alias("draw"), count("text").alias("w"))
    words = run.save(counted.select("*", "w.*").drop("w"), "words")
    if "topic" in docs.columns:
        return words.select("doc_id", *DIMENSIONS, "n_tokens")
    topics = learn_topics(words.where("n_tokens > 0").select("lang", "places", "counts", "draw"))

    @F.pandas_udf("string")
    def nearest(languages: pd.Series, places: pd.Series, counts: pd.Series) -> pd.Series:
        found = []
        for lang, *packed in zip(languages, places, counts):
            topic, (at, n) = 0, unpack(*packed)
            if len(at):
                rarity, centres = topics[lang]
                topic = int((centres[:, at] @ (np.sqrt(n) * rarity[at])).argmax())
            found.append(f"{lang} {topic}")
        return pd.Series(found, dtype=object)

    return words.select("doc_id", "source", "lang", nearest("lang", "places", "counts").alias("topic"), "n_tokens")


def tempered_targets(cells: DataFrame, temperature: float) -> dict[str, DataFrame]:
    """Target shares per dimension: natural token shares to the power ``temperature``, scaled to 1.

    Topics share out the target of their language, so both can hold together.
    """

    def tempered(*names: str) -> DataFrame:
        return cells.groupBy(*names).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("r")).where("r > 0")

    targets = {}
    for name in ("source", "lang"):
        raised = tempered(name)
        total = raised.agg(F.sum("r")).head()[0] or 1.0
        targets[name] = raised.select(name, (F.col("r") / total).alias("target"))
    inside = tempered("lang", "topic")
    whole = inside.groupBy("lang").agg(F.sum("r").alias("whole")).join(targets["lang"], "lang")
    share = F.sum(F.col("r") / F.col("whole") * F.col("target")).alias("target")
    targets["topic"] = inside.join(whole, "lang").groupBy("topic").agg(share)
    return targets


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], run: RunFolder, tolerance: float = 0.005, rounds: int = 30
) -> DataFrame:
    """``cells`` (dimensions, ``tokens``) with ``weight``, the share each cell gets in the mix.

    ``targets`` holds the shares of each dimension's values; a value without a
    target gets no weight.  Raking ends when every share is within
    ``tolerance`` of its target, or after ``rounds`` where the targets
    contradict each other.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    targets = {name: run.save(target, f"target-{name}") for name, target in targets.items()}
    # Few cells lie in one partition, where sums and joins need no shuffle.
    partitions = 1 + cells.count() // CELLS_TOGETHER
    for turn in range(rounds):
        cells = cells.coalesce(partitions)
        off = F.lit(0.0)
        for name, target in targets.items():
            held = cells.groupBy(name).agg(F.sum("weight").alias("held")).where("held > 0")
            scale = held.join(target, name).select(name, (F.col("target") / F.col("held")).alias("scale"))
            cells = cells.join(scale, name, "left").withColumn("scale", F.coalesce("scale", F.lit(0.0)))
            off = F.greatest(off, F.when(F.col("scale") > 0, F.abs(F.ln("scale"))).otherwise(0.0))
            cells = cells.withColumn("weight", F.col("weight") * F.col("scale")).withColumn("off", off).drop("scale")
            off = F.col("off")
        cells = run.save(cells, f"raked-{turn}")
        run.drop(f"raked-{turn - 1}")
        worst = cells.agg(F.max("off")).collect()[0][0] or 0.0
        cells = cells.drop("off")
        if turn and worst < tolerance:
            break
    return cells


def sampling_rates(cells: DataFrame, keep_share: float) -> DataFrame:
    """``cells`` with ``probability``, at most 1, that keeps ``keep_share`` of all tokens.

    Probabilities are proportional to weight over tokens.  Cells too small for
    their weight are kept whole, and the others' probabilities rise for it.
    """
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    cells = cells.withColumn("rate", rate)
    ends = cells.where("rate > 0").agg(F.min("rate"), F.max("rate")).collect()[0]
    if ends[0] is None:
        return cells.withColumn("probability", F.lit(1.0)).drop("rate")
    factors = np.geomspace(keep_share / 2 / ends[1], 1 / ends[0], 200)
    kept = cells.agg(
        F.sum("tokens"), *(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("rate") * float(f))) for f in factors)
    ).collect()[0]
    factor = float(np.interp(keep_share * float(kept[0]), [float(x) for x in kept[1:]], factors))
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("rate") * factor)).drop("rate")


def mix(
    docs: DataFrame,
    run: RunFolder,
    temperature: float = 0.7,
    keep_share: float = 0.5,
    targets: dict[str, DataFrame] | None = None,
    seed: int = 17,
) -> DataFrame:
    """Sampling decisions for ``docs`` (``doc_id``, ``text``, ``source``, ``lang``).

    Returns for every row ``doc_id``, ``source``, ``lang``, ``topic``,
    ``n_tokens``, ``weight`` (its cell's share in the mix), ``probability`` and
    ``sampled``.  ``targets`` gives the shares of each dimension; without them
    small values are raised by ``temperature``.  The draw is a hash of the id,
    so it is the same in every run.  Null sources and languages count as one
    value of their own; documents without words weigh nothing and are sampled
    like the rest of their cell.
    """
    rows = run.save(describe(docs, run), "rows")
    cells = run.save(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    raked = rake(cells, targets or tempered_targets(cells, temperature), run)
    rates = sampling_rates(raked, keep_share).drop("tokens")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    return rows.join(rates, list(DIMENSIONS)).select(
        "doc_id", *DIMENSIONS, "n_tokens", "weight", "probability", (draw < F.col("probability")).alias("sampled")
    )


def sample_mix(docs: DataFrame, run: RunFolder, **options) -> DataFrame:
    """The sampled rows of ``docs``, all columns kept; see :func:`mix`."""
    return with_ids(docs, mix(docs, run, **options).where("sampled"))
