"""Incremental refresh of the author and genre marts.

The marts need few facts of a review: its edition, score, authors, terms and
aspects.  They are kept once per review, and a refresh appends those of the
changed reviews only.  Beside them stand sums that can be taken back: rows per
edition and per term, and the measures' sums and counts per author and genre.
Changed reviews are subtracted as they were and added as they are, so no other
review of an author is read.

A load can change more than its own reviews: an edition that reaches 30 rows
makes all its reviews eligible, and a term may move to another genre.  Those
reviews are taken back and added again, too.  The result equals a full build.

Each refresh writes into a version folder; its entry in a commit log is written
last, so a stopped refresh leaves the previous version current and a rerun
redoes the same refresh.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.functions import labels
from bookpulse.operators import cleaning, metrics, scoring, taxonomy
from bookpulse.plans.pipeline import ANCHORS, MIN_RATINGS, THRESHOLD, Sources
from bookpulse.sources import feed
from bookpulse.sources.tables import CommitLog, Workspace, input_fingerprint, write_table

#: Tables of a version beside the reviews' facts.
STATE_TABLES = ["editions", "terms", "mapping", "author_sums", "genre_sums", "author_metrics", "genre_metrics"]
# Layout of the state folders; part of the workspace key so that state
# written in another layout is never read.
STATE_LAYOUT = "mart-state-4"
#: Appended facts are merged into one table once they hold this share of all.
MERGE_SHARE = 0.25

MEASURED = {
    "avg_score": F.col,
    "satisfaction_rate": lambda c: labels.is_positive(F.col(c)),
    "polarization": lambda c: labels.is_extreme(F.col(c)),
}
ASPECTS = ["plot", "style", "pacing"]
SUMMED = [*MEASURED, *ASPECTS]


def review_facts(deliveries: DataFrame, src: Sources) -> DataFrame:
    """What the marts need of every review: one row for its latest delivery.

    ``rows`` counts its catalogue matches (1 without any).  Only matches with
    known authors and a category give ``authors`` and ``terms``; a term stands
    as often as it is listed.
    """
    latest = feed.current_reviews(deliveries).select("review_id", "Id", "Title", "User_id", "score", "loaded_at")
    titles = cleaning.credited_titles(src.catalog())
    aspects = scoring.aspect_scores(
        src.review_vectors.join(latest.select("review_id"), "review_id", "left_semi"), src.aspect_prompts
    )
    none = F.array().cast("array<string>")
    return (
        latest.join(titles, "Title", "left")
        .join(aspects, "review_id", "left")
        .select(
            "review_id",
            "Id",
            "loaded_at",
            F.col("score").cast("double").alias("score"),
            (F.coalesce("User_id", F.lit(cleaning.UNKNOWN)) != cleaning.UNKNOWN).alias("known"),
            F.coalesce("rows", F.lit(1)).alias("rows"),
            F.array_distinct(F.coalesce("authors", none)).alias("authors"),
            F.coalesce("terms", none).alias("terms"),
            *[F.coalesce(f"aspect_{a}", F.lit(0.0)).alias(a) for a in ASPECTS],
        )
    )


def counted(rows: DataFrame, key: str, value: Column, sign: int) -> DataFrame:
    return rows.groupBy(key).agg((F.sum(value) * sign).alias("rows"))


def combined(parts: list[DataFrame], key: str) -> DataFrame:
    """Signed sums of equal keys added up; keys that nothing is left of disappear."""
    whole = reduce(DataFrame.unionByName, parts)
    sums = whole.groupBy(key).agg(*[F.sum(c).cast(t).alias(c) for c, t in whole.dtypes if c != key])
    return sums.where(F.col("rows") > 0)


def term_rows(facts: DataFrame) -> DataFrame:
    return facts.select(F.explode("terms").alias("term"))


def entity_sums(facts: DataFrame, editions: DataFrame, mapping: DataFrame | None, sign: int) -> DataFrame:
    """Signed sums and counts of all measures per author, or per genre where there is a ``mapping``.

    Sums are decimals, so what was added can be taken back without a rest.
    """
    popular = editions.select("Id", (F.col("rows") >= MIN_RATINGS).alias("popular"))
    rated = facts.join(popular, "Id", "left").withColumn("eligible", F.col("known") & F.coalesce("popular", F.lit(False)))
    values = {name: fn("score") for name, fn in MEASURED.items()}
    values |= {a: F.when(F.col("eligible"), F.col(a)).otherwise(0.0) for a in ASPECTS}
    values = [v.try_cast("decimal(28,16)").alias(name) for name, v in values.items()]
    if mapping is None:
        pairs = rated.select("review_id", F.explode("authors").alias("entity"), *values).where("entity IS NOT NULL")
    else:
        terms = rated.select("review_id", F.explode(F.array_distinct("terms")).alias("term"), *values)
        pairs = terms.join(mapping.select("term", F.col("genre").alias("entity")), "term").drop("term")
        pairs = pairs.dropDuplicates(["review_id", "entity"])
    sums = [(F.sum(c) * sign).cast("decimal(38,16)").alias(f"sum_{c}") for c in SUMMED]
    counts = [(F.count(c) * sign).alias(f"n_{c}") for c in SUMMED]
    return pairs.groupBy("entity").agg((F.count("*") * sign).alias("rows"), *sums, *counts)


def mart(sums: DataFrame, entity: str, min_reviews: int = metrics.MIN_REVIEWS) -> DataFrame:
    """The mart that the sums of an entity give."""
    mean = lambda c: (F.col(f"sum_{c}").cast("double") / F.when(F.col(f"n_{c}") > 0, F.col(f"n_{c}"))).alias(c)
    return sums.where(F.col("rows") >= min_reviews).select(
        F.col("entity").alias(entity), F.col("rows").alias("reviews"), *map(mean, SUMMED)
    )


@dataclass
class State:
    """The committed tables: facts in the order they were appended, and the others by name."""

    facts: list[str]
    tables: dict[str, DataFrame]


class MartState:
    """Versioned tables of one incremental mart pipeline.

    A commit records where each table of the version lives; facts that a
    refresh didn't change stay where they are.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, os.path.join(self.folder, "commits"))

    def version(self) -> int | None:
        last = self._log().newest()
        return None if last is None else int(last["version"])

    def read(self, version: int) -> State:
        entry = [r for r in self._log().entries() if int(r["version"]) == version][0]
        return State(entry["facts"], {n: self.spark.read.parquet(entry[n]) for n in STATE_TABLES})

    def tables(self, version: int) -> dict[str, DataFrame]:
        return self.read(version).tables

    def commit(self, version: int, facts: list[str], paths: dict[str, str]) -> dict[str, DataFrame]:
        schema = "facts array<string>, " + ", ".join(f"{n} string" for n in STATE_TABLES)
        row = self.spark.createDataFrame([(facts, *[paths[n] for n in STATE_TABLES])], schema)
        self._log().append(version, row)
        return self.tables(version)


def live_facts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The newest facts of every review.

    The appended folders are small beside the first one, so finding what they
    replace takes no shuffle of the whole.
    """
    parts = [spark.read.parquet(f).withColumn("_at", F.lit(i)) for i, f in enumerate(folders)]
    if len(parts) == 1:
        return parts[0].drop("_at")
    newest = reduce(DataFrame.unionByName, [p.select("review_id", "_at") for p in parts[1:]])
    newest = newest.groupBy("review_id").agg(F.max("_at").alias("_newest"))
    rows = reduce(DataFrame.unionByName, parts).join(newest, "review_id", "left")
    return rows.where(F.col("_newest").isNull() | (F.col("_at") == F.col("_newest"))).drop("_at", "_newest")


def refresh(spark: SparkSession, src: Sources, old: State | None, deliveries: DataFrame, write) -> tuple[list[str], dict]:
    """Apply ``deliveries`` to ``old``; returns the folders of facts and the other tables' paths.

    ``write(df, name)`` writes a table of the new version and returns its path.
    """

    def scratch(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write(df, name))

    incoming = feed.current_reviews(deliveries)
    if old is None:
        facts = [write(review_facts(incoming, src), "facts")]
        after, before, was = spark.read.parquet(facts[0]), None, {}
    else:
        live, was = live_facts(spark, old.facts), old.tables
        stored = live.select("review_id", F.col("loaded_at").alias("_stored"))
        incoming = incoming.join(stored, "review_id", "left").where("_stored IS NULL OR loaded_at > _stored").drop("_stored")
        facts = [*old.facts, write(review_facts(incoming, src), "facts")]
        after = spark.read.parquet(facts[-1])
        before = scratch(live.join(after.select("review_id"), "review_id", "left_semi"), "replaced")

    def updated(name: str, change) -> DataFrame:
        """A table of signed sums after the change."""
        parts = [change(after, 1)] + ([was[name], change(before, -1)] if old else [])
        return scratch(combined(parts, parts[0].columns[0]), name)

    editions = updated("editions", lambda rows, sign: counted(rows, "Id", F.col("rows"), sign))
    terms = updated("terms", lambda rows, sign: counted(term_rows(rows), "term", F.lit(1), sign))
    anchors = taxonomy.top_anchors(terms, ANCHORS)
    mapping = scratch(taxonomy.nearest_anchor(terms.select("term"), anchors, src.term_vectors, THRESHOLD), "mapping")

    if old:
        popular = lambda rows: F.coalesce(rows, F.lit(0)) >= MIN_RATINGS
        then, now = was["editions"].select("Id", F.col("rows").alias("_then")), editions.select("Id", F.col("rows").alias("_now"))
        turned = then.join(now, "Id", "full_outer").where(popular(F.col("_then")) != popular(F.col("_now"))).select("Id")
        moved = was["mapping"].select("term", F.col("genre").alias("_then")).join(mapping, "term")
        moved = moved.where("_then <> genre").select("term")
        others = live.join(after.select("review_id"), "review_id", "left_anti")
        by_term = others.select("review_id", F.explode("terms").alias("term")).join(moved, "term", "left_semi")
        affected = others.join(turned, "Id", "left_semi").select("review_id").unionByName(by_term.select("review_id"))
        carried = scratch(others.join(affected.distinct(), "review_id", "left_semi"), "carried")
        before, after = before.unionByName(carried), after.unionByName(carried)

    paths = {}
    for level, entity, by in (("author", "clean_authors", False), ("genre", "categories_clean", True)):
        parts = [entity_sums(after, editions, mapping if by else None, 1)]
        if old:
            parts += [was[f"{level}_sums"], entity_sums(before, was["editions"], was["mapping"] if by else None, -1)]
        paths[f"{level}_sums"] = write(combined(parts, "entity"), f"{level}_sums")
        paths[f"{level}_metrics"] = write(mart(spark.read.parquet(paths[f"{level}_sums"]), entity), f"{level}_metrics")

    if len(facts) > 1:
        appended = spark.read.parquet(*facts[1:]).count()
        if appended > MERGE_SHARE * spark.read.parquet(facts[0]).count():
            facts = [write(live_facts(spark, facts), "merged_facts")]
    return facts, paths


def refresh_marts(
    spark: SparkSession, data_dir: str, folder: str, deliveries: DataFrame, version: int
) -> dict[str, DataFrame]:
    """Apply one load of deliveries to the state in ``folder`` as ``version``.

    With no state yet, the marts are built from the deliveries alone.  A
    version not newer than the committed one was already applied and is
    skipped, so replays change nothing.
    """
    state = MartState(spark, folder)
    current = state.version()
    if current is not None and version <= current:
        return state.tables(current)
    run_dir = os.path.join(folder, f"v{version:09d}")

    def write(df: DataFrame, name: str) -> str:
        path = os.path.join(run_dir, name)
        write_table(df, path)
        return path

    deliveries = spark.read.parquet(write(deliveries.select("review_id", "Id", "Title", "User_id", "score", "loaded_at"), "deliveries"))
    old = None if current is None else state.read(current)
    facts, paths = refresh(spark, Sources(spark, data_dir), old, deliveries, write)
    kept = {n: os.path.join(run_dir, n) for n in ("editions", "terms", "mapping")}
    return state.commit(version, facts, paths | kept)


def default_cutoff(feed_rows: DataFrame):
    """A cutoff leaving about the last tenth of deliveries as the new load."""
    return feed_rows.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.9, 10_000).alias("c")).collect()[0]["c"]


def refresh_job(spark: SparkSession, data_dir: str, cutoff_micros: int | None = None) -> DataFrame:
    """Marts as of a cutoff, then refreshed with the deliveries after it.

    The refresh reads only deliveries with loaded_at after the cutoff.
    """
    src = Sources(spark, data_dir)
    # a committed refresh is reused only for the same input files
    version = f"{STATE_LAYOUT}|{input_fingerprint(spark, data_dir)}"
    ws = Workspace(spark, "refresh_marts_incremental", data_dir, version=version)
    cutoff = default_cutoff(src.book_reviews) if cutoff_micros is None else cutoff_micros
    cut = F.timestamp_micros(F.lit(cutoff))
    folder = os.path.join(ws.base, f"cutoff={cutoff}")
    refresh_marts(spark, data_dir, folder, src.book_reviews.filter(F.col("loaded_at") <= cut), 1)
    tables = refresh_marts(spark, data_dir, folder, src.book_reviews.filter(F.col("loaded_at") > cut), 2)
    return metrics.stacked_marts(tables["author_metrics"], tables["genre_metrics"])
