"""The enrichment pipeline and the marts built on it.

Stages hand over through written tables: cleaning -> genre folding ->
scoring -> marts.  Each stage is a plain DataFrame function; ``Enrichment``
runs them against a data folder and writes every stage's table under the
job's workspace, which cuts lineage and lets a stopped run resume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators import cleaning, interview, metrics, scoring, taxonomy
from bookpulse.sources import feed
from bookpulse.sources.tables import Workspace, input_fingerprint, is_complete, read_table, write_complete

ANCHORS = 50
THRESHOLD = 0.30
MIN_RATINGS = 30
# Layout of the stage tables; a run never resumes from tables of another one.
STAGE_LAYOUT = "stages-2"

MAPPED_COLUMNS = [
    "review_id",
    "Id",
    "Title",
    "User_id",
    "profileName",
    "score",
    "text",
    "ratingsCount",
    "clean_summary",
    "clean_text",
    "clean_authors",
    "categories",
    "categories_clean",
    "publisher",
]

ANALYZED_COLUMNS = [
    "review_id",
    "Title",
    "User_id",
    "profileName",
    "score",
    "text",
    "clean_authors",
    "categories",
    "categories_clean",
    "review_length",
    "unique_words",
    "aspect_plot",
    "aspect_style",
    "aspect_pacing",
    "sentiment_text",
    "sentiment_score",
    "text_embedding",
]


class Sources:
    """The input tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, feed: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._feed = feed

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name == "book_reviews" and self._feed is not None:
            return self._feed
        return read_table(self.spark, self.data_dir, name)

    def current_reviews(self) -> DataFrame:
        return feed.current_reviews(self.book_reviews)

    def catalog(self) -> DataFrame:
        return feed.distinct_catalog(self.book_catalog)


@dataclass
class GenreFold:
    """Everything the genre stage produces."""

    terms: DataFrame  # one row per (clean row, cleaned term), before mapping
    counts: DataFrame  # rows per term
    anchors: DataFrame  # rank, term, rows
    mapping: DataFrame  # term, genre, similarity
    mapped: DataFrame  # terms with categories_clean


def clean_stage(src: Sources) -> DataFrame:
    """Cleaned review rows from the raw feed and catalogue."""
    return cleaning.clean_reviews(src.current_reviews(), src.catalog(), src.stop_words)


def genre_stage(
    clean: DataFrame,
    term_vectors: DataFrame,
    k: int = ANCHORS,
    threshold: float = THRESHOLD,
    persist=None,
) -> GenreFold:
    """Fold categories of cleaned rows into anchor genres.

    ``persist(df, name)`` may materialize the per-term counts, which are read
    twice (anchor choice and vocabulary).
    """
    terms = taxonomy.term_rows(clean)
    counts = taxonomy.term_counts(terms)
    if persist is not None:
        counts = persist(counts, "term_counts")
    anchors = taxonomy.top_anchors(counts, k)
    mapping = taxonomy.nearest_anchor(counts.select("term"), anchors, term_vectors, threshold)
    mapped = taxonomy.apply_genre_mapping(terms, mapping)
    return GenreFold(terms, counts, anchors, mapping, mapped)


def analyze_stage(mapped: DataFrame, src: Sources, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Score mapped rows (features attached, row count kept)."""
    return scoring.analyze_reviews(
        mapped, src.review_vectors, src.aspect_prompts, src.sentiment_lexicon, min_ratings
    )


@dataclass
class Marts:
    authors: DataFrame
    genres: DataFrame
    pool: DataFrame

    def stacked(self) -> DataFrame:
        return metrics.stacked_marts(self.authors, self.genres)


def marts_stage(analyzed: DataFrame, min_reviews: int = metrics.MIN_REVIEWS) -> Marts:
    """Author and genre marts and the interview pool from scored rows."""
    scored = metrics.coerce_metrics(analyzed)
    return Marts(
        metrics.author_metrics(scored, min_reviews),
        metrics.genre_metrics(scored, min_reviews),
        interview.interview_pool(scored),
    )


class Enrichment:
    """Runs the stages for one data folder, writing each stage's table.

    ``resume=True`` skips a stage whose table is complete (its write
    finished), so a stopped run redoes only what it had not finished and
    never reads a partly written table.  Otherwise every stage is rebuilt;
    with ``publish=True`` in the folder where later ``resume`` runs of the
    same job and input files find the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        resume: bool = False,
        feed: DataFrame | None = None,
        publish: bool = False,
    ):
        self.spark = spark
        self.src = Sources(spark, data_dir, feed)
        # resumed stages are only reused for the same input files
        version = f"{STAGE_LAYOUT}|{input_fingerprint(spark, data_dir)}" if resume or publish else ""
        self.ws = Workspace(spark, job, data_dir, version=version)
        self.resume = resume
        self._cache: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        path = self.ws.table(name)
        if not (self.resume and is_complete(self.spark, path)):
            write_complete(self.spark, build(), path)
        df = self.spark.read.parquet(path)
        self._cache[name] = df
        return df

    def persist(self, df: DataFrame, name: str) -> DataFrame:
        return self._stage(name, lambda: df)

    def current(self) -> DataFrame:
        """Current reviews: the ingested table where this run has one, else cut from the feed."""
        if "ingested_reviews" in self._cache:
            return self._cache["ingested_reviews"]
        return self._stage("current_reviews", self.src.current_reviews)

    def clean(self) -> DataFrame:
        return self._stage(
            "clean_reviews",
            lambda: cleaning.clean_reviews(self.current(), self.src.catalog(), self.src.stop_words),
        )

    def genres(self) -> GenreFold:
        if "_fold" not in self._cache:
            fold = genre_stage(self.clean(), self.src.term_vectors, persist=self.persist)
            mapping = self._stage("genre_mapping", lambda: fold.mapping)
            mapped = self._stage(
                "mapped_reviews",
                lambda: taxonomy.apply_genre_mapping(fold.terms, mapping).select(*MAPPED_COLUMNS),
            )
            self._cache["_fold"] = GenreFold(fold.terms, fold.counts, fold.anchors, mapping, mapped)
        return self._cache["_fold"]

    def mapped(self) -> DataFrame:
        return self.genres().mapped

    def analyzed(self) -> DataFrame:
        return self._stage("scored_reviews", lambda: analyze_stage(self.mapped(), self.src))

    def vector_table(self) -> DataFrame:
        return self._stage("review_vectors_unit", lambda: scoring.review_vector_table(self.analyzed()))

    def marts(self) -> Marts:
        if "_marts" not in self._cache:
            # where the marts are complete, no earlier stage is looked at
            self._cache["_marts"] = Marts(
                self._stage("author_metrics", lambda: marts_stage(self.analyzed()).authors),
                self._stage("genre_metrics", lambda: marts_stage(self.analyzed()).genres),
                self._stage("interview_pool", lambda: marts_stage(self.analyzed()).pool),
            )
        return self._cache["_marts"]

    def run(self) -> DataFrame:
        """Ingest, clean, fold genres and score, in order; scored rows."""
        self._stage("ingested_reviews", lambda: feed.ingest_reviews(self.src.book_reviews))
        self._stage("unusable_times", lambda: feed.unusable_time(self.src.book_reviews))
        self.clean()
        self.genres()
        analyzed = self.analyzed()
        self.vector_table()
        return analyzed

