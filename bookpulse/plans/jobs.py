"""Jobs: each runs one report or table build against a data folder.

Every job takes ``(spark, data_dir)``, reads the input tables of that folder
and returns a DataFrame.  Jobs that publish tables write them under the
shared folder named by ``spark.checkpoint.dir`` (see ``Workspace``); a rerun
replaces them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.functions import labels, lists, text, vectors
from bookpulse.operators import audit, cleaning, interview, metrics, scoring, taxonomy
from bookpulse.operators import activity, author_spellings, complaints, encoders, mart_history, neighbours, title_match
from bookpulse.operators.vector_index import VectorIndex
from bookpulse.operators.vector_store import VectorStore
from bookpulse.plans.pipeline import ANALYZED_COLUMNS, Enrichment, Marts, Sources, marts_stage
from bookpulse.sources import exports, feed
from bookpulse.sources.publication import Publication
from bookpulse.sources.tables import Workspace, shared_root, state_folder, table_path

DEFAULT_AUTHOR = "imre valdacott"
DEFAULT_GENRE = "fiction"


# ---------------------------------------------------------------- ingestion


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews with parsed review time; unusable times quarantined."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, "ingest_reviews", data_dir)
    ws.save(feed.unusable_time(src.book_reviews), "quarantine")
    return ws.save(feed.ingest_reviews(src.book_reviews), "current_reviews")


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue rows with parsed author and category lists."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, "ingest_catalog", data_dir)
    return ws.save(feed.ingest_catalog(src.book_catalog), "catalog")


def import_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converts delivered CSV exports into a typed review table."""
    files = Sources(spark, data_dir).review_csv_files
    return Workspace(spark, "import_review_csv", data_dir).save(exports.read_review_exports(files), "reviews")


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every version of each review with its time span."""
    history = activity.review_history(Sources(spark, data_dir).book_reviews)
    return Workspace(spark, "review_history", data_dir).save(history, "history")


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery batches merged in load order into a keyed review table."""
    from bookpulse.plans.upsert import DailyUpsert

    src = Sources(spark, data_dir)
    ws = Workspace(spark, "upsert_reviews", data_dir)
    state = state_folder(spark, table_path(data_dir, "book_reviews"), ws.table("reviews"))
    return DailyUpsert(spark, state).run(src.book_reviews)


# ---------------------------------------------------------------- cleaning


def _joined(src: Sources) -> DataFrame:
    return cleaning.join_catalog(src.current_reviews(), src.catalog())


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(Sources(spark, data_dir)).select(
        "review_id", "Id", "Title", "authors", "categories", "matched"
    )


def ratings_count(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _joined(Sources(spark, data_dir))
    return joined.groupBy("Id").agg(F.count(F.lit(1)).cast("bigint").alias("ratingsCount"))


def parse_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.parsed_lists(Sources(spark, data_dir).book_catalog)


def normalize_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.author_names(Sources(spark, data_dir).book_catalog)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    cleaned = cleaning.clean_text_columns(
        src.current_reviews().select("review_id", "text", "summary"), src.stop_words
    )
    return cleaned.select("review_id", "clean_text", "clean_summary")


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    joined = cleaning.join_catalog(src.current_reviews(), src.catalog())
    return cleaning.fill_unknown(joined).select(
        "review_id",
        "Title",
        "User_id",
        "profileName",
        "summary",
        "text",
        "description",
        "publisher",
        "publishedDate",
        "Price",
        "score",
    )


def _parsed_join(src: Sources) -> DataFrame:
    return cleaning.join_catalog(src.current_reviews(), cleaning.prepare_catalog(src.catalog()))


def fill_unknown_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _parsed_join(Sources(spark, data_dir))
    return joined.select(
        "review_id",
        lists.fill_unknown_list(F.col("authors_list")).alias("clean_authors"),
        lists.fill_unknown_list(F.col("categories_list")).alias("clean_categories"),
    )


def drop_unknown_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _parsed_join(Sources(spark, data_dir)).withColumn(
        "clean_authors", lists.fill_unknown_list(F.col("clean_authors_list"))
    )
    return cleaning.drop_unknown_authors(joined).select("review_id", "Title", "clean_authors")


CLEAN_COLUMNS = [
    "review_id",
    "Id",
    "Title",
    "User_id",
    "profileName",
    "score",
    "summary",
    "text",
    "ratingsCount",
    "clean_text",
    "clean_summary",
    "clean_authors",
    "categories",
    "clean_categories",
]


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned review table and returns it."""
    return Enrichment(spark, data_dir, "clean_reviews").clean().select(*CLEAN_COLUMNS)


def eligible_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = Enrichment(spark, data_dir, "eligible_reviews").clean()
    return cleaning.eligible_reviews(clean)


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "coverage_counts")
    return audit.coverage_counts(run.src.book_reviews, run.clean())


def popular_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.popular_preview(Enrichment(spark, data_dir, "popular_preview").clean())


def author_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = Enrichment(spark, data_dir, "author_frequency").clean()
    return audit.value_counts(clean, "clean_authors", "author")


# ---------------------------------------------------------------- per-review


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_text(spark, data_dir)
    return cleaned.select(
        "review_id",
        text.word_count(F.col("clean_text")).alias("review_length"),
        text.unique_word_count(F.col("clean_text")).alias("unique_words"),
    )


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = Sources(spark, data_dir).current_reviews()
    return cur.select("review_id", text.truncate_text(F.col("text")).alias("encoder_text"))


def rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = Sources(spark, data_dir).current_reviews()
    return cur.select("review_id", labels.rating_label(F.col("score")).alias("sentiment_score"))


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = Sources(spark, data_dir).current_reviews()
    return cur.select("review_id", text.display_name(F.col("profileName"), F.col("User_id")).alias("display_name"))


def rating_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = Sources(spark, data_dir).current_reviews()
    return metrics.rating_flags(cur).select("review_id", "is_positive", "is_extreme")


def _summary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    cleaned = cleaning.clean_text_columns(
        src.current_reviews().select("review_id", "summary"), src.stop_words, {"summary": "clean_summary"}
    ).withColumn("clean_summary", F.coalesce(F.col("clean_summary"), F.lit("")))
    return scoring.sentiment_text(cleaned, src.sentiment_lexicon, "clean_summary")


def sentiment_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_scores(spark, data_dir).select("review_id", "compound")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary_scores(spark, data_dir).select("review_id", "sentiment_text")


def split_loose_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.loose_pieces(Sources(spark, data_dir).book_catalog)


# ---------------------------------------------------------------- vectors


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    vecs = scoring.distinct_vectors(Sources(spark, data_dir).review_vectors).filter(
        F.col("text_embedding").isNotNull()
    )
    return scoring.l2_normalize(vecs.select("review_id", "text_embedding"))


def aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return scoring.aspect_scores(src.review_vectors, src.aspect_prompts)


def build_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes raw usable vectors with review and edition ids."""
    src = Sources(spark, data_dir)
    ws = Workspace(spark, "build_vector_table", data_dir)
    table = scoring.usable_vectors(src.review_vectors).select("review_id", "Id", "text_embedding")
    return ws.save(table, "review_vectors_raw")


def build_review_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes unit vectors of eligible reviews."""
    run = Enrichment(spark, data_dir, "build_review_vector_table")
    return run.persist(neighbours.eligible_unit_vectors(run.clean(), run.src.review_vectors), "review_vectors_unit")


def search_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "search_ip")
    table = run.persist(neighbours.eligible_unit_vectors(run.clean(), run.src.review_vectors), "review_vectors_unit")
    queries = run.src.aspect_prompts.select(
        F.col("aspect").alias("query_id"), vectors.unit(F.col("text_embedding"), precision="double").alias("q")
    )
    return neighbours.search_ip(table, queries, k=10).select(
        F.col("query_id").alias("aspect"), "rank", "review_id", "score"
    )


def search_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    table = scoring.usable_vectors(src.review_vectors).select("review_id", "text_embedding")
    queries = src.aspect_prompts.select(F.col("aspect").alias("query_id"), F.col("text_embedding").alias("q"))
    return neighbours.search_l2(table, queries, k=10).select(
        F.col("query_id").alias("aspect"), "rank", "review_id", "distance"
    )


def similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "similar_reviews")
    table = run.persist(neighbours.eligible_unit_vectors(run.clean(), run.src.review_vectors), "review_vectors_unit")
    return neighbours.similar_reviews(table, k=5)


def ann_similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "ann_similar_reviews")
    table = run.persist(neighbours.eligible_unit_vectors(run.clean(), run.src.review_vectors), "review_vectors_unit")
    return neighbours.ann_similar_reviews(table, k=5)


def recruit_by_topic(spark: SparkSession, data_dir: str, topics: DataFrame | None = None, k: int = 10) -> DataFrame:
    """For each topic (``query_id``, ``q``), the readers whose reviews speak of it most.

    The search index is built on the first call for these input files; later
    calls search the stored one.  Topics are the category terms unless given.
    """
    run = Enrichment(spark, data_dir, "recruit_by_topic", resume=True)
    terms = run.src.term_vectors.where(F.size("text_embedding") == scoring.VECTOR_DIM)
    terms = terms.select(F.col("term").alias("query_id"), F.col("text_embedding").alias("q"))
    index = VectorIndex(spark, run.ws.table("index"))
    if not index.is_tuned():
        readers = cleaning.eligible_reviews(run.clean()).select("review_id", F.col("User_id").alias("reader"))
        index.build(neighbours.eligible_unit_vectors(run.clean(), run.src.review_vectors).join(readers, "review_id"))
        index.tune(terms, k)
    found = index.search(terms if topics is None else topics, k)
    return found.select(
        F.col("query_id").alias("term"), "rank", F.col("reader").alias("User_id"), "review_id", "similarity"
    )


# ---------------------------------------------------------------- genres


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = Enrichment(spark, data_dir, "explode_categories").clean()
    return taxonomy.explode_categories(clean).select("review_id", "Id", "category")


def clean_category_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.category_terms(Sources(spark, data_dir).book_catalog)


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "distinct_terms")
    return run.genres().counts.select("term")


def top_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Enrichment(spark, data_dir, "top_anchors").genres().anchors


def nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return Enrichment(spark, data_dir, "nearest_anchor").genres().mapping


def apply_genre_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return Enrichment(spark, data_dir, "apply_genre_mapping").mapped().select(
        "review_id", "categories", "categories_clean"
    )


def normalize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the mapped review table and the term-to-genre mapping."""
    return Enrichment(spark, data_dir, "normalize_genres").mapped()


def mapping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped = Enrichment(spark, data_dir, "mapping_pairs").mapped()
    return mapped.select("categories", "categories_clean").distinct()


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = mapping_pairs(spark, data_dir)
    return audit.audit_sample(pairs, n=20, seed=42)


def mapping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "mapping_accuracy")
    return audit.mapping_accuracy(run.src.mapping_audit, run.genres().mapping)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped = Enrichment(spark, data_dir, "category_frequency").mapped()
    terms = audit.value_counts(mapped, "categories").select(F.lit("categories").alias("column"), "value", "rows")
    genres = audit.value_counts(mapped, "categories_clean").select(
        F.lit("categories_clean").alias("column"), "value", "rows"
    )
    return terms.unionByName(genres)


def genre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.genre_clusters(Sources(spark, data_dir).term_vectors)


# ---------------------------------------------------------------- scoring


def analyze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the scored review table and the unit-vector table."""
    run = Enrichment(spark, data_dir, "analyze_reviews")
    run.vector_table()
    return run.analyzed().select(*ANALYZED_COLUMNS)


FEATURES = [
    "review_length",
    "unique_words",
    "aspect_plot",
    "aspect_style",
    "aspect_pacing",
    "sentiment_text",
    "text_embedding",
]


def _attached(run: Enrichment) -> DataFrame:
    analyzed = run.analyzed()
    feats = analyzed.filter(F.col("eligible")).select("review_id", *FEATURES).dropDuplicates(["review_id"])
    return scoring.attach_features(run.mapped().select("review_id", "categories"), feats)


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attached(Enrichment(spark, data_dir, "attach_features")).select("review_id", "categories", *FEATURES)


def fill_feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    attached = _attached(Enrichment(spark, data_dir, "fill_feature_defaults"))
    return scoring.fill_feature_defaults(attached).select("review_id", "categories", *FEATURES[:-1])


def coerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    analyzed = Enrichment(spark, data_dir, "coerce_metrics").analyzed().select(*ANALYZED_COLUMNS)
    return metrics.coerce_metrics(analyzed).select(
        "review_id",
        "categories_clean",
        "clean_authors",
        "score",
        "aspect_plot",
        "aspect_style",
        "aspect_pacing",
        "sentiment_score",
    )


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    analyzed = Enrichment(spark, data_dir, "sentiment_rating_agreement").analyzed()
    per_review = analyzed.filter(F.col("eligible")).select("review_id", "sentiment_score", "sentiment_text").dropDuplicates(
        ["review_id"]
    )
    return per_review.groupBy("sentiment_score", "sentiment_text").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews")
    )


# ---------------------------------------------------------------- marts


def author_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes author_metrics."""
    return Enrichment(spark, data_dir, "author_metrics").marts().authors


def genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes genre_metrics."""
    return Enrichment(spark, data_dir, "genre_metrics").marts().genres


def interview_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the interview pool."""
    return Enrichment(spark, data_dir, "interview_pool").marts().pool


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes author_metrics, genre_metrics and the interview pool, which the dashboard questions read."""
    return _publish(Enrichment(spark, data_dir, "build_marts", publish=True)).stacked()


def _publication(run: Enrichment) -> Publication:
    return Publication(run.spark, run.ws.table("marts"))


def _publish(run: Enrichment) -> Marts:
    marts = marts_stage(run.analyzed())
    return Marts(**_publication(run).publish({"authors": marts.authors, "genres": marts.genres, "pool": marts.pool}))


def _published(spark: SparkSession, data_dir: str) -> Marts:
    """The marts last published for these input files; built now where there are none."""
    run = Enrichment(spark, data_dir, "build_marts", resume=True)
    tables = _publication(run).read()
    return Marts(**tables) if tables else _publish(run)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the three dashboard tables, switches readers to them at once, and counts what a reader finds."""
    run = Enrichment(spark, data_dir, "build_marts", publish=True)
    marts = _publish(run)
    return (
        marts.authors.agg(F.lit(_publication(run).newest()).alias("publication"), F.count("*").alias("authors"))
        .join(marts.genres.agg(F.count("*").alias("genres")))
        .join(marts.pool.agg(F.count_distinct("review_id").alias("interview_reviews")))
    )


def author_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    analyzed = Enrichment(spark, data_dir, "author_genre_metrics").analyzed()
    return metrics.author_genre_metrics(metrics.coerce_metrics(analyzed))


def unify_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes which spelling stands for each author name; the author mart over merged names."""
    run = Enrichment(spark, data_dir, "unify_authors")
    spellings = run.persist(author_spellings.author_spellings(metrics.author_pairs(run.analyzed())), "author_spellings")
    return author_spellings.unified_author_metrics(metrics.coerce_metrics(run.analyzed()), spellings)


def author_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the author mart as it stood at the end of each month."""
    src = Sources(spark, data_dir)
    history = mart_history.author_mart_history(src.book_reviews, cleaning.credited_titles(src.catalog()))
    return Workspace(spark, "author_mart_history", data_dir).save(history, "history")


def aspect_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "aspect_satisfaction")
    return metrics.aspect_satisfaction(run.analyzed(), run.marts().stacked())


def publisher_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes publisher_metrics."""
    run = Enrichment(spark, data_dir, "publisher_metrics")
    return run.persist(metrics.publisher_metrics(metrics.coerce_metrics(run.analyzed())), "publisher_metrics")


def author_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "author_coverage")
    aspects = scoring.aspect_scores(run.src.review_vectors, run.src.aspect_prompts)
    return metrics.author_coverage(run.clean(), run.analyzed(), aspects)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    analyzed = Enrichment(spark, data_dir, "complaint_terms").analyzed()
    return complaints.complaint_terms(analyzed, metrics.genre_metrics(metrics.coerce_metrics(analyzed)))


def interview_shortlist(spark: SparkSession, data_dir: str, author: str | None = None, k: int = 5) -> DataFrame:
    return interview.interview_shortlist(_published(spark, data_dir).pool, author, k)


def promoters(spark: SparkSession, data_dir: str, author: str | None = None, k: int = 1) -> DataFrame:
    return interview.promoters(_published(spark, data_dir).pool, author=author, k=k)


def detractors(spark: SparkSession, data_dir: str, author: str | None = None, k: int = 1) -> DataFrame:
    return interview.detractors(_published(spark, data_dir).pool, author=author, k=k)


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_entities(_published(spark, data_dir).stacked())


def entity_profile(
    spark: SparkSession, data_dir: str, author: str = DEFAULT_AUTHOR, genre: str = DEFAULT_GENRE
) -> DataFrame:
    return metrics.entity_profile(_published(spark, data_dir).stacked(), author, genre)


def aspect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.aspect_profile(_published(spark, data_dir).stacked())


def reviews_by_author(spark: SparkSession, data_dir: str, author: str = DEFAULT_AUTHOR) -> DataFrame:
    return interview.reviews_by_author(_published(spark, data_dir).pool, author)


def author_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _published(spark, data_dir)
    top = metrics.top_entities(m.stacked())
    return interview.author_dashboard(top, m.authors, interview.promoters(m.pool), interview.detractors(m.pool))


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "monthly_genre_trend")
    times = feed.ingest_reviews(run.src.book_reviews).select("review_id", "review_time")
    return metrics.monthly_genre_trend(run.analyzed(), times)


def genre_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "genre_sentiment_trend")
    times = feed.ingest_reviews(run.src.book_reviews).select("review_id", "review_time")
    return metrics.genre_sentiment_trend(run.analyzed(), times)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Enrichment(spark, data_dir, "approx_text_length_quantiles")
    return activity.text_length_quantiles(run.analyzed(), run.current())


# ---------------------------------------------------------------- audits


def flag_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.flag_unknown(Sources(spark, data_dir).book_catalog)


def hyphenated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.hyphenated_authors(Sources(spark, data_dir).book_catalog)


def author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.author_lookup(Sources(spark, data_dir).book_catalog)


def recover_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return audit.recover_authors(_joined(src), audit.author_lookup(src.book_catalog))


def recover_authors_by_similar_title(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    src = Sources(spark, data_dir)
    return title_match.recover_by_similar_title(src.current_reviews(), audit.author_lookup(src.book_catalog), least)


def find_author_names(spark: SparkSession, data_dir: str, searches: list[str] | None = None) -> DataFrame:
    catalog = Sources(spark, data_dir).book_catalog
    return audit.find_author_names(catalog, audit.NAME_SEARCHES if searches is None else searches)


def recovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.recovery_report(recover_authors(spark, data_dir))


def unknown_author_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unknown_author_variants(Sources(spark, data_dir).book_catalog)


# ---------------------------------------------------------------- activity


def repair_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return audit.repair_titles(src.current_reviews(), src.book_catalog)


def reviewer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.reviewer_consistency(Sources(spark, data_dir).current_reviews())


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duplicate_review_groups(Sources(spark, data_dir).current_reviews())


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.reviewer_activity(Sources(spark, data_dir).current_reviews())


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_review_report(Sources(spark, data_dir).book_reviews)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_reviewers(Sources(spark, data_dir).current_reviews())


def train_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookpulse.operators import classifier

    run = Enrichment(spark, data_dir, "train_rating_classifier")
    clean = run.clean()
    scored = cleaning.eligible_reviews(clean).join(
        clean.select("review_id", "score").dropDuplicates(["review_id"]), "review_id", "inner"
    )
    return classifier.train_and_score(scored)


def embed_text(
    spark: SparkSession, data_dir: str, encoder: encoders.Encoder | None = None, version: str | None = None
) -> DataFrame:
    """Vectors of reviews, terms and prompts by the caller's encoder, or by feature hashing.

    With a ``version`` that names the encoder, vectors are kept, and a text is
    encoded once for all data folders and runs.
    """
    src = Sources(spark, data_dir)
    inputs = encoders.corpus_inputs(src.current_reviews(), src.book_catalog, src.aspect_prompts)
    if encoder is None:
        encoder, version = encoders.hashing_encoder(), "feature hashing, 32 values"
    if version is None:
        return inputs.withColumn("text_embedding", encoder(F.col("input")))
    return VectorStore(spark, os.path.join(shared_root(spark), "bookpulse", "vectors"), version).encode(inputs, "input", encoder)


def backfill_vectors(spark: SparkSession, data_dir: str, encoder: encoders.Encoder | None = None) -> DataFrame:
    """Encodes eligible reviews and terms without a usable vector and writes both completed vector tables."""
    run = Enrichment(spark, data_dir, "backfill_vectors")
    delivered = run.src.review_vectors, run.src.term_vectors
    terms = taxonomy.term_counts(taxonomy.term_rows(run.clean())).select("term")
    reviews = cleaning.eligible_reviews(run.clean())
    new = encoders.missing_vectors(reviews, terms, *delivered, encoder or encoders.hashing_encoder())
    new = run.persist(new, "new_vectors")
    for table, name in zip(encoders.completed_vectors(new, *delivered), ("review_vectors", "term_vectors")):
        run.persist(table, name)
    return new.select("kind", "key", "text", "text_embedding")


# ---------------------------------------------------------------- end to end


def run_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every stage in order, resuming after the last complete stage."""
    analyzed = Enrichment(spark, data_dir, "run_enrichment", resume=True).run()
    return analyzed.select(
        "review_id",
        "categories",
        "categories_clean",
        "review_length",
        "unique_words",
        "aspect_plot",
        "aspect_style",
        "aspect_pacing",
        "sentiment_text",
        "sentiment_score",
    )


def refresh_marts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookpulse.plans.incremental import refresh_job

    return refresh_job(spark, data_dir)


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookpulse.streaming.ingest import stream_current_reviews_job

    return stream_current_reviews_job(spark, data_dir)


def stream_author_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookpulse.streaming.marts import stream_author_metrics_job

    return stream_author_metrics_job(spark, data_dir)


def daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookpulse.streaming.daily import daily_review_counts_job

    return daily_review_counts_job(spark, data_dir)

