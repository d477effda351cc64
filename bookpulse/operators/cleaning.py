"""Cleaning: join reviews to the catalogue, count popularity, clean text,
parse and normalize authors, fill missing values, drop unknown authors.

Per-row parsing of catalogue lists runs once per distinct catalogue row,
before the join, instead of once per joined review row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import lists, names, text
from bookpulse.functions.columns import let
from bookpulse.sources.tables import collect_bounded

# Text columns that get the word 'Unknown' in place of null.
FILL_TEXT_COLUMNS = [
    "Title",
    "User_id",
    "profileName",
    "summary",
    "text",
    "description",
    "publisher",
    "publishedDate",
]
UNKNOWN = "Unknown"

# Largest stop-word list; it is part of the cleaning expression.
MAX_STOP_WORDS = 20_000


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with parsed lists, ready to be joined by title.

    ``authors_list``/``categories_list`` are the unfilled parses;
    ``clean_authors_list`` normalizes every author name.
    """
    parsed = catalog.select(
        "Title",
        "description",
        "publisher",
        "publishedDate",
        "authors",
        "categories",
        lists.parse_list(F.col("authors")).alias("authors_list"),
        lists.parse_list(F.col("categories")).alias("categories_list"),
    )
    return parsed.withColumn(
        "clean_authors_list",
        let(F.col("authors_list"), names.normalize_author_list),
    )


def credited_titles(catalog: DataFrame) -> DataFrame:
    """One row per title, so that joining it multiplies no review.

    ``rows`` counts the title's catalogue rows.  Only rows with known authors
    and a category give ``authors`` and ``terms``; a term stands as often as it
    is listed.
    """
    authors = let(
        lists.fill_unknown_list(F.col("clean_authors_list")),
        lambda a: F.when((F.size(a) > 0) & ~lists.has_unknown(a), a),
    )
    terms = F.filter(F.transform("categories_list", text.clean_category_term), lambda t: t != "")
    rows = prepare_catalog(catalog).select("Title", authors.alias("authors"), terms.alias("terms"))
    rows = rows.withColumn("ok", F.col("authors").isNotNull() & (F.size("terms") > 0))
    listed = lambda c: F.flatten(F.collect_list(F.when(F.col("ok"), F.col(c)))).alias(c)
    return rows.groupBy("Title").agg(F.count("*").alias("rows"), listed("authors"), listed("terms"))


def join_catalog(reviews: DataFrame, catalog: DataFrame, on: str = "Title") -> DataFrame:
    """Left join on exact title; a title listed k times gives k rows.

    ``matched`` tells whether a catalogue row matched.  A null title never
    matches.  Spark broadcasts the catalogue only when its measured size is
    under the broadcast threshold and otherwise sort-merge joins; adaptive
    execution splits the partition of a best-selling title.
    """
    right = catalog.withColumn("_matched", F.lit(True))
    return (
        reviews.join(right, on=on, how="left")
        .withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False)))
        .drop("_matched")
    )


def ratings_count(joined: DataFrame, key: str = "Id", out: str = "ratingsCount") -> DataFrame:
    """Rows per edition on every row, counted after the join.

    Aggregated with a map-side partial count and joined back, so a
    best-selling edition does not land in a single window task.
    """
    counts = joined.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(out))
    return joined.drop(out).join(counts, on=key, how="left")


def fill_unknown(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null text becomes 'Unknown'; numeric columns stay numeric and null."""
    present = [c for c in (columns or FILL_TEXT_COLUMNS) if c in df.columns]
    return df.fillna(UNKNOWN, subset=present)


def drop_unknown_authors(df: DataFrame, col: str = "clean_authors") -> DataFrame:
    """Keep rows with a non-empty author list holding no 'unknown'."""
    a = F.col(col)
    return df.filter((F.size(a) > 0) & ~lists.has_unknown(a))


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The distinct stop words; more than MAX_STOP_WORDS are refused."""
    words = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
    return sorted(r.word for r in collect_bounded(words, MAX_STOP_WORDS, "stop-word list"))


def clean_text_columns(
    reviews: DataFrame, stop_words: DataFrame, columns: dict[str, str] | None = None
) -> DataFrame:
    """Add cleaned versions of text columns (default text and summary).

    Lower-case, keep a-z and white space, split, drop stop words, join with
    one space.
    """
    columns = columns or {"text": "clean_text", "summary": "clean_summary"}
    words = stop_word_list(stop_words)
    return reviews.select("*", *[text.clean_text(F.col(src), words).alias(dst) for src, dst in columns.items()])


def clean_reviews(reviews: DataFrame, catalog: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Cleaned review rows: one per (current review, matching catalogue row).

    ``reviews`` are current reviews (one row per review_id) and ``catalog``
    distinct catalogue rows.  Steps: clean text and summary per review; left
    join to the parsed catalogue on exact title; count rows per edition;
    fill null author and category lists with ['unknown']; fill null text
    with 'Unknown'; keep rows whose authors are all known.
    """
    cleaned = clean_text_columns(
        reviews.select("review_id", "Id", "Title", "User_id", "profileName", "score", "summary", "text"),
        stop_words,
    )
    joined = join_catalog(cleaned, prepare_catalog(catalog))
    counted = ratings_count(joined)
    filled = fill_unknown(
        counted.withColumn("clean_authors", lists.fill_unknown_list(F.col("clean_authors_list")))
        .withColumn("clean_categories", lists.fill_unknown_list(F.col("categories_list"))),
        ["Title", "User_id", "profileName", "summary", "text"],
    )
    return drop_unknown_authors(filled).select(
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
        "publisher",
        "clean_categories",
        "categories_list",
    )


def eligible(df: DataFrame, min_ratings: int = 30) -> F.Column:
    """A review is scored when its reader is known and its edition popular."""
    return (F.col("User_id") != UNKNOWN) & (F.col("ratingsCount") >= min_ratings)


def eligible_reviews(clean: DataFrame, min_ratings: int = 30) -> DataFrame:
    """One row per scored review with the text fields used for scoring."""
    return (
        clean.filter(eligible(clean, min_ratings))
        .select(
            "review_id",
            "Id",
            "User_id",
            "text",
            F.lower(F.coalesce(F.col("clean_summary"), F.lit(""))).alias("clean_summary"),
            "clean_text",
        )
        .dropDuplicates(["review_id"])
    )
