"""Data-quality audits of the catalogue, the cleaning and the genre mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import lists, names, text


def parsed_lists(catalog: DataFrame, columns=("authors", "categories")) -> DataFrame:
    """One row per distinct (column, raw) with the parsed array."""
    stacked = None
    for c in columns:
        part = catalog.select(F.lit(c).alias("column"), F.col(c).alias("raw"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.distinct().withColumn("parsed", lists.parse_list(F.col("raw")))


def author_names(catalog: DataFrame) -> DataFrame:
    """Distinct author names (parsed list elements) with their clean form."""
    return (
        catalog.select(F.explode(lists.parse_list(F.col("authors"))).alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
        .withColumn("clean_name", names.normalize_author(F.col("name")))
    )


def category_terms(catalog: DataFrame) -> DataFrame:
    """Distinct raw category elements and their cleaned term (non-empty)."""
    return (
        catalog.select(F.explode(lists.parse_list(F.col("categories"))).alias("raw"))
        .filter(F.col("raw").isNotNull())
        .distinct()
        .withColumn("term", text.clean_category_term(F.col("raw")))
        .filter(F.col("term") != "")
    )


#: Part of a name, and marks that name cleaning must handle.
NAME_SEARCHES = ["valda", "jr", "(", "[", ",", "."]


def loose_pieces(catalog: DataFrame) -> DataFrame:
    """Distinct non-null categories text split the loose way."""
    return (
        catalog.select(F.col("categories").alias("raw"))
        .filter(F.col("raw").isNotNull())
        .distinct()
        .withColumn("pieces", lists.split_loose(F.col("raw")))
    )


def flag_unknown(catalog: DataFrame) -> DataFrame:
    """Per distinct (Title, authors, categories): which values are unknown."""
    return (
        catalog.select("Title", "authors", "categories")
        .distinct()
        .withColumn("authors_unknown", lists.is_unknown_value(F.col("authors")))
        .withColumn("categories_unknown", lists.is_unknown_value(F.col("categories")))
    )


def hyphenated_authors(catalog: DataFrame) -> DataFrame:
    """Distinct (Title, authors) where a parsed name holds an ASCII hyphen."""
    return (
        catalog.select("Title", "authors")
        .distinct()
        .filter(F.exists(lists.parse_list(F.col("authors")), lambda x: F.contains(x, F.lit("-"))))
    )


def find_author_names(catalog: DataFrame, searches: list[str]) -> DataFrame:
    """Listed author names that contain any of ``searches``, whatever the case, with the titles that name them."""
    names = catalog.select("Title", F.explode(lists.parse_list(F.col("authors"))).alias("name"))
    titles = names.where("name IS NOT NULL").groupBy("name").agg(F.count_distinct("Title").alias("titles"))
    wanted = F.array(*map(F.lit, sorted(set(searches)))).cast("array<string>")
    found = F.filter(wanted, lambda s: F.contains(F.lower("name"), F.lower(s)))
    return titles.select(F.explode(found).alias("search"), "name", "titles")


def author_lookup(catalog: DataFrame, key: str = "Title") -> DataFrame:
    """Per title with a known author row, the smallest such raw authors text."""
    return (
        catalog.filter(~lists.is_unknown_value(F.col("authors")))
        .groupBy(key)
        .agg(F.min("authors").alias("authors_gabarito"))
    )


def recover_authors(joined: DataFrame, lookup: DataFrame, key: str = "Title") -> DataFrame:
    """Joined rows with unknown authors whose title has a known author."""
    return (
        joined.filter(lists.is_unknown_value(F.col("authors")))
        .join(lookup, key, "inner")
        .select("review_id", key, "authors", "authors_gabarito")
    )


def recovery_report(recovered: DataFrame, n: int = 10, key: str = "Title") -> DataFrame:
    """Up to n example titles (smallest first) with the total recoverable rows.

    The total is aggregated separately and attached to the at most n
    examples, so no step gathers the recoverable rows in one place.
    """
    per_title = recovered.groupBy(key).agg(
        F.min_by(F.struct("review_id", "authors", "authors_gabarito"), F.col("review_id")).alias("_ex")
    )
    examples = per_title.orderBy(key).limit(n)
    total = recovered.agg(F.count(F.lit(1))).collect()[0][0]
    return examples.select(
        key,
        F.col("_ex.review_id").alias("review_id"),
        F.col("_ex.authors").alias("authors"),
        F.col("_ex.authors_gabarito").alias("authors_gabarito"),
        F.lit(total).cast("bigint").alias("recoverable_rows"),
    )


def unknown_author_variants(catalog: DataFrame) -> DataFrame:
    """Distinct raw authors whose cleaned list holds 'unknown'."""
    parsed = lists.parse_list(F.col("authors"))
    clean = lists.fill_unknown_list(names.normalize_author_list(parsed))
    return (
        catalog.select("authors")
        .distinct()
        .withColumn("clean_authors", clean)
        .filter(lists.has_unknown(F.col("clean_authors")))
    )


def value_counts(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """Row count per value of a scalar or (exploded) array column; nulls out."""
    field = df.schema[col].dataType
    from pyspark.sql.types import ArrayType

    values = df.select(F.explode(col).alias(out)) if isinstance(field, ArrayType) else df.select(F.col(col).alias(out))
    return values.filter(F.col(out).isNotNull()).groupBy(out).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def audit_sample(pairs: DataFrame, n: int = 20, seed: int = 42, cols=("categories", "categories_clean")) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) rows.

    Rows are ordered by a seeded hash of their values, so the choice does not
    depend on partitioning and every row can be chosen; the cut is a
    distributed top-n.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return pairs.withColumn("_k", key).orderBy("_k", *cols).limit(n).drop("_k")


def mapping_accuracy(audit: DataFrame, mapping: DataFrame) -> DataFrame:
    """Hand grades of an earlier mapping beside the current genre per term."""
    current = mapping.select(F.col("term").alias("categories"), F.col("genre").alias("current_genre"))
    return audit.join(current, "categories", "left").select(
        "categories",
        F.col("categories_clean").alias("audited_genre"),
        "correct",
        "current_genre",
        F.when(F.col("current_genre").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("current_genre") == F.col("categories_clean"))
        .alias("same"),
    )


def coverage_counts(feed: DataFrame, clean: DataFrame, min_ratings: int = 30) -> DataFrame:
    """Feed rows, distinct reviews, clean rows, known-reader rows, eligible rows.

    Both inputs are stacked with a marker and counted in one aggregate.
    """
    stacked = feed.select(
        F.lit(True).alias("_feed"),
        "review_id",
        F.lit(None).cast("string").alias("User_id"),
        F.lit(None).cast("bigint").alias("ratingsCount"),
    ).unionByName(clean.select(F.lit(False).alias("_feed"), "review_id", "User_id", "ratingsCount"))
    is_feed = F.col("_feed")
    known = ~is_feed & (F.col("User_id") != "Unknown")
    return stacked.agg(
        F.count_if(is_feed).cast("bigint").alias("feed_rows"),
        F.count_distinct(F.when(is_feed, F.col("review_id"))).cast("bigint").alias("reviews"),
        F.count_if(~is_feed).cast("bigint").alias("clean_rows"),
        F.count_if(known).cast("bigint").alias("known_user_rows"),
        F.count_if(known & (F.col("ratingsCount") >= min_ratings)).cast("bigint").alias("eligible_rows"),
    )


def popular_preview(clean: DataFrame, min_ratings: int = 30, n: int = 100) -> DataFrame:
    """The n smallest review ids among rows of popular editions."""
    return (
        clean.filter(F.col("ratingsCount") >= min_ratings)
        .select("review_id", "Id", "Title", "ratingsCount")
        .dropDuplicates(["review_id"])
        .orderBy("review_id")
        .limit(n)
    )


def repair_titles(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews that miss the catalogue only by case or spacing, with each title that they may belong to."""
    titles = catalog.select(F.col("Title").alias("catalog_title")).where("catalog_title IS NOT NULL").distinct()
    reviews = current.select("review_id", "Id", "Title").where("Title IS NOT NULL")
    unlinked = reviews.join(titles, reviews["Title"] == titles["catalog_title"], "left_anti")
    return (
        unlinked.withColumn("_spelled", text.spelled(F.col("Title")))
        .where("_spelled <> ''")
        .join(titles.withColumn("_spelled", text.spelled(F.col("catalog_title"))), "_spelled")
        .select("review_id", "catalog_title", "Id", "Title")
    )
