"""Review scoring: text statistics, aspect closeness, sentiment, vectors.

Features are computed for eligible reviews (known reader, popular edition).
Aspect scores measure how closely a review's vector points toward each
aspect prompt (topic closeness, not approval).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import labels, sentiment, text, vectors
from bookpulse.operators.cleaning import eligible
from bookpulse.sources.tables import collect_bounded

ASPECTS = ["plot", "style", "pacing"]
VECTOR_DIM = 32

# Reference tables inlined into expressions; bigger ones are refused.
MAX_LEXICON = 50_000
MAX_PROMPTS = 64


def text_stats(df: DataFrame, col: str = "clean_text") -> DataFrame:
    """review_length and unique_words of cleaned text split on one space."""
    return df.withColumn("review_length", text.word_count(F.col(col))).withColumn(
        "unique_words", text.unique_word_count(F.col(col))
    )


def distinct_vectors(review_vectors: DataFrame) -> DataFrame:
    """One row per review_id (rows sharing a review_id are copies)."""
    return review_vectors.dropDuplicates(["review_id"])


def usable_vectors(review_vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Distinct review vectors that are non-null and exactly ``dim`` long."""
    return distinct_vectors(review_vectors).filter(vectors.is_usable(F.col("text_embedding"), dim))


def l2_normalize(df: DataFrame, col: str = "text_embedding") -> DataFrame:
    """Scale each vector to unit length; an all-zero vector stays zero."""
    return df.withColumn(col, vectors.unit(F.col(col)))


def prompt_vectors(aspect_prompts: DataFrame) -> dict[str, list[float]]:
    """Aspect name -> raw prompt vector (a fixed table of a few rows)."""
    rows = collect_bounded(aspect_prompts.select("aspect", "text_embedding"), MAX_PROMPTS, "aspect prompts")
    return {r["aspect"]: [float(x) for x in r["text_embedding"]] for r in rows}


def aspect_columns(vec: F.Column, prompts: dict[str, list[float]], aspects=ASPECTS) -> list[F.Column]:
    """max(0, cosine(vec, prompt)) per aspect; 0 for an all-zero vector."""
    n = vectors.norm(vec)
    out = []
    for aspect in aspects:
        p = prompts[aspect]
        p_norm = sum(x * x for x in p) ** 0.5
        cos = F.when((n == 0) | F.lit(p_norm == 0), F.lit(0.0)).otherwise(
            vectors.dot(vec, vectors.literal_vector(p)) / (n * F.lit(p_norm))
        )
        out.append(F.when(cos < 0, F.lit(0.0)).otherwise(cos).alias(f"aspect_{aspect}"))
    return out


def aspect_scores(review_vectors: DataFrame, aspect_prompts: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Per review with a usable vector, its three aspect scores."""
    prompts = prompt_vectors(aspect_prompts)
    return usable_vectors(review_vectors, dim).select(
        "review_id", *aspect_columns(F.col("text_embedding"), prompts)
    )


def vector_features(review_vectors: DataFrame, aspect_prompts: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Unit vector and aspect scores per review with a usable vector."""
    prompts = prompt_vectors(aspect_prompts)
    vec = F.col("text_embedding")
    return usable_vectors(review_vectors, dim).select(
        "review_id",
        vectors.unit(vec).alias("unit_embedding"),
        *aspect_columns(vec, prompts),
    )


def lexicon_rows(lexicon: DataFrame) -> list:
    """The lexicon as (token, valence, kind) rows; more than MAX_LEXICON are refused."""
    rows = lexicon.select("token", "valence", "kind").where(F.col("token").isNotNull())
    return [(r.token, r.valence, r.kind) for r in collect_bounded(rows, MAX_LEXICON, "sentiment lexicon")]


def sentiment_compound(df: DataFrame, lexicon: DataFrame, col: str, out: str = "compound") -> DataFrame:
    """Add the compound score of a cleaned text column; each row is scored on its own."""
    return df.withColumn(out, sentiment.compound_score(F.col(col), lexicon_rows(lexicon)))


def sentiment_text(df: DataFrame, lexicon: DataFrame, col: str = "clean_summary") -> DataFrame:
    """Add ``compound`` and the label ``sentiment_text`` of a cleaned column."""
    scored = sentiment_compound(df, lexicon, col)
    return scored.withColumn("sentiment_text", labels.sentiment_label(F.col("compound"), F.col(col)))


def analyze_reviews(
    mapped: DataFrame,
    review_vectors: DataFrame,
    aspect_prompts: DataFrame,
    lexicon: DataFrame,
    min_ratings: int = 30,
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Attach review features to every genre-mapped review row.

    Eligible reviews get text statistics, aspect scores (0.0 without a
    usable vector), sentiment of the cleaned summary and their unit vector;
    other reviews get 0, 0.0, 'neutro' and a null vector.  Every row gets
    the label of its star score.  Row count is unchanged.

    Per-review features depend only on the review's own columns, so they are
    computed on each mapped row without a join back; the only exchange is
    the left join to the deduplicated vector features by review_id.
    """
    feats = vector_features(review_vectors, aspect_prompts, dim)
    is_eligible = eligible(mapped, min_ratings)
    summary = F.lower(F.coalesce(F.col("clean_summary"), F.lit("")))
    rows = mapped.withColumn("_eligible", is_eligible).withColumn("_summary", summary)
    rows = sentiment_compound(rows, lexicon, "_summary")
    joined = rows.join(feats, "review_id", "left")
    el = F.col("_eligible")
    out = joined.select(
        *[c for c in mapped.columns],
        F.when(el, F.coalesce(text.word_count(F.col("clean_text")), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("review_length"),
        F.when(el, F.coalesce(text.unique_word_count(F.col("clean_text")), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("unique_words"),
        *[
            F.when(el, F.coalesce(F.col(f"aspect_{a}"), F.lit(0.0))).otherwise(F.lit(0.0)).alias(f"aspect_{a}")
            for a in ASPECTS
        ],
        F.when(el, labels.sentiment_label(F.col("compound"), F.col("_summary")))
        .otherwise(F.lit(labels.NEUTRAL))
        .alias("sentiment_text"),
        labels.rating_label(F.col("score")).alias("sentiment_score"),
        F.when(el, F.col("unit_embedding")).alias("text_embedding"),
        el.alias("eligible"),
    )
    return out


def review_vector_table(analyzed: DataFrame) -> DataFrame:
    """Unit vectors of eligible reviews: one row per review_id with Id."""
    return (
        analyzed.filter(F.col("text_embedding").isNotNull())
        .select("review_id", "Id", "text_embedding")
        .dropDuplicates(["review_id"])
    )


def attach_features(mapped: DataFrame, features: DataFrame) -> DataFrame:
    """Left join per-review features onto every mapped row by review_id."""
    return mapped.join(features, "review_id", "left")


def fill_feature_defaults(df: DataFrame) -> DataFrame:
    """Null lengths -> 0, null aspects -> 0.0, null sentiment -> 'neutro'."""
    return df.fillna(
        {
            "review_length": 0,
            "unique_words": 0,
            "aspect_plot": 0.0,
            "aspect_style": 0.0,
            "aspect_pacing": 0.0,
            "sentiment_text": labels.NEUTRAL,
        }
    )
