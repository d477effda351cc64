"""Declared schemas of the input tables.

Reading with a declared schema keeps jobs independent of how a file was
written and makes a missing or renamed column fail loudly at plan time.
"""

from pyspark.sql import types as T

BOOK_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("Id", T.StringType()),
        T.StructField("Title", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("User_id", T.StringType()),
        T.StructField("profileName", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("time", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BOOK_CATALOG = T.StructType(
    [
        T.StructField("Title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("previewLink", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("publishedDate", T.StringType()),
        T.StructField("infoLink", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("ratingsCount", T.DoubleType()),
    ]
)

VECTOR = T.ArrayType(T.FloatType())

REVIEW_VECTORS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("Id", T.StringType()),
        T.StructField("text_embedding", VECTOR),
    ]
)

TERM_VECTORS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("text_embedding", VECTOR),
    ]
)

ASPECT_PROMPTS = T.StructType(
    [
        T.StructField("aspect", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("text_embedding", VECTOR),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("kind", T.StringType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

MAPPING_AUDIT = T.StructType(
    [
        T.StructField("categories", T.StringType()),
        T.StructField("categories_clean", T.StringType()),
        T.StructField("correct", T.BooleanType()),
    ]
)

SCHEMAS = {
    "book_reviews": BOOK_REVIEWS,
    "book_catalog": BOOK_CATALOG,
    "review_vectors": REVIEW_VECTORS,
    "term_vectors": TERM_VECTORS,
    "aspect_prompts": ASPECT_PROMPTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
    "mapping_audit": MAPPING_AUDIT,
}
