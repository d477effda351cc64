"""Text encoders: functions that add a dense vector column.

Two kinds are provided:

* ``hashing_encoder``: signed feature hashing (Weinberger et al., ICML 2009)
  written with SQL expressions, so it runs in the JVM and needs no model.
  It is lexical: it does not know that "soccer" is a sport.
* ``batch_encoder``: wraps a user's batch model (a function from a list of
  strings to an ``(n, dim)`` array) in an iterator pandas UDF, so the model
  is loaded once per task and fed Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse.functions import text, vectors
from bookpulse.functions.columns import let
from bookpulse.functions.lists import parse_list
from bookpulse.operators.scoring import usable_vectors

Encoder = Callable[[Column], Column]


def hashing_encoder(dim: int = 32, seed: int = 42) -> Encoder:
    """Signed hashing of lower-case a-z tokens into ``dim`` buckets, unit length."""

    def encode(col: Column) -> Column:
        tokens = text.clean_tokens(col)

        def bucket(t: Column) -> Column:
            return F.pmod(F.xxhash64(F.lit(seed), t), F.lit(dim))

        def sign(t: Column) -> Column:
            return F.when(F.pmod(F.xxhash64(F.lit(seed + 1), t), F.lit(2)) == 0, 1.0).otherwise(-1.0)

        def summed(hashed: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.lit(dim - 1)),
                lambda i: F.aggregate(
                    F.filter(hashed, lambda h: h["bucket"] == i), F.lit(0.0), lambda acc, h: acc + h["sign"]
                ),
            )

        hashed = F.transform(tokens, lambda t: F.struct(bucket(t).alias("bucket"), sign(t).alias("sign")))
        return vectors.unit(let(hashed, summed))

    return encode


def batch_encoder(model_factory: Callable[[], Callable[[list[str]], np.ndarray]]) -> Encoder:
    """Distributed batch inference with a user-supplied model.

    ``model_factory`` is called once per task (not per batch) and returns a
    function mapping a list of strings to an ``(n, dim)`` array.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for batch in batches:
            out = np.asarray(model(batch.fillna("").tolist()), dtype=np.float32)
            yield pd.Series(list(out))

    return lambda col: encode_batches(col)


def missing_vectors(
    reviews: DataFrame,
    terms: DataFrame,
    review_vectors: DataFrame,
    term_vectors: DataFrame,
    encoder: Encoder,
    max_chars: int = 140,
) -> DataFrame:
    """Vectors for the reviews and category terms that have no usable one yet.

    Returns kind (``review`` or ``term``), key, Id (a review's edition), text
    (what was encoded) and text_embedding.
    """
    known = usable_vectors(review_vectors).select("review_id")
    new_reviews = reviews.join(known, "review_id", "left_anti").select(
        F.lit("review").alias("kind"),
        F.col("review_id").cast("string").alias("key"),
        "Id",
        text.truncate_text(F.col("text"), max_chars).alias("text"),
    )
    new_terms = terms.join(term_vectors.select("term"), "term", "left_anti").select(
        F.lit("term").alias("kind"), F.col("term").alias("key"), F.lit(None).cast("string").alias("Id"), F.col("term").alias("text")
    )
    missing = new_reviews.unionByName(new_terms)
    return missing.withColumn("text_embedding", encoder(F.col("text")).cast("array<float>"))


def completed_vectors(new: DataFrame, review_vectors: DataFrame, term_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The review and the term vector table with the rows of :func:`missing_vectors` added."""
    reviews = new.where("kind = 'review'").select(F.col("key").cast("bigint").alias("review_id"), "Id", "text_embedding")
    terms = new.where("kind = 'term'").select(F.col("key").alias("term"), "text_embedding")
    return (
        usable_vectors(review_vectors).select(*reviews.columns).unionByName(reviews),
        term_vectors.select(*terms.columns).unionByName(terms),
    )


def corpus_inputs(reviews: DataFrame, catalog: DataFrame, prompts: DataFrame, max_chars: int = 140) -> DataFrame:
    """What is encoded of reviews, category terms and aspect prompts.

    Reviews are encoded from the first ``max_chars`` characters of their raw
    text; category terms are the distinct cleaned terms of the catalogue.
    Returns kind, key and input.
    """
    r = reviews.select(
        F.lit("review").alias("kind"),
        F.col("review_id").cast("string").alias("key"),
        text.truncate_text(F.col("text"), max_chars).alias("input"),
    )
    terms = (
        catalog.select(F.explode(parse_list(F.col("categories"))).alias("raw"))
        .select(text.clean_category_term(F.col("raw")).alias("term"))
        .filter(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
        .select(F.lit("term").alias("kind"), F.col("term").alias("key"), F.col("term").alias("input"))
    )
    p = prompts.select(F.lit("prompt").alias("kind"), F.col("aspect").alias("key"), F.col("prompt").alias("input"))
    return r.unionByName(terms).unionByName(p)
