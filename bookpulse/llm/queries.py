"""The corpus operators run on the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page or piece of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import (
    curve_neighbours,
    exact_dedup,
    language_id,
    mixing,
    ngram_model,
    packing,
    page_text,
    personal_data,
    repeated_passages,
    secret_scan,
    simhash,
    token_alignment,
    vector_codes,
)
from bookpulse.llm.common import RunFolder, fold, read

#: Tokens in a packed sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The sentencepiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts that are equal but for the case of A-Z, and which row stays."""
    return exact_dedup.copy_groups(read(spark, data_dir, "documents"), RunFolder(spark, "exact-copies"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the components they form."""
    return simhash.near_copies(read(spark, data_dir, "documents"), RunFolder(spark, "near-copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probabilities that bring source, language and topic to their target shares."""
    return mixing.mix(read(spark, data_dir, "documents"), RunFolder(spark, "source-mix"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2048."""
    docs = read(spark, data_dir, "documents")
    return packing.pack_documents(docs, RunFolder(spark, "packing"), tokenizer_file(), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(docs["doc_id"], 5) == 0
    filters = language_id.learn_filters(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), filters)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found by patterns and by how random a string looks."""
    docs = read(spark, data_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train_ratios(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return curve_neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), RunFolder(spark, "neighbours"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read(spark, data_dir, "pages"), RunFolder(spark, "page-text"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that occur again are removed."""
    return repeated_passages.remove_repeated(read(spark, data_dir, "documents"), RunFolder(spark, "passages"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", fold(docs["doc_id"], 7) == 2)
    model = ngram_model.train(docs.where("NOT held_out"), RunFolder(spark, "language-model"))
    return ngram_model.score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "lm.n_tokens",
        "lm.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "lm.base_score",
        "lm.score",
        F.pow(F.lit(10.0), -F.col("lm.score") / F.col("lm.n_tokens")).alias("perplexity"),
    )


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_field(docs))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of 8 x 4 bits for every vector, with what they lose."""
    codes, books = vector_codes.learn_codes(read(spark, data_dir, "embeddings"), RunFolder(spark, "vector-codes"))
    digits = F.lower(F.hex("code")).alias("code")
    digest = F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(codes).select("vec_id", digits, "error", "label_error", digest)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    docs = read(spark, data_dir, "documents")
    return token_alignment.align_tokenizers(docs, RunFolder(spark, "alignment"), tokenizer_file(), piece_file())
