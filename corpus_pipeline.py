"""From raw documents to packed training sequences, in five written stages.

Each stage takes ``(spark, docs, data_dir)``.  Its result is written as Parquet
and read again as the next stage's ``docs``, so a lost executor never costs
more than the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import exact_dedup, language_id, mixing, packing, simhash
from bookpulse.llm.common import RunFolder, read
from bookpulse.llm.queries import SEQUENCE_TOKENS, tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    A document that doesn't say its language gets the one found in its text,
    which source mixing weighs it by.  Where no document says its language, none can be learned, and the letters alone decide.
    """
    filters = language_id.learn_filters(docs)
    if not filters.languages:
        return docs.where(language_id.has_letter(docs["text"]))
    found = language_id.identify_languages(docs, filters)
    found = found.where(found["lang_pred"] != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.remove_copies(docs, RunFolder(spark, "stage-exact"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: 3-word shingles, at most 2 bits apart."""
    return simhash.remove_near_copies(docs, RunFolder(spark, "stage-near"), shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that source, language and topic reach their target shares."""
    return mixing.sample_mix(docs, RunFolder(spark, "stage-mix"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, RunFolder(spark, "stage-pack"), tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    folder = RunFolder(spark, "pipeline")
    docs = read(spark, data_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = folder.save(stage(spark, docs, data_dir), f"{k}-{name.replace(' ', '-')}")
    return docs
