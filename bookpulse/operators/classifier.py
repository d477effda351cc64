"""A satisfied-reader classifier over cleaned review text (Spark ML).

Tokens of the cleaned text are hashed into term frequencies, weighted by
inverse document frequency and fed to a logistic regression.  Training and
scoring are distributed; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_MODULUS = 5


def is_test(review_id: F.Column) -> F.Column:
    """Held-out rows: review_id % 5 = 0."""
    return F.pmod(review_id, F.lit(TEST_MODULUS)) == 0


def rating_pipeline(num_features: int = 1 << 16, reg: float = 0.02) -> Pipeline:
    """Unigrams and bigrams -> hashed TF-IDF -> logistic regression."""
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=" ", toLowercase=False)
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    tf1 = HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=num_features)
    tf2 = HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=num_features)
    idf1 = IDF(inputCol="_tf1", outputCol="_idf1", minDocFreq=2)
    idf2 = IDF(inputCol="_tf2", outputCol="_idf2", minDocFreq=2)
    features = VectorAssembler(inputCols=["_idf1", "_idf2"], outputCol="_features")
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", maxIter=50, regParam=reg, elasticNetParam=0.0
    )
    return Pipeline(stages=[tokens, bigrams, tf1, tf2, idf1, idf2, features, lr])


def train_and_score(reviews: DataFrame) -> DataFrame:
    """Fit on non-held-out reviews, score held-out ones.

    ``reviews`` has review_id, clean_text and score; rows with null score are
    unused.  Returns review_id, label, probability and predicted.
    """
    labelled = reviews.filter(F.col("score").isNotNull()).select(
        "review_id",
        F.coalesce(F.col("clean_text"), F.lit("")).alias("_text"),
        (F.col("score") >= 4).alias("label"),
        (F.col("score") >= 4).cast("double").alias("_label"),
    )
    train = labelled.filter(~is_test(F.col("review_id")))
    test = labelled.filter(is_test(F.col("review_id")))
    model = rating_pipeline().fit(train)
    scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "review_id",
        "label",
        "probability",
        (F.col("probability") >= 0.5).alias("predicted"),
    )
