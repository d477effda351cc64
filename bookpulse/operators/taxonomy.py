"""Genre folding: free-form category terms mapped to frequent anchor terms.

Category terms of reviewed books are cleaned, counted over review rows, and
the most frequent terms become anchor genres.  Every distinct term is then
mapped to the anchor whose vector has the greatest cosine with its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions import text, vectors
from bookpulse.sources.tables import collect_bounded

UNKNOWN_GENRE = "unknown"

# The anchors are inlined into the matching expression; k is a parameter
# and this bounds what it may be.
MAX_ANCHORS = 4096


def explode_categories(clean: DataFrame, list_col: str = "categories_list") -> DataFrame:
    """One row per (review row, category element); null or empty lists and
    null elements give nothing; repeated elements give repeated rows."""
    return clean.select("*", F.explode(list_col).alias("category")).filter(
        F.col("category").isNotNull()
    )


def term_rows(clean: DataFrame, list_col: str = "categories_list") -> DataFrame:
    """Exploded rows with each element cleaned into ``categories``.

    Elements that clean to the empty string are dropped.
    """
    exploded = explode_categories(clean, list_col)
    return (
        exploded.withColumn("_term", text.clean_category_term(F.col("category")))
        .filter(F.col("_term") != "")
        .drop("categories", "category")
        .withColumnRenamed("_term", "categories")
    )


def term_counts(terms: DataFrame, col: str = "categories") -> DataFrame:
    """Review rows per cleaned term (partial aggregation before the shuffle)."""
    return terms.groupBy(F.col(col).alias("term")).agg(F.count(F.lit(1)).alias("rows"))


def top_anchors(counts: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent terms, ties by term ascending; rank 1..k."""
    top = counts.orderBy(F.col("rows").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", F.col("rows").cast("bigint"))


def nearest_anchor(
    terms: DataFrame,
    anchors: DataFrame,
    term_vectors: DataFrame,
    threshold: float = 0.30,
) -> DataFrame:
    """Best anchor by cosine for every distinct term.

    ``terms`` has a ``term`` column, ``anchors`` has ``rank`` and ``term``,
    ``term_vectors`` has ``term`` and ``text_embedding``.  An anchor without a
    vector is never chosen; ties go to the better-ranked anchor; a best
    cosine below ``threshold``, or a term without a vector, gives 'unknown'
    (with null similarity when the vector is missing).

    The at most k anchors are inlined as a constant array, so every term is
    matched inside its own row: no cross join and no shuffle of the terms.
    """
    anchor_rows = collect_bounded(
        anchors.join(term_vectors, "term", "inner")
        .select(
            "rank",
            "term",
            "text_embedding",
            vectors.norm(F.col("text_embedding")).alias("n"),
        )
        .orderBy("rank"),
        MAX_ANCHORS,
        "anchor list",
    )
    vec = F.col("text_embedding")
    v_norm = vectors.norm(vec)
    with_vec = terms.select("term").join(term_vectors, "term", "left")

    if not anchor_rows:
        return with_vec.select(
            "term",
            F.lit(UNKNOWN_GENRE).alias("genre"),
            F.lit(None).cast("double").alias("similarity"),
        )

    anchor_array = F.array(
        *[
            F.struct(
                F.lit(r["term"]).alias("term"),
                vectors.literal_vector(r["text_embedding"]).alias("v"),
                F.lit(float(r["n"])).alias("n"),
            )
            for r in anchor_rows
        ]
    )
    scored = F.transform(
        anchor_array,
        lambda a: F.struct(
            a["term"].alias("term"),
            F.when((a["n"] == 0) | (F.col("_vn") == 0), F.lit(0.0))
            .otherwise(vectors.dot(vec, a["v"]) / (F.col("_vn") * a["n"]))
            .alias("sim"),
        ),
    )
    best = F.aggregate(
        F.slice(F.col("_scored"), 2, len(anchor_rows)),
        F.get(F.col("_scored"), 0),
        lambda acc, x: F.when(x["sim"] > acc["sim"], x).otherwise(acc),
    )
    matched = (
        with_vec.withColumn("_vn", v_norm)
        .withColumn("_scored", F.when(vec.isNotNull(), scored))
        .withColumn("_best", F.when(vec.isNotNull(), best))
    )
    sim = F.col("_best")["sim"]
    return matched.select(
        "term",
        F.when(vec.isNull() | (sim < threshold) | sim.isNull(), F.lit(UNKNOWN_GENRE))
        .otherwise(F.col("_best")["term"])
        .alias("genre"),
        F.when(vec.isNull(), F.lit(None).cast("double")).otherwise(sim).alias("similarity"),
    )


def apply_genre_mapping(
    terms: DataFrame, mapping: DataFrame, col: str = "categories", out: str = "categories_clean"
) -> DataFrame:
    """Replace each term by its genre; a term absent from the mapping keeps
    its own value.  Row count is unchanged (the mapping is one row per term)."""
    m = mapping.select(F.col("term").alias("_map_term"), F.col("genre").alias("_genre"))
    return (
        terms.join(m, terms[col] == m["_map_term"], "left")
        .withColumn(out, F.coalesce(F.col("_genre"), F.col(col)))
        .drop("_map_term", "_genre")
    )


def genre_clusters(term_vectors: DataFrame, k: int = 50, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Cluster unit term vectors with k-means to propose a genre taxonomy.

    Each term gets a cluster id, the cluster's label (the member term
    closest to the centroid), its cosine to the centroid, and the cluster's
    size.  Training is distributed (Spark ML k-means||).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    usable = term_vectors.filter(
        F.col("text_embedding").isNotNull() & (vectors.norm(F.col("text_embedding")) > 0)
    ).select("term", vectors.unit(F.col("text_embedding")).alias("u"))
    points = usable.select("term", "u", array_to_vector(F.col("u")).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(points)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    center_array = F.array(*[vectors.literal_vector(c) for c in centers])
    assigned = model.transform(points).withColumn(
        "centroid_cosine",
        vectors.cosine(F.col("u"), F.get(center_array, F.col("cluster"))),
    )
    label = (
        assigned.groupBy("cluster")
        .agg(
            F.max_by("term", F.struct("centroid_cosine", F.col("term"))).alias("cluster_label"),
            F.count(F.lit(1)).alias("cluster_size"),
        )
    )
    return assigned.select("term", F.col("cluster").cast("int"), "centroid_cosine").join(
        label, "cluster", "left"
    ).select("term", "cluster", "cluster_label", "cluster_size", "centroid_cosine")
