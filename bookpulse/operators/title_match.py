"""Titles that differ by typing errors or a subtitle, matched by their shared character triples.

Titles of one catalogue are built from the same words, so hardly a triple is
rare enough to tell them apart.  Both sides are therefore parted into blocks,
and each pair of blocks meets in one task, which lists the titles of every
triple once and counts from these lists what a title shares with the others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import text

#: Texts of either side that meet in one task, at most about.
LEFT_TOGETHER = 2048
RIGHT_TOGETHER = 32_768


def triples(s: str) -> np.ndarray:
    """The distinct sequences of three characters, each as one number; none for shorter texts."""
    c = np.frombuffer(s.encode("utf-32-le"), np.uint32).astype(np.int64)
    # a character takes at most 21 bits
    return np.unique(c[:-2] << 42 | c[1:-1] << 21 | c[2:])


def compare_blocks(least: float):
    """The task that finds the similar pairs between some texts ``l`` and some texts ``r``."""

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            sets = [triples(s) for s in right["r"]]
            sizes = np.array([len(s) for s in sets])
            members = np.concatenate(sets)
            order = np.argsort(members, kind="stable")
            known, starts = np.unique(members[order], return_index=True)
            holders = np.split(np.repeat(np.arange(len(sets)), sizes)[order], starts[1:])
            place = dict(zip(known.tolist(), holders))
            for s in left["l"]:
                mine = triples(s)
                lists = [place[t] for t in mine.tolist() if t in place]
                if not lists:
                    continue
                shared = np.bincount(np.concatenate(lists), minlength=len(sets))
                # what is shared is at least that share of this text's own triples
                near = np.flatnonzero(shared >= max(1, len(mine) * least - 1e-6))
                similarity = shared[near] / (len(mine) + sizes[near] - shared[near])
                near, similarity = near[similarity >= least], similarity[similarity >= least]
                if len(near):
                    found.append(pd.DataFrame({"l": s, "r": right["r"].to_numpy()[near], "similarity": similarity}))
        return pd.concat(found) if found else pd.DataFrame({"l": [], "r": [], "similarity": []})

    return compare


def similar_texts(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """(``l``, ``r``, ``similarity``) of all texts ``l`` of ``left`` and ``r`` of ``right`` that are similar enough.

    The similarity is the number of triples in both over that in either.
    """
    left = left.select("l").where(F.length("l") >= 3).distinct().checkpoint()
    right = right.select("r").where(F.length("r") >= 3).distinct().checkpoint()
    n_left, n_right = math.ceil(left.count() / LEFT_TOGETHER), math.ceil(right.count() / RIGHT_TOGETHER)

    def own(name: str, blocks: int) -> F.Column:
        return F.pmod(F.xxhash64(name), F.lit(max(1, blocks))).cast("int")

    def every(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))

    left = left.select("l", own("l", n_left).alias("i"), every(n_right).alias("j"))
    right = right.select("r", every(n_left).alias("i"), own("r", n_right).alias("j"))
    pairs = left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
    return pairs.applyInPandas(compare_blocks(least), "l string, r string, similarity double")


def recover_by_similar_title(current: DataFrame, lookup: DataFrame, least: float = 0.5) -> DataFrame:
    """For each reviewed title without known authors, the similar catalogue titles with theirs.

    ``lookup`` holds ``Title`` and ``authors_gabarito``; ``reviews`` counts the
    current reviews of the title.
    """
    known = lookup.select(F.col("Title").alias("catalog_title"), "authors_gabarito")
    titles = current.where("Title IS NOT NULL").groupBy("Title").agg(F.count("*").alias("reviews"))
    lacking = titles.join(known, titles["Title"] == known["catalog_title"], "left_anti")
    # Both are read again to name the pairs; without checkpoints all reviews would be shuffled a second time.
    lacking = lacking.withColumn("l", text.spelled(F.col("Title"))).checkpoint()
    known = known.withColumn("r", text.spelled(F.col("catalog_title"))).checkpoint()
    pairs = similar_texts(lacking, known, least)
    return lacking.join(pairs, "l").join(known, "r").select(
        "Title", "catalog_title", "reviews", "authors_gabarito", "similarity"
    )
