"""Language identification with one bit-sliced Bloom filter for all languages.

Each language is described by its most frequent letter n-grams.  The filters
of all languages share their hash positions, and each position holds one bit
per language, so one lookup returns every language that contains an n-gram.
A text's n-grams are looked up, the hits are counted per language, the counts
are corrected for the filter's false positives, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Returned for texts that are null or hold no letter.
UNDETERMINED = "und"
ORDERS = (2, 3, 4)
PROBES = 2
#: Characters looked at together; longer texts are read in overlapping pieces.
PIECE = 1 << 20
#: N-grams looked up at once; each takes a byte for every language.
TOGETHER = 1 << 16
_SPACE = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _pieces(text: str):
    """Lower-case code points with every run of other characters as one space."""
    step = PIECE - max(ORDERS)
    for at in range(0, max(len(text), 1), step):
        codes = np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[codes]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        inner = np.where(letter, codes, _SPACE)[keep].astype(np.uint64)
        if letter.any():
            yield np.concatenate(([np.uint64(_SPACE)], inner, [np.uint64(_SPACE)] if letter[-1] else []))


def ngrams(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the text's letter n-grams, repeats included, some at a time."""
    for codes in _pieces(text):
        codes = codes.astype(np.uint64)
        for n in ORDERS:
            if len(codes) >= n:
                h = np.full(len(codes) - n + 1, n, np.uint64)
                for k in range(n):
                    h = (h ^ codes[k : len(codes) - n + 1 + k]) * _MIX
                    h ^= h >> np.uint64(29)
                yield from np.split(h, range(TOGETHER, len(h), TOGETHER))


def _slots(hashes: np.ndarray, size: int):
    for k in range(PROBES):
        yield ((hashes >> np.uint64(24 * k)) & np.uint64(size - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[slot]`` holds one bit per language, 64 languages to a word."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        most = max((len(g) for g in grams.values()), default=1)
        size = 1 << int(np.ceil(np.log2(16 * max(most, 64))))
        masks = np.zeros((size, (len(languages) + 63) // 64 or 1), np.uint64)
        rate = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit = np.uint64(1) << np.uint64(i % 64)
            for slots in _slots(grams[language], size):
                masks[slots, i // 64] |= bit
            rate[i] = ((masks[:, i // 64] & bit) != 0).mean() ** PROBES
        return cls(languages, masks, rate)

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram the bitmask of the languages whose filter holds it."""
        found = None
        for slots in _slots(hashes, len(self.masks)):
            found = self.masks[slots] if found is None else found & self.masks[slots]
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        hits, total = np.zeros(len(self.languages), np.int64), 0
        for hashes in ngrams(text or ""):
            bits = np.unpackbits(self.containing(hashes).view(np.uint8), axis=1, bitorder="little")
            hits += bits.sum(axis=0, dtype=np.int64)[: len(hits)]
            total += len(hashes)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        hits = hits / total
        share = np.clip((hits - self.false_positives) / (1 - self.false_positives), 0, None)
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum()) if share[best] > 0 else 0.0


def learn_filters(
    labelled: DataFrame, documents_per_language: int = 4000, grams_per_language: int = 6000
) -> LanguageFilters:
    """Filters from rows with ``text`` and ``lang``; rows with a null in either are skipped.

    At most about ``documents_per_language`` texts of each language are read,
    chosen by a hash of the text, and the ``grams_per_language`` most frequent
    n-grams of each language enter its filter (ties by hash).  Both bounds keep
    the filters' size independent of the corpus.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.least(F.lit(1.0), documents_per_language / F.col("n"))
    # one row per language, of which the masks hold a bit each
    sample = rows.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)
    )

    none = np.empty(0, np.uint64)

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([none, *(h for t in texts for h in ngrams(t))]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    totals = (
        sample.select("text", "lang")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= grams_per_language)
    grams = top.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilters.build({r["lang"]: np.array(r["grams"], np.int64).view(np.uint64) for r in grams})


def has_letter(text: Column) -> Column:
    """Whether ``text`` holds a letter of any script; false for null."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return found(text)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    Null texts and texts without a letter get ``und`` and 0.  Columns of these
    names that ``docs`` already has are replaced; all others are kept.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["lang", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*kept, predict("text").alias("_found"))
    return found.select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
