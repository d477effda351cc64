import math
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from bookpulse.llm.common import fold
from bookpulse.llm.ngram_model import (
    END,
    _texts_together,
    discounts,
    pack_columns,
    score_texts,
    train,
    unpack_columns,
    word_keys,
)

TEXTS = ["a b a b c", "a b d", "B a c c", "", "d d d a b", "c a b a", "e f g", "e g"]


def kneser_ney(texts):
    """The model's probability as a plain function of the two words before and the word."""
    lines = [["<s>", "<s>", *(t or "").lower().split(), "</s>"] for t in texts]
    triples = Counter(p for line in lines for p in zip(line, line[1:], line[2:]))
    pairs = Counter((v, w) for _, v, w in triples)
    before = Counter(w for _, w in pairs)
    c, d, e = (discounts(np.array([sum(n == k for n in x.values()) for k in (1, 2, 3, 4)])) for x in (triples, pairs, before))
    spread = sum(e[min(n, 3)] for n in before.values()) / len(pairs)

    def mixed(counts, context, w, discount, low):
        after = [n for key, n in counts.items() if key[:-1] == context]
        if not after:
            return low
        n = counts[*context, w]
        return max(n - discount[min(n, 3)], 0) / sum(after) + sum(discount[min(x, 3)] for x in after) / sum(after) * low

    def chance(u, v, w):
        low = max(before[w] - e[min(before[w], 3)], 0) / len(pairs) + spread / (len(before) + 1)
        return mixed(triples, (u, v), w, c, mixed(pairs, (v,), w, d, low))

    return chance, before


#: Counts beyond one byte, a pair with many followers and a word after many others.
LARGE = [*TEXTS, *["a b c"] * 300, *(f"a b w{k}" for k in range(300)), *(f"w{k} b a" for k in range(300))]


@pytest.mark.parametrize("texts", [TEXTS, LARGE], ids=["small", "large"])
def test_scores_match_the_formula(spark, run, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = train(docs, run)
    chance, words = kneser_ney(texts)
    tests = [*TEXTS, "a x b", "x y", None, "a b w7", "w7 b a", "w7 b w8"]
    rows = score_texts(spark.createDataFrame([(t,) for t in tests], "text string").coalesce(1), model).collect()
    tokens = [w for t in texts for w in [*t.lower().split(), "</s>"]]
    counts = Counter(tokens)
    for r in rows:
        line = ["<s>", "<s>", *(r["text"] or "").lower().split(), "</s>"]
        assert r["lm"]["score"] == pytest.approx(sum(math.log10(chance(*x)) for x in zip(line, line[1:], line[2:])), rel=1e-5)
        base = sum(math.log10((counts[w] + 1) / (len(tokens) + len(counts) + 1)) for w in line[2:])
        assert r["lm"]["base_score"] == pytest.approx(base)
        assert (r["lm"]["n_tokens"], r["lm"]["n_known"]) == (len(line) - 2, sum(w in counts for w in line[2:]))
    for u, v in product(["<s>", *list(words)[:9], "never seen"], repeat=2):
        assert sum(chance(u, v, w) for w in [*words, "unknown"]) == pytest.approx(1)


def test_the_word_before_the_last_counts(spark, run):
    model = train(spark.createDataFrame([("a x b",), ("c x d",)] * 5, "text string"), run)
    rows = score_texts(spark.createDataFrame([("a x b",), ("a x d",)], "text string"), model).collect()
    scores = {r["text"]: r["lm"]["score"] for r in rows}
    assert scores["a x b"] > scores["a x d"] + 0.1


def test_shards_give_the_same_model(spark, sf001, run, monkeypatch):
    from bookpulse.llm import ngram_model
    from bookpulse.llm.common import RunFolder

    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    one = {r["doc_id"]: r["lm"] for r in score_texts(docs, train(docs, run)).collect()}
    monkeypatch.setattr(ngram_model, "SHARD_CHARACTERS", 20_000)
    many = {r["doc_id"]: r["lm"] for r in score_texts(docs, train(docs, RunFolder(spark, "test"))).collect()}
    assert one.keys() == many.keys()
    for i in one:
        assert tuple(one[i]) == pytest.approx(tuple(many[i]), rel=1e-9)


def test_held_out_texts_score_better_than_by_single_words(spark, sf01, run):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").dropDuplicates(["text"])
    held_out = fold(docs["doc_id"], 7) == 2
    rows = score_texts(docs.where(held_out), train(docs.where(~held_out), run)).collect()
    assert sum(r["lm"]["score"] for r in rows) > sum(r["lm"]["base_score"] for r in rows)


def test_odd_rows(spark, odd_docs, run):
    assert score_texts(odd_docs, train(odd_docs, run)).count() == odd_docs.count()
    from bookpulse.llm.common import RunFolder

    untrained = score_texts(odd_docs, train(odd_docs.limit(0), RunFolder(spark, "test"))).collect()
    assert {(r["lm"]["n_known"], r["lm"]["score"]) for r in untrained} == {(0, 0.0)}


def test_each_different_word_is_hashed_once():
    texts = [" a B\tb\n", None, "", "  ", "\x0ba\x0cÉ é\r\r\na", "a\x1cb a\x85b a\x00 a\u00a0b", "A b c" * 50, None]
    keys, place, ends = _texts_together(pd.Series(texts))
    alone = [word_keys(t) for t in texts]
    assert keys[place].tolist() == np.concatenate(alone).tolist()
    assert ends.tolist() == (np.cumsum([len(k) for k in alone]) - 1).tolist()
    assert len(keys) == len(set(keys.tolist()))


def test_packed_columns_return():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64))
    table = unpack_columns(pack_columns(keys, np.arange(500)), 2)
    assert (table[0] == keys).all() and (table[1] == np.arange(500)).all()
    assert word_keys(None).tolist() == END.tolist()
