import numpy as np

from bookpulse.llm import queries
from bookpulse.llm.language_id import LanguageFilters, identify_languages, learn_filters, ngrams


def test_held_out_accuracy(spark, sf01):
    found = queries.document_languages(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    rows = found.where("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_lookup_returns_every_language_that_holds_an_ngram():
    words = {f"l{i:03d}": np.arange(i, i + 50, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for i in range(0, 700, 10)}
    filters = LanguageFilters.build(words)
    bits = np.unpackbits(filters.containing(words["l100"]).view(np.uint8), axis=1, bitorder="little")
    for i, name in enumerate(filters.languages):
        held = np.isin(words["l100"], words[name])
        assert bits[held, i].all()


def test_pieces_of_long_texts_miss_no_ngram(monkeypatch):
    from bookpulse.llm import language_id

    text = "a quick brown fox jumps over the lazy dog " * 40
    whole = {g for part in ngrams(text) for g in part.tolist()}
    monkeypatch.setattr(language_id, "PIECE", 100)
    assert whole <= {g for part in ngrams(text) for g in part.tolist()}


def test_odd_rows(spark, odd_docs):
    found = identify_languages(odd_docs, learn_filters(odd_docs))
    assert found.columns == [*odd_docs.columns, "lang_pred", "score"]
    rows = {r["text"]: r for r in found.collect()}
    assert {rows[t]["lang_pred"] for t in (None, "", "   \t\n", "42 !! 17")} == {"und"}
    assert rows["Same text here"]["lang_pred"] == "en"
    empty = odd_docs.limit(0)
    assert identify_languages(odd_docs, learn_filters(empty)).where("lang_pred <> 'und'").count() == 0
    assert identify_languages(empty, learn_filters(odd_docs)).count() == 0
