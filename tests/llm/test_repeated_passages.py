import hashlib
import random
from collections import Counter

import pytest

from bookpulse.llm.repeated_passages import WINDOW, compare_stretches, remove_repeated, stretches


def expected(texts):
    """Per text: bytes, removed bytes, removed runs and hash, by counting every passage."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone, end = bytearray(len(d)), 0
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i : i + WINDOW]] > 1:
                for k in range(max(i, end), i + WINDOW):
                    gone[k] = 1
                end = i + WINDOW
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    """Random words with passages put in at random places, near copies and periodic texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(60) for _ in range(4)]
    texts = [f"{prose(rng.randrange(40))} {rng.choice(shared)} {prose(rng.randrange(40))}" for _ in range(60)]
    long = prose(300)
    texts += [long, long[:700] + "X" + long[700:], long.replace(" a", " b"), prose(200), prose(200)]
    return [*texts, "ab" * 400, "z" * 199, "z" * 200, "y" * 201, "ab" * 99, None, "", texts[0], shared[1] * 3]


def test_every_passage_is_judged(spark, run):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sorted(tuple(r) for r in remove_repeated(docs, run).collect())
    assert rows == [(i, *e) for i, e in enumerate(expected(texts))]


def test_sample_tables(spark, sf001, run):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id")
    rows = sorted(tuple(r) for r in remove_repeated(docs, run).collect())
    source = docs.collect()
    assert rows == [(d["doc_id"], *e) for d, e in zip(source, expected([d["text"] for d in source]))]


def test_every_start_is_in_one_stretch(monkeypatch):
    from bookpulse.llm import repeated_passages

    data = (" ".join(t or "" for t in made_up_texts())).encode()
    for piece in (repeated_passages.PIECE, 1000):
        monkeypatch.setattr(repeated_passages, "PIECE", piece)
        found = stretches(data)
        assert [i for a, b, _ in found for i in range(a, b + 1)] == list(range(len(data) - WINDOW + 1))


def test_crowded_anchors_give_the_same_passages(spark, run):
    rng = random.Random(9)
    core = bytes(rng.choices(b"abcdef", k=190))
    rows = [(i % 2, i, bytes(rng.choices(b"xyz", k=6)) + core + bytes(rng.choices(b"xyz", k=6))) for i in range(300)]
    table = spark.createDataFrame(rows, "anchor long, content long, text binary")
    few = {(r[0], r[1]): sorted(r[2]) for r in compare_stretches(table, run, shard_rows=10).collect()}
    all_ = {(r[0], r[1]): sorted(r[2]) for r in compare_stretches(table, run, shard_rows=4000).collect()}
    assert few == all_ and few


def test_odd_rows(spark, odd_docs, run):
    found = remove_repeated(odd_docs, run)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert (rows[8]["n_removed"], rows[9]["n_removed"]) == (300_000, 100_000)
    assert remove_repeated(odd_docs.limit(0), run).count() == 0


@pytest.mark.parametrize("text", [b"", b"a" * 199])
def test_short_texts_have_no_stretch(text):
    assert stretches(text) == []
