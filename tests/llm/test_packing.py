import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from bookpulse.llm.packing import encode, load_encoding, pack_documents, plan_best_fit
from bookpulse.llm.queries import tokenizer_file


def check(rows, docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in docs.items()}
    pieces, places = {}, {}
    for r in rows:
        part = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert sum(n for _, _, n in found) == len(ids[i])
        assert all(n == capacity for _, _, n in found[1:])
    for found in places.values():
        at = 0
        for offset, n in sorted(found):
            assert offset == at
            at += n
        assert at <= capacity
    return len(places), sum(map(len, ids.values()))


def test_round_trip(spark, sf01, run):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = pack_documents(docs, run, tokenizer_file(), 2048).collect()
    sequences, tokens = check(rows, {r["doc_id"]: r["text"] for r in docs.collect()}, 2048)
    assert sequences <= 1.01 * tokens / 2048 + 1


def test_odd_rows(spark, odd_docs, run):
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = pack_documents(docs, run, tokenizer_file(), 64).collect()
    check(rows, {r["doc_id"]: r["text"] for r in docs.collect()}, 64)
    again = pack_documents(odd_docs, run, tokenizer_file(), 64).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in again}) == len(again) > len(rows)
    assert pack_documents(odd_docs.limit(0), run, tokenizer_file(), 64).count() == 0


def test_plan_equals_best_fit_piece_by_piece():
    rng = random.Random(3)
    for capacity in (7, 20, 64):
        counts = {n: rng.randrange(0, 40) for n in range(1, capacity + 1)}
        free = []
        for n in sorted(counts, reverse=True):
            for _ in range(counts[n]):
                fit = min((f for f in free if f >= n), default=None)
                if fit is None:
                    free.append(capacity - n)
                else:
                    free[free.index(fit)] -= n
        plan = plan_best_fit({n: c for n, c in counts.items() if c}, capacity)
        used = max(r.first_sequence + r.sequences for r in plan.itertuples())
        assert used == len(free)
        assert (plan.sequences * plan.each).sum() == sum(counts.values())


def test_vocabulary_gives_the_tokenizers_ids():
    encoding, tokenizer = load_encoding(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(5)
    alphabet = "ab cdE'\n\t  .,!?0189éßñ日本½  \u0085_-<|>"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)]
    for text in [*texts, "don't I'LL we've", "a<|endoftext|>b", os.linesep * 9]:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_white_space():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for text in (" " * 2_000_000 + "a<|endoftext|>", "b" + "\n" * 400_000):
        assert encode(tokenizer_file(), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
