import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from bookpulse.llm.queries import piece_file, tokenizer_file
from bookpulse.llm.token_alignment import align_tokenizers, align_texts, block_counts

PIECES = piece_file()


def byte_table():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain}
    return table | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def brute_force(docs):
    """Compares every token of one tokenizer with every token of the other."""
    tokenizer, pieces = Tokenizer.from_file(tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    table, rows = byte_table(), []
    for doc_id, text in docs:
        if not text:
            rows.append((doc_id, 0, 0, 0, [], ""))
            continue
        a = [(i, len(tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        spelled = bytes(table[c] for i, _ in a for c in tokenizer.id_to_token(i))
        names = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        b = [(i, bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names]
        if not spelled == b"".join(s for _, s in b) == (" " + text).encode():
            rows.append((doc_id, 0, 0, 0, [], ""))
            continue
        spans = []
        for tokens in (a, [(i, len(s)) for i, s in b]):
            at, found = 0, []
            for i, n in tokens:
                found.append((i, at, at + n))
                at += n
            spans.append(found)
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        rows.append((doc_id, len(a), len(b), len(groups), links, digest))
    held = Counter(p for *_, links, _ in rows for p in set(links))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(most.get(i, 0), n)
    return [
        (d, a, b, g, len(l), sum(held[p] == most[p[0]] for p in l), sum(held[p] for p in l), digest)
        for d, a, b, g, l, digest in rows
    ]


#: Texts made up for the test: bytes outside the vocabularies, special strings, characters that B rewrites.
MADE_UP = [
    "<|endoftext|> and <s> <0x41> </s>", "a▁b", "😀😀 \x00 \x01", " leading", "trailing  ", "\n\n\tx", "ﬁne ½ Å",
    "one", "a", "日本語", "don't  stop...", None, "", "one",
]


def as_tuples(rows):
    order = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return sorted(tuple(r[c] for c in order) for r in rows)


def test_equals_brute_force(spark, sf01, run):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) < 1500").limit(150)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    rows += [(-i, t) for i, t in enumerate(MADE_UP, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = align_tokenizers(table, run, tokenizer_file(), PIECES).collect()
    assert as_tuples(found) == sorted(brute_force(rows))


def test_odd_rows(spark, odd_docs, run):
    found = align_tokenizers(odd_docs, run, tokenizer_file(), PIECES).collect()
    assert len(found) == odd_docs.count()
    assert all(r["n_groups"] <= min(r["n_a"], r["n_b"]) <= r["n_links"] for r in found)
    assert align_tokenizers(odd_docs.limit(0), run, tokenizer_file(), PIECES).count() == 0


def test_small_blocks_count_the_same(spark, odd_docs):
    whole, small = (block_counts(align_texts(odd_docs, tokenizer_file(), PIECES, n)) for n in (10**6, 1))
    sums = lambda df: sorted(map(tuple, df.groupBy("pair").sum("docs").collect()))
    assert sums(whole) == sums(small)
