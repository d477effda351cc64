import random
import re

import pytest

from bookpulse.llm.personal_data import KINDS, find_patterns, find_personal_data, listed, luhn, train_field

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and checksum(d) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
}


def checksum(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def patterns_only(text):
    spans = []
    for rank, (kind, (pattern, holds)) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            if holds(m[0], re.sub("[^0-9]", "", m[0])):
                spans.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def test_patterns_equal_plain_search():
    """Strings made up at random from the characters that matter."""
    rng = random.Random(2)
    for alphabet in ("a1@.-", "12.", "0123456789 -", "+1 ().-9x", "a@b.c_d+1 é"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(40)))
            assert listed(find_patterns(text)[0]) == patterns_only(text), text


def test_long_texts_take_linear_time():
    for text in ("1" * 10**6, "a" * 10**6 + "@", "999." * 10**6, "+1" + " " * 10**6, "@" * 10**6, "1 " * 10**6):
        assert find_patterns(text)[0] == []


@pytest.fixture(scope="module")
def field(spark, sf01):
    return train_field(with_numbers(spark, spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id % 2 = 0")))


def made_up(rng):
    """A card, a phone number and an address made up for the test."""
    card = "".join(rng.choices("0123456789", k=15))
    card += next(d for d in "0123456789" if luhn(card + d))
    phone = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    return card, phone, f"{'.'.join(rng.choices(['ana', 'bo', 'cy'], k=2))}{rng.randrange(99)}@mail.example.com"


def with_numbers(spark, docs):
    rng, texts = random.Random(1), [r["text"] for r in docs.select("text").collect()]
    texts += [f"so {c} and +1 {p} or {e} on 2024-01-02 at 12:30" for c, p, e in (made_up(rng) for _ in range(300))]
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_repeats_are_found(spark, field):
    """Held-out texts: numbers that no pattern takes, but that stand elsewhere in the text in full."""
    rng = random.Random(9)
    numbers = [made_up(rng) for _ in range(100)]
    texts = [f"call +1 {p} today, not later: {p} is right" for _, p, _ in numbers]
    texts += [f"paid with {c} {c} today" for c, _, _ in numbers]
    texts += [f"on 2023-05-0{i % 9 + 1} we paid {i}.99 for {i} x A{i} at 10:{i % 50 + 10}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_personal_data(docs, field).collect()}
    second = [f"phone:{t.index('later: ') + 7}:{t.index(' is right')}" for t in texts[:100]]
    assert sum(s in rows[i]["spans"].split(",") for i, s in enumerate(second)) >= 95
    assert sum(rows[i]["spans"].count("card:") == 2 for i in range(100, 200)) >= 95
    assert sum(rows[i]["spans"] == "" for i in range(200, 300)) >= 98


def test_documents(spark, sf01, odd_docs, field):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    every = docs.union(odd_docs.where("doc_id IS NOT NULL").selectExpr("-1 - doc_id", "text"))
    texts = {r["doc_id"]: r["text"] for r in every.collect()}
    rows = find_personal_data(every, field).collect()
    assert len(rows) == every.count()
    for r in rows:
        assert r["base_spans"] == patterns_only(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in KINDS] == [r["base_spans"].count(k) for k in KINDS]
        assert set(filter(None, r["base_spans"].split(","))) <= set(r["spans"].split(","))


def test_empty_table(spark, odd_docs, field):
    assert find_personal_data(odd_docs.limit(0), field).count() == 0
    nothing = train_field(odd_docs.limit(0))
    assert find_personal_data(odd_docs, nothing).where("spans <> base_spans").count() == 0
