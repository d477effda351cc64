"""Column functions on small hand-built rows, odd rows included."""

import pytest
from pyspark.sql import functions as F

from bookpulse.functions import labels, lists, names, sentiment, text, vectors


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


PARSE_CASES = [
    ("['Doe, Jane']", ["Doe, Jane"]),
    ("[\"O'Brien\", 'x']", ["O'Brien", "x"]),
    ("['Jane Doe', 'Unknown']", ["Jane Doe", "Unknown"]),
    ("NaN", ["unknown"]),
    ("None", ["unknown"]),
    ("['UNKNOWN']", ["unknown"]),
    ("['Unknown']", ["unknown"]),
    ("", ["unknown"]),
    ("[]", []),
    ("['a',]", ["a"]),
    ("[ 'a' , \"b\" ]", ["a", "b"]),
    ("['it\\'s']", ["it's"]),
    ("Jane Doe", None),
    ("42", None),
    ("('a','b')", None),
    ("['a'] junk", None),
    ("['a'", None),
    (None, None),
]


def test_parse_list(spark):
    df = one_col(spark, [c for c, _ in PARSE_CASES])
    got = {r.v: r.p for r in df.select("v", lists.parse_list(F.col("v")).alias("p")).collect()}
    for raw, want in PARSE_CASES:
        assert got[raw] == want, raw


def test_parse_list_escapes_and_long_values(spark):
    cases = {
        r"['Caf\xe9 X', 'Nguy\u1ec5n', '\U0001f600']": ["Café X", "Nguyễn", "😀"],
        r"""['O\'Neil', "a\\b", 'tab\there', '\q', '\\x41']""": ["O'Neil", "a\\b", "tab\there", "\\q", "\\x41"],
        "[" + ", ".join(f"'n{i}'" for i in range(20_000)) + "]": [f"n{i}" for i in range(20_000)],
        "['" + "y" * 200_000 + "']": ["y" * 200_000],
        "['a' 'b']": None,
        "['a',, 'b']": None,
        "[,]": None,
        "[ 'a' , ] ": ["a"],
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.p for r in df.select("v", lists.parse_list(F.col("v")).alias("p")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw[:60]


def test_is_unknown_value(spark):
    cases = {
        None: True,
        "Unknown": True,
        "[]": True,
        "['Unknown']": True,
        "['a', 'unknown']": True,
        "nan": True,
        "Jane Doe": False,
        "['Jane Doe']": False,
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.u for r in df.select("v", lists.is_unknown_value(F.col("v")).alias("u")).collect()}
    assert got == cases


AUTHOR_CASES = {
    "J. R. R. Tolkien": "jrr tolkien",
    "J.R.R. Tolkien": "jrr tolkien",
    "Ursula K. Le Guin": "k ursula le guin",
    "George R. R. Martin": "rr george martin",
    "George R.R. Martin": "george rr martin",
    "Gabriel García Márquez": "gabriel garcia marquez",
    "Jean-Paul Sartre": "jean paul sartre",
    "by Jane Doe (Editor) [pseud.]": "jane doe",
    "Written by Jane Doe": "written jane doe",
    "Lord Byron": "lord byron",
    "O'Brien, Tim": "obrien tim",
    "A B": "ab",
    "1234": "",
    "Unknown.": "unknown",
    "Søren Ærø Straße": "soren aero strasse",
    "  Tab\tSeparated  ": "tab separated",
    "Nguyễn Văn": "nguyen van",
    "Mª Angeles": "ma angeles",
    "Jean–Paul": "jean paul",
    "Smith (a) [b] by (c)": "smith",
}


def test_normalize_author(spark):
    df = one_col(spark, list(AUTHOR_CASES) + [None])
    got = {r.v: r.c for r in df.select("v", names.normalize_author(F.col("v")).alias("c")).collect()}
    for raw, want in AUTHOR_CASES.items():
        assert got[raw] == want, raw
    assert got[None] is None


CLEAN_CASES = [
    ("This is NOT a good book!", "good book", 2, 2),
    ("Don't buy it", "dont buy", 2, 2),
    ("well-written,fast", "wellwrittenfast", 1, 1),
    ("Café 1984", "caf", 1, 1),
    ("good good\tplot", "good good plot", 3, 2),
    ("It is what it is", "", 1, 1),
    ("line\nbreak nbsp", "line break nbsp", 3, 3),
]


def test_clean_text_and_stats(spark):
    stops = ["this", "is", "not", "a", "it", "what", "don", "t"]
    df = one_col(spark, [c[0] for c in CLEAN_CASES] + [None])
    out = df.select("v", text.clean_text(F.col("v"), stops).alias("c"))
    out = out.select("v", "c", text.word_count(F.col("c")).alias("n"), text.unique_word_count(F.col("c")).alias("u"))
    got = {r.v: (r.c, r.n, r.u) for r in out.collect()}
    for raw, clean, n, u in CLEAN_CASES:
        assert got[raw] == (clean, n, u), raw
    assert got[None] == (None, None, None)


def test_category_terms(spark):
    cases = {
        "Sports & Recreation": "sports  recreation",
        "Self-Help": "self-help",
        "???": "",
        " Fiction\tX ": "fiction x",
        "Ünïcode_1": "ncode_1",
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.t for r in df.select("v", text.clean_category_term(F.col("v")).alias("t")).collect()}
    assert got == cases


# Made-up lexicon for the test (not a published one).
LEXICON = [
    ("good", 2.0, "word"),
    ("great", 3.0, "word"),
    ("boring", -1.5, "word"),
    ("bad", -2.5, "word"),
    ("terrible", -3.0, "word"),
    ("really", None, "booster"),
    ("never", None, "negator"),
]

COMPOUND_CASES = [
    ("great read", 0.6124, "positivo"),
    ("good", 0.4588, "positivo"),
    ("never boring", 0.2755, "positivo"),
    ("really boring bad plot", -0.7630, "negativo"),
    ("good terrible ending", -0.25, "negativo"),
    ("volume", 0.0, "neutro"),
    ("", 0.0, "neutro"),
    ("a good", 0.4588, "positivo"),
]


def test_sentiment_compound_and_label(spark):
    df = one_col(spark, [c[0] for c in COMPOUND_CASES])
    comp = sentiment.compound_score(F.col("v"), LEXICON)
    out = df.select("v", comp.alias("c")).select("v", "c", labels.sentiment_label(F.col("c"), F.col("v")).alias("l"))
    got = {r.v: (r.c, r.l) for r in out.collect()}
    for raw, c, label in COMPOUND_CASES:
        assert got[raw][0] == pytest.approx(c, abs=1e-9), raw
        assert got[raw][1] == label, raw


def test_rating_label_and_flags(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.5,), (3.0,), (3.5,), (5.0,), (None,)], "s double")
    out = df.select(
        "s",
        labels.rating_label(F.col("s")).alias("l"),
        labels.is_positive(F.col("s")).alias("p"),
        labels.is_extreme(F.col("s")).alias("e"),
    )
    got = {r.s: (r.l, r.p, r.e) for r in out.collect()}
    assert got[1.0] == ("negativo", 0.0, 1.0)
    assert got[2.5] == ("positivo", 0.0, 0.0)
    assert got[3.0] == ("neutro", 0.0, 0.0)
    assert got[3.5] == ("positivo", 0.0, 0.0)
    assert got[5.0] == ("positivo", 1.0, 1.0)
    assert got[None] == (None, None, None)


def test_unit_and_cosine(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), (None,)], "v array<float>")
    out = df.select("v", vectors.unit(F.col("v")).alias("u"), vectors.cosine(F.col("v"), F.array(F.lit(1.0), F.lit(0.0))).alias("c"))
    rows = {tuple(r.v) if r.v else None: (r.u, r.c) for r in out.collect()}
    assert rows[(3.0, 4.0)][0] == pytest.approx([0.6, 0.8])
    assert rows[(3.0, 4.0)][1] == pytest.approx(0.6)
    assert rows[(0.0, 0.0)] == ([0.0, 0.0], 0.0)
    assert rows[None][0] is None


def test_split_loose_and_display_name(spark):
    df = spark.createDataFrame([("['a', 'b']", None, "U1"), ("fiction", "", "U2"), ("[]", "Unknown", None)], "r string, p string, u string")
    out = df.select(lists.split_loose(F.col("r")).alias("s"), text.display_name(F.col("p"), F.col("u")).alias("d")).collect()
    assert [r.s for r in out] == [["a", " b"], ["fiction"], [""]]
    assert [r.d for r in out] == ["U1", "U2", "Unknown"]


def test_truncate_text(spark):
    df = one_col(spark, ["x" * 200, "é" * 150, None])
    out = [r.t for r in df.select(text.truncate_text(F.col("v")).alias("t")).collect()]
    assert out == ["x" * 140, "é" * 140, ""]


def test_large_lexicon(spark):
    """Every one of 7,500 made-up words is found, and no other."""
    words = [(f"w{i}", float(i % 7 - 3), "word") for i in range(7500)]
    df = spark.range(8000).select("id", F.concat(F.lit("w"), "id").alias("v"))
    rows = df.select("id", sentiment.compound_score(F.col("v"), words).alias("c")).collect()
    value = lambda i: i % 7 - 3 if i < 7500 else 0
    assert all(abs(r["c"] - value(r["id"]) / (value(r["id"]) ** 2 + 15) ** 0.5) < 1e-4 for r in rows)
