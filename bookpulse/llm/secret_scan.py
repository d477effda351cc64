"""Secrets in texts: fixed patterns, and strings that look random.

Two character Markov models are trained from labelled samples: one from the
secrets that the patterns find, one from ordinary identifiers and words.  A
token is reported when the first model explains its characters much better than
the second.  Everything runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.functions.columns import let

#: Kinds in the order in which spans that start together are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: What the Markov models judge, and what counts as an ordinary identifier for training.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{7,}"
SPAN = "array<struct<start: long, kind: int, end: long>>"
KINDS = ("assign", "access", "hex", "random")
#: Matches whose places are added up together.
BLOCK = 256


def find_all(text: Column, pattern: str, kind: int, keep=None, group: int = 0) -> Column:
    """Spans of all matches in ``text``, from the lengths of the matches and of what lies between.

    ``keep`` tests a match's ``group``; matches that fail still take up their text.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    rows = F.arrays_zip(
        F.slice(F.transform(between, F.length), 1, F.size(matches)).alias("gap"),
        F.transform(matches, F.length).alias("width"),
        F.transform(judged, keep or (lambda m: F.lit(True))).alias("ok"),
    )
    none = F.array().cast(SPAN)

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + row["gap"]
        end = begin + row["width"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(row["ok"], F.concat(state["found"], F.array(span).cast(SPAN))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def in_block(block: Column) -> Column:
        start = F.struct(block["at"].alias("at"), none.alias("found"))
        return F.aggregate(block["rows"], start, step, lambda s: s["found"])

    return F.when(text.rlike(pattern), F.flatten(F.transform(let(rows, blocks), in_block))).otherwise(none)


def blocks(rows: Column) -> Column:
    """``rows`` (``gap``, ``width``) in blocks, each with the place in the text ``at`` which it begins.

    Adding to an array copies it, so only short ones are built match by match:
    a text with very many matches costs little more than their number.
    """
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.size(rows), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(rows, i, BLOCK))
    width = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda n, r: n + r["gap"] + r["width"])
    ends = lambda cut: F.aggregate(
        cut,
        F.array(F.lit(0).cast("long")),
        lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + width(block))),
    )
    return let(cut, lambda c: F.arrays_zip(F.slice(ends(c), 1, F.size(c)).alias("at"), c.alias("rows")))


def pair_counts(strings: DataFrame) -> dict[tuple[int, int], int]:
    """How often each ASCII character follows another in the column ``s``; at most 128 x 128 rows."""
    pair = F.explode(F.expr("transform(sequence(1, length(s) - 1), i -> substring(s, i, 2))")).alias("pair")
    rows = strings.where(F.length("s") > 1).select(pair).groupBy("pair").agg(F.count("*").alias("n")).collect()
    return {(ord(r["pair"][0]), ord(r["pair"][1])): r["n"] for r in rows if r["pair"].isascii()}


def transition_ratios(random: dict, ordinary: dict, smoothing: float = 0.5) -> list[float]:
    """log P(b | a, random) - log P(b | a, ordinary) at index 128 a + b."""

    def model(counts: dict) -> dict:
        totals: dict[int, int] = {}
        for (a, _), n in counts.items():
            totals[a] = totals.get(a, 0) + n
        return {
            (a, b): math.log((counts.get((a, b), 0) + smoothing) / (totals.get(a, 0) + 66 * smoothing))
            for a in range(128)
            for b in range(128)
        }

    first, second = model(random), model(ordinary)
    return [round(first[a, b] - second[a, b], 4) for a in range(128) for b in range(128)]


def train_ratios(docs: DataFrame, sample_texts: int = 20_000) -> list[float]:
    """Transition ratios from about ``sample_texts`` texts of ``docs``, chosen by a hash of the text.

    The patterns label the samples: what they match is random, other identifiers are ordinary.
    """
    texts = docs.select("text").where("text IS NOT NULL")
    share = min(1.0, sample_texts / max(1, texts.count()))
    texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    secret = f"{ACCESS}|{HEX}"
    values = F.concat(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(secret), F.lit(0))
    )
    random = texts.select(F.explode(values).alias("s")).where(F.length("s") >= 16)
    plain = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), secret, " ")
    ordinary = texts.select(F.explode(F.regexp_extract_all(plain, F.lit(IDENTIFIER), F.lit(0))).alias("s"))
    return transition_ratios(pair_counts(random), pair_counts(ordinary))


def looks_random(token: Column, ratios: Column, least: float) -> Column:
    """Whether the mean log-likelihood ratio of the token's transitions is at least ``least``."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    total = let(
        codes,
        lambda c: F.aggregate(
            F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c)), lambda a, b: F.get(ratios, a * 128 + b)),
            F.lit(0.0),
            lambda s, x: s + F.coalesce(x, F.lit(0.0)),
        ),
    )
    return total / (F.length(token) - 1) >= least


def listed(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 1.0) -> DataFrame:
    """``doc_id``, the number of matches of each pattern, ``base_spans`` and ``spans`` of every row.

    Spans are the whole matches, as ``kind:start:end`` in code points with the
    end exclusive.  ``base_spans`` lists those of the patterns; ``spans`` adds
    random-looking tokens that overlap none of them.  A null text has none, and
    other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    base = F.array_sort(
        F.concat(
            find_all(text, ASSIGN, 0, lambda m: F.length(m) >= 6, group=2),
            find_all(text, ACCESS, 1),
            find_all(text, HEX, 2),
        )
    )
    found = docs.select("doc_id", base.alias("base"), find_all(text, CANDIDATE, 3, lambda m: looks_random(m, table, least_ratio)).alias("more"))
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        listed(F.col("base")).alias("base_spans"),
        listed(F.array_sort(F.concat("base", apart))).alias("spans"),
    )
