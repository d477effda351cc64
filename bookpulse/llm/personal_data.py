"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers.  Their
matches then label the tokens from which a skip-chain conditional random field
learns.  In it a token's label depends on its shape, on the labels of the
tokens beside it, and on those of the nearest equal tokens anywhere in the
document.  So a number that is clearly a phone number in one place is found
where it is written without its prefix, too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that doesn't begin with the first digit of a run could begin there as well.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A token of the random field: a word with a digit or an at sign.  All other words are outside.
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
CORE = re.compile(r"[0-9A-Za-z@+(].*[0-9A-Za-z)]|[0-9]", re.S)
#: Outside, then first and further tokens of each kind.
LABELS = 1 + 2 * len(KINDS)
SHAPES = 4096
FEATURES = SHAPES + 64


def luhn(digits: str) -> bool:
    """Whether the digits end in their check digit."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        # the local part runs back from the at sign, at most to the last match
        start = at - LOCAL_PART.match(text[free:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1)
        free = domain.end() if domain and start < at else at + 1
        if domain and start < at:
            yield start, free
        at = text.find("@", free)


def find_patterns(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of all matches in order, and the stretches of several numbers that run together."""
    found, unclear = [(a, 0, b) for a, b in find_emails(text)], []
    for match in IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() < 14:
            continue
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
        elif len(digits) > 19:
            unclear.append(match.span())
    for match in PHONE.finditer(text):
        digits = sum(map(str.isdigit, match[0]))
        if 10 <= digits <= 15:
            found.append((match.start(), 3, match.end()))
        elif digits > 15:
            unclear.append(match.span())
    return sorted(found), sorted(unclear)


@lru_cache(maxsize=50_000)
def describe(core: str) -> tuple[str, tuple[int, int, int]]:
    """What a token is compared by (its letters and digits), and its three features."""
    key = re.sub(r"[\W_]+", "", core).lower()
    digits = re.sub(r"[^0-9]+", "", core)
    size = lambda run: min(len(run), 5) if len(run) < 8 else 8 + (len(run) > 13) + (len(run) > 19)
    shape = re.sub(r"[0-9]+", lambda m: f"\0{size(m[0])}", re.sub(r"[^\W\d_]+", "a", core))
    checks = ("@" in core) + 2 * bool(IP.fullmatch(core)) + 4 * (14 <= len(digits) <= 19 and luhn(digits))
    return key, (zlib.crc32(shape.encode()) % SHAPES, SHAPES + min(len(digits), 21), SHAPES + 32 + checks)


@dataclass
class Graph:
    """The tokens of some documents, in order.

    ``before`` and ``back`` give the token beside each one and the last equal
    token of its document, or -1; ``label`` is -1 where it is to be found.
    """

    spans: np.ndarray
    features: np.ndarray
    label: np.ndarray
    before: np.ndarray
    back: np.ndarray
    document: np.ndarray


def build_graph(texts: list[str], patterns: list) -> Graph:
    spans, features, labels, before, back, document = [], [], [], [], [], []
    for number, (text, (found, unclear)) in enumerate(zip(texts, patterns)):
        last_end, seen, at, doubt = -1, {}, 0, 0
        for match in TOKEN.finditer(text):
            core = CORE.search(match[0])
            if not core:
                continue
            start, end = match.start() + core.start(), match.start() + core.end()
            while at < len(found) and found[at][2] <= start:
                at += 1
            while doubt < len(unclear) and unclear[doubt][1] <= start:
                doubt += 1
            label = 0
            if at < len(found) and found[at][0] < end:
                label = 1 + 2 * found[at][1] + (found[at][0] < match.start())
            elif doubt < len(unclear) and unclear[doubt][0] < end:
                label = -1
            key, described = (describe if end - start < 100 else describe.__wrapped__)(core[0])
            beside = last_end >= 0 and text[last_end : match.start()].isspace()
            before.append(len(spans) - 1 if beside else -1)
            back.append(seen.get(key, -1))
            seen[key], last_end = len(spans), match.end()
            spans.append((start, end))
            features.append(described)
            labels.append(label)
            document.append(number)
    columns = (np.array(c, np.int64) for c in (spans, features, labels, before, back, document))
    spans, features, *rest = columns
    return Graph(spans.reshape(-1, 2), features.reshape(-1, 3), *rest)


def reverse(to: np.ndarray) -> np.ndarray:
    """For every token the one that points to it, or -1; no two tokens point to the same one."""
    found = np.full(len(to), -1)
    found[to[to >= 0]] = np.flatnonzero(to >= 0)
    return found


@dataclass
class Field:
    """Log potentials: of features with labels, of labels side by side, and of equal tokens' labels."""

    shape: np.ndarray
    beside: np.ndarray
    equal: np.ndarray


EXAMPLE = ["f0", "f1", "f2", "label", "before", "after", "back", "ahead"]


def labelled_examples(docs: DataFrame, sample_texts: int) -> pd.DataFrame:
    """Distinct labelled tokens with their neighbours' labels, and how often each occurs."""
    texts = docs.select("text").where("text IS NOT NULL")
    share = min(1.0, sample_texts / max(1, texts.count()))
    texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            graph = build_graph(list(batch["text"]), [find_patterns(t) for t in batch["text"]])
            label = np.append(graph.label, 0)  # the last one stands for what isn't there
            links = [graph.before, reverse(graph.before), graph.back, reverse(graph.back)]
            beside, equal = [label[i] for i in links[:2]], [np.where(i < 0, -1, label[i]) for i in links[2:]]
            rows = pd.DataFrame(np.column_stack([graph.features, graph.label, *beside, *equal]), columns=EXAMPLE)
            yield rows[(rows[["label", "before", "after"]] >= 0).all(axis=1)]

    found = texts.mapInPandas(examples, ", ".join(f"{c} int" for c in EXAMPLE))
    rows = found.groupBy(*EXAMPLE).agg(F.count("*").alias("n")).orderBy(*EXAMPLE).collect()
    return pd.DataFrame(rows, columns=[*EXAMPLE, "n"]).astype("int64")


def train_field(docs: DataFrame, sample_texts: int = 20_000, steps: int = 300, decay: float = 0.01) -> Field:
    """Learn the potentials from about ``sample_texts`` texts of ``docs``, chosen by a hash of the text.

    The patterns' matches are the labels.  The potentials maximise each token's
    likelihood given the labels around it.
    """
    rows = labelled_examples(docs, sample_texts)
    field = Field(np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS + 1, LABELS)))
    if rows.empty:
        return field
    features = rows[["f0", "f1", "f2"]].to_numpy()
    label, before, after, back, ahead = (rows[c].to_numpy() for c in EXAMPLE[3:])
    weight = np.sqrt(rows["n"].to_numpy())[:, None]  # frequent tokens mustn't drown the rare ones
    truth = np.eye(LABELS)[label]
    squares = [np.full(p.shape, 1e-8) for p in (field.shape, field.beside, field.equal)]
    for _ in range(steps):
        score = field.shape[features].sum(axis=1) + field.beside[before] + field.beside.T[after]
        score += field.equal[back] + field.equal[ahead]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        miss = weight * (truth - score / score.sum(axis=1, keepdims=True))
        slopes = [np.zeros_like(s) for s in squares]
        for f in features.T:
            np.add.at(slopes[0], f, miss)
        np.add.at(slopes[1], before, miss)
        np.add.at(slopes[1].T, after, miss)
        np.add.at(slopes[2], back, miss)
        np.add.at(slopes[2], ahead, miss)
        for values, slope, square in zip((field.shape, field.beside, field.equal), slopes, squares):
            slope -= decay * weight.sum() / len(rows) * values
            square += slope**2
            values += 0.3 * slope / np.sqrt(square)
        field.equal[-1] = 0  # no equal token
        field.equal[:LABELS] = (field.equal[:LABELS] + field.equal[:LABELS].T) / 2
    return field


def label_chances(graph: Graph, field: Field, rounds: int = 12, portion: int = 20_000) -> np.ndarray:
    """Each token's chances of having each label, by loopy message passing.

    Labels that the patterns gave are fixed.  A token has at most four
    neighbours: one on each side, and the nearest equal token either way.
    """
    own = field.shape[graph.features].sum(axis=1)
    after = reverse(graph.before)
    own += np.where(graph.before[:, None] < 0, field.beside[0], 0)
    own += np.where(after[:, None] < 0, field.beside[:, 0], 0)
    known = graph.label > 0
    own[known] = np.where(np.eye(LABELS, dtype=bool)[graph.label[known]], 0, -1e4)
    links = [
        (to, reverse(to), table)
        for to, table in ((graph.before, field.beside), (graph.back, field.equal[:LABELS]))
    ]
    # what each token hears from its earlier and its later neighbour by each kind of link
    heard = np.zeros((2, 2, *own.shape))
    for _ in range(rounds):
        belief, fresh = own + heard.sum(axis=(0, 1)), np.zeros_like(heard)
        for kind, (earlier, later, table) in enumerate(links):
            for way, (source, potential) in enumerate(((earlier, table), (later, table.T))):
                linked = np.flatnonzero(source >= 0)
                for to in np.split(linked, range(portion, len(linked), portion)):
                    # a token doesn't hear back what it has said itself
                    said = belief[source[to]] - heard[kind, 1 - way, source[to]]
                    sums = said[:, :, None] + potential
                    top = sums.max(axis=1, keepdims=True, initial=-np.inf)
                    message = np.log(np.exp(sums - top).sum(axis=1)) + top[:, 0]
                    fresh[kind, way, to] = message - message.max(axis=1, keepdims=True)
        heard = (heard + fresh) / 2
    belief = own + heard.sum(axis=(0, 1))
    chances = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def found_by_field(graph: Graph, field: Field, least_chance: float) -> list[tuple[int, int, int, int]]:
    """(document, start, kind, end) of entities outside the patterns' matches."""
    if not len(graph.label):
        return []
    chances = label_chances(graph, field)
    label = np.where(1 - chances[:, 0] >= least_chance, chances[:, 1:].argmax(axis=1) + 1, 0)
    label[graph.label > 0] = 0
    found: list[list[int]] = []
    last = -1
    for i in np.flatnonzero(label):
        kind, further = divmod(int(label[i]) - 1, 2)
        if further and last >= 0 and graph.before[i] == last and found[-1][2] == kind:
            found[-1][3] = int(graph.spans[i, 1])
        else:
            found.append([int(graph.document[i]), int(graph.spans[i, 0]), kind, int(graph.spans[i, 1])])
        last = i
    return [tuple(f) for f in found]


def listed(spans: list[tuple[int, int, int]]) -> str:
    """kind:start:end, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: Field, least_chance: float = 0.9) -> DataFrame:
    """``doc_id``, the number of matches of each pattern, ``base_spans`` and ``spans`` of every row.

    Spans are ``kind:start:end`` in code points with the end exclusive.
    ``base_spans`` lists the patterns' matches; ``spans`` adds the entities that
    ``field`` finds outside them with a chance of at least ``least_chance``.  A
    null text has none; other columns are ignored.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            patterns = [find_patterns(t) for t in texts]
            spans = [list(found) for found, _ in patterns]
            for document, *span in found_by_field(build_graph(texts, patterns), field, least_chance):
                spans[document].append(tuple(span))
            rows = [
                (*(sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))), listed(base), listed(every))
                for (base, _), every in zip(patterns, spans)
            ]
            yield batch[["doc_id"]].join(pd.DataFrame(rows, columns=columns, index=batch.index))

    columns = [*(f"n_{kind}" for kind in KINDS), "base_spans", "spans"]
    counts = ", ".join(f"{c} long" for c in columns[:-2])
    schema = f"doc_id string, {counts}, base_spans string, spans string"
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(find, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
