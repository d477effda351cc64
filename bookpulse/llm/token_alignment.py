"""Which tokens of two tokenizers cover the same bytes of a text.

The tokens of both tokenizers lie over the same bytes.  Every token points to
the overlapping token that reaches farthest to the right; following two
pointers at a time, all tokens soon point to the last token of their group, the
shortest stretch that both tokenizers cut at both ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder
from bookpulse.llm.packing import encode, load_encoding

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Vocabularies:
    """Token bytes and the written form of ids of a byte-level and a sentencepiece vocabulary."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece

        self.byte_path = byte_path
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        encoding = load_encoding(byte_path)
        self.a_bytes = [b""] * encoding.n_vocab
        for token in encoding.token_byte_values():
            self.a_bytes[encoding.encode_single_token(token)] = token
        ids = range(self.pieces.vocab_size())
        names = self.pieces.id_to_piece(list(ids))
        self.b_bytes = [
            bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(ids, names)
        ]
        self.a_length, self.b_length = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        # an A id within and at the end of its group's A ids, then the same for B
        self.written = [f"{i}{mark}" for t, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for i in range(len(t))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by both vocabularies, or nothing if either doesn't spell the text out."""
        wanted = b" " + text.encode()
        a = encode(self.byte_path, " " + text, special=False)
        b = self.pieces.encode(text)
        if not text or b"".join(map(self.b_bytes.__getitem__, b)) != wanted:
            return None
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != wanted:
            return None
        return a.astype(np.int64), np.array(b, np.int64)


@cache
def load_vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    return Vocabularies(byte_path, piece_path)


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every A and B token, from their ends in the same bytes."""
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)  # the B token over an A token's last byte
    over_b = np.searchsorted(a_ends, b_ends)
    itself = np.arange(len(b_ends)) + n
    to = np.concatenate([over_a + n, np.where(a_ends[over_b] > b_ends, over_b, itself)])
    while True:
        further = to[to]
        if (further == to).all():
            break
        to = further
    number = np.cumsum(to[n:] == itself) - 1
    found = number[to - n]
    return found[:n], found[n:]


def linked_pairs(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all A and B tokens whose bytes overlap."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    each = np.searchsorted(b_ends, a_ends) - first + 1
    a = np.repeat(np.arange(len(a_ends)), each)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(each) - each - first, each)


def written_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, known: Vocabularies) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of every group."""
    a_count, b_count = np.bincount(a_group), np.bincount(b_group)
    order = np.empty(len(a) + len(b), np.int64)
    a_last, b_last = (np.append(g[1:] != g[:-1], True) for g in (a_group, b_group))
    n_a, n_b = len(known.a_bytes), len(known.b_bytes)
    order[np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]] = a + n_a * a_last
    order[np.arange(len(b)) + np.cumsum(a_count)[b_group]] = 2 * n_a + b + n_b * b_last
    return "".join(map(known.written.__getitem__, order.tolist()))[:-1]


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, block_pairs: int = 4_000_000) -> DataFrame:
    """Counts, groups and linked id pairs of every document.

    ``pairs`` holds the distinct pairs as ``a * |B| + b`` and ``links`` how often
    each occurs.  Documents that one task reads in turn share a ``block`` while
    they hold fewer than ``block_pairs`` pairs together.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, block, held = load_vocabularies(byte_path, piece_path), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = known.encode(text) if text else None
                if ids is None:
                    rows.append((block, 0, 0, 0, 0, "", b"", b""))
                    continue
                a, b = ids
                a_ends, b_ends = np.cumsum(known.a_length[a]), np.cumsum(known.b_length[b])
                a_group, b_group = group_tokens(a_ends, b_ends)
                i, j = linked_pairs(a_ends, b_ends)
                pairs, links = np.unique(a[i] * len(known.b_bytes) + b[j], return_counts=True)
                digest = hashlib.sha256(written_groups(a, b, a_group, b_group, known).encode()).hexdigest()
                counts = (len(a), len(b), int(b_group[-1]) + 1, len(i))
                rows.append((block, *counts, digest, pairs.astype("<i8").tobytes(), links.astype("<i4").tobytes()))
                held += len(pairs)
                if held >= block_pairs:
                    block, held = block + 1, 0
            columns = ["block", *COUNTS, "groups_sha256", "pairs", "links"]
            yield batch[["doc_id"]].join(pd.DataFrame(rows, columns=columns, index=batch.index))

    counts = ", ".join(f"{c} long" for c in COUNTS)
    schema = f"doc_id string, block long, {counts}, groups_sha256 string, pairs binary, links binary"
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(align, schema)


def block_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents of its block each pair occurs; a block read by two tasks has two rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                pairs, docs = np.unique(np.frombuffer(b"".join(rows["pairs"]), "<i8"), return_counts=True)
                yield pd.DataFrame({"block": block, "pair": pairs, "docs": docs})

    return aligned.select("block", "pairs").mapInPandas(count, "block long, pair long, docs long")


def align_tokenizers(docs: DataFrame, run: RunFolder, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of ``docs`` (``doc_id``, ``text``) by two vocabularies, A and B.

    A is a byte-level ``tokenizers`` file that reads a space and the text, B a
    sentencepiece model that reads the text and adds the space itself.  One row
    per row of ``docs``: the numbers of tokens (``n_a``, ``n_b``), groups and
    links (pairs of tokens that share bytes); ``n_best``, the links whose pair of
    ids occurs in no fewer documents than any other pair with that A id;
    ``count_sum``, these document counts summed over all links; and
    ``groups_sha256`` of the groups' ids.

    A null or empty text, or one that either vocabulary can't spell, has zeros
    and an empty digest.  Other columns are ignored; repeated rows count each.
    """
    import sentencepiece

    n_b = sentencepiece.SentencePieceProcessor(model_file=piece_path).vocab_size()
    aligned = run.save(align_texts(docs, byte_path, piece_path), "aligned")
    counted = run.save(block_counts(aligned), "pair-counts")
    totals = counted.groupBy("pair").agg(F.sum("docs").alias("docs"))
    totals = run.save(totals.withColumn("a", F.expr(f"pair div {n_b}")), "pair-totals")
    most = totals.groupBy("a").agg(F.max("docs").alias("most"))
    rated = totals.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    wanted = counted.select("block", "pair").join(rated, "pair")

    def rate(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pair")
        known, docs, best = (pairs[c].to_numpy() for c in ("pair", "docs", "best"))
        found = np.zeros((len(texts), 2), np.int64)
        for row, (ids, links) in enumerate(zip(texts["pairs"], texts["links"])):
            at, links = np.searchsorted(known, np.frombuffer(ids, "<i8")), np.frombuffer(links, "<i4").astype(np.int64)
            if len(at):
                found[row] = links @ best[at], links @ docs[at]
        return texts.assign(n_best=found[:, 0], count_sum=found[:, 1])[columns]

    columns = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{c} {'string' if c in ('doc_id', 'groups_sha256') else 'long'}" for c in columns)
    rows = aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInPandas(rate, schema)
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
