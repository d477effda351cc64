"""Packing tokenized documents into sequences of fixed length by best fit.

The plan is made over the histogram of piece lengths and not over the pieces:
best fit takes the lengths from long to short and always fills the fullest
sequence that still has room, so sequences with equal room are planned as one
run.  Each piece then takes the slot planned for its rank within its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder

PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LONG_SPACE = re.compile(r"\s{100000}")


@cache
def load_encoding(path: str):
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file, run by tiktoken.

    Both libraries give the same ids; tiktoken takes about a fifth of the time.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level vocabularies write bytes as printable characters: printable
    # Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def load_tokenizer(path: str, special: bool):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def encode(path: str, text: str, special: bool = True) -> np.ndarray:
    """Ids of ``text``; with ``special``, special tokens' strings in it give their ids.

    tiktoken runs out of stack on white space of about a million characters, so
    ``tokenizers`` takes the texts with long runs of it.
    """
    if LONG_SPACE.search(text):
        return np.array(load_tokenizer(path, special).encode(text, add_special_tokens=False).ids, np.uint32)
    allowed = "all" if special else set()
    return load_encoding(path).encode_to_numpy(text, allowed_special=allowed, disallowed_special=())


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int = 0) -> DataFrame:
    """Every document's tokens and one ``end_id``, cut into pieces of ``length``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of
    the little-endian 32-bit ids).  Only documents longer than ``length`` are
    cut; their first piece takes what is left over, so that all others fill a
    sequence.  A null text is empty and gives the end token alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(tokenizer_path, text or "").astype("<u4")
                ids = np.append(ids, np.array([end_id], "<u4"))
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                if len(ids) < length:
                    cuts = [0, len(ids)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    found.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            out = pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    ids = docs.select(F.col("doc_id").cast("string"), "text")
    pieces = ids.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def plan_best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Slots for ``counts[length]`` pieces, by best fit from long to short.

    Each row plans a run of equal sequences: the pieces of ``length`` from rank
    ``first_rank`` on fill ``sequences`` sequences from ``first_sequence`` on,
    ``each`` pieces side by side in each, starting at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, sequences)
    plan, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def place(free: int, first: int, sequences: int) -> int:
            """Fill a run's sequences with as many pieces as fit; returns the pieces placed."""
            each = free // length
            full, rest = min(sequences, left // each), 0
            if full < sequences:
                rest = left - full * each
            at = rank
            for n, k in ((full, each), (1 if rest else 0, rest)):
                if n:
                    plan.append((length, at, first, n, k, capacity - free))
                    room.setdefault(free - k * length, []).append((first, n))
                    at, first, sequences = at + n * k, first + n, sequences - n
            if sequences:
                room.setdefault(free, []).append((first, sequences))
            return at - rank

        for free in sorted(f for f in room if f >= length):
            for first, sequences in room.pop(free):
                if left:
                    done = place(free, first, sequences)
                    rank, left = rank + done, left - done
                else:
                    room.setdefault(free, []).append((first, sequences))
            if not left:
                break
        if left:
            sequences = -(-left // (capacity // length))
            place(capacity, used, sequences)
            used += sequences
    return pd.DataFrame(
        plan, columns=["length", "first_rank", "first_sequence", "sequences", "each", "offset"], dtype="int64"
    )


def pack(pieces: DataFrame, capacity: int, block_rows: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; read twice, so pass a written table.

    The ranks within a length come from counts per block of pieces, so a length
    that most pieces share is not ranked in one task.  The histogram and the
    plan depend on ``capacity`` and not on the number of documents.
    """
    total = pieces.count()
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, total // block_rows + 1)))
    pieces = pieces.withColumn("_block", block)
    counts = pieces.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_best_fit(histogram, capacity).sort_values(["length", "first_rank"])
    keys = [plan[c].to_numpy() for c in ("length", "first_rank", "first_sequence", "each", "offset")]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, first_rank, first_sequence, each, offset = keys
        # (length, rank) pairs as single numbers, in the plan's order
        scale = 1 + max(int(first_rank.max(initial=0)), int(rank.max()))
        at = np.searchsorted(lengths * scale + first_rank, length * scale + rank, side="right") - 1
        steps = rank.to_numpy() - first_rank[at]
        return pd.DataFrame(
            {
                "sequence_id": first_sequence[at] + steps // each[at],
                "offset": offset[at] + steps % each[at] * length.to_numpy(),
            }
        )

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_block")) - F.col("_n")
    starts = counts.select("length", "_block", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("_within", within).join(starts, ["length", "_block"])
    placed = ranked.withColumn("_slot", slot("length", F.col("_before") + F.col("_within")))
    kept = [c for c in pieces.columns if c != "_block"]
    return placed.select(*kept, "_slot.sequence_id", "_slot.offset")


def pack_documents(
    docs: DataFrame, run: RunFolder, tokenizer_path: str, capacity: int = 2048
) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    One row per piece, see :func:`token_pieces`, with ``sequence_id`` and
    ``offset``; the offsets of a sequence leave no gap.  Other columns are
    ignored, repeated rows are packed as often as they occur, and an empty
    table gives an empty result.
    """
    return pack(run.save(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)
