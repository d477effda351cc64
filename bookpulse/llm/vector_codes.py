"""Short codes for vectors: every part of a vector is replaced by its nearest codebook entry.

The codebooks are learned by k-means in whole numbers, so results are the same
on every machine.  Between the rounds each part keeps its nearest entries with a
lower bound on the distance to each, in order, and one more bound for all other
entries.  A part whose bounds exclude a change is not compared again; the others
are settled by exact distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder

#: Squared distances of whole components up to this size fit 64 bits.
LARGEST = 1 << 26
STATE = "vec_id long, label {label}, vector binary, entries binary, bounds binary, depth int"
UP, DOWN = np.float32(np.inf), np.float32(-np.inf)


def whole_vectors(rows: DataFrame, scale: int, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (``floor(scale * x)``) of the rows with a usable vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        error = F.raise_error(F.lit(f"a component is beyond {LARGEST // scale}: distances would not fit 64 bits"))
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled).cast("int")).otherwise(error.cast("int"))

    x = F.col("embedding")
    usable = F.coalesce(F.forall(x, finite), F.lit(False)) & (F.size(x) > 0) & (F.size(x) % parts == 0)
    return rows.where(usable).select("vec_id", "label", F.transform(x, whole).alias("vector"))


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between parts (..., 1, d) and entries (..., k, d)."""
    apart = x - entries
    return np.einsum("...d,...d->...", apart, apart)


def nearest_first(x: np.ndarray, books: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries of all parts ``x`` (n, parts, d) by distance, and their bounds, from exact distances.

    Of equally near entries the lower index comes first.  The last bound holds for
    every entry that is not among the first ``listed`` + 1.
    """
    far = squared(x[:, :, None, :], books[None])
    order = np.argsort(far, axis=2, kind="stable")
    distance = np.sqrt(np.take_along_axis(far, order, 2).astype(np.float64))
    return order[:, :, : listed + 1].astype(np.uint8), bounds_of(distance, listed)


def bounds_of(distance: np.ndarray, listed: int) -> np.ndarray:
    """One upper and ``listed`` + 1 lower bounds from ascending distances, rounded outwards."""
    kept = np.full((*distance.shape[:2], listed + 2), np.inf)
    kept[:, :, : distance.shape[2]] = distance[:, :, : listed + 2]
    return np.concatenate([rounded(kept[:, :, :1], UP), rounded(kept[:, :, 1:], DOWN)], axis=2)


def rounded(x: np.ndarray, towards: np.float32) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), towards)


def move_bounds(entries: np.ndarray, bounds: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """The bounds after every codebook entry has moved by at most ``moved`` (parts, k)."""
    shift = moved[np.arange(len(moved))[None, :, None], entries]
    upper = rounded(bounds[:, :, :1] + shift[:, :, :1], UP)
    lower = rounded(bounds[:, :, 1:-1] - shift[:, :, 1:], DOWN)
    outer = rounded(bounds[:, :, -1:] - moved.max(axis=1)[None, :, None], DOWN)
    return np.concatenate([upper, lower, outer], axis=2)


def reassign(
    x: np.ndarray, entries: np.ndarray, bounds: np.ndarray, books: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries and bounds for new ``books``; also how many listed entries each part had to recheck.

    A part keeps its entry while its upper bound is below all lower ones.  If
    not, the distance to that entry is measured; if that doesn't settle it, all
    listed entries are; and if the bound for the others is reached, every entry is.
    """
    listed = entries.shape[2] - 1
    row, part = np.nonzero(bounds[:, :, 0] >= bounds[:, :, 1:].min(axis=2))
    own = squared(x[row, part], books[part, entries[row, part, 0]])
    bounds[row, part, 0] = rounded(np.sqrt(own.astype(np.float64)), UP)
    # the lowest bound from each rank on: entries from there on need no look once it exceeds the upper bound
    onward = np.minimum.accumulate(bounds[row, part, :0:-1], axis=1)[:, ::-1]
    depth = (bounds[row, part, 0, None] >= onward).sum(axis=1)
    depths = np.zeros(entries.shape[:2], np.int32)
    depths[row, part] = depth

    near = (depth > 0) & (depth <= listed)
    r, p = row[near], part[near]
    if len(r):
        known = entries[r, p]
        far = squared(x[r, p][:, None, :], books[p[:, None], known])
        order = np.lexsort((known, far), axis=1)
        distance = np.sqrt(np.take_along_axis(far, order, 1).astype(np.float64))
        entries[r, p] = np.take_along_axis(known, order, 1)
        bounds[r, p, :-1] = bounds_of(distance[:, None, :], listed)[:, 0, :-1]

    r, p = row[depth > listed], part[depth > listed]
    if len(r):
        far = squared(x[r, p][:, None, :], books[p])
        order = np.argsort(far, axis=1, kind="stable")
        distance = np.sqrt(np.take_along_axis(far, order, 1).astype(np.float64))
        entries[r, p] = order[:, : listed + 1]
        bounds[r, p] = bounds_of(distance[:, None, :], listed)[:, 0]
    return entries, bounds, depths


def shorten(entries: np.ndarray, bounds: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep ``listed`` entries beside the nearest; the others fall under the last bound."""
    outer = bounds[:, :, listed + 1 :].min(axis=2, keepdims=True)
    return entries[:, :, : listed + 1], np.concatenate([bounds[:, :, : listed + 1], outer], axis=2)


def unpack(cells: pd.Series, dtype, parts: int) -> np.ndarray:
    """Binary cells as an array (rows, parts, values)."""
    return np.frombuffer(b"".join(cells), dtype).reshape(len(cells), parts, -1)


def pack(values: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(values)]


def entry_sums(state: DataFrame, books: np.ndarray) -> dict[tuple[int, int, int], tuple[int, int]]:
    """Component sums and counts of the parts at every entry; one row per component of the codebooks."""
    parts, size, width = books.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            at = (np.arange(parts)[None], unpack(batch["entries"], np.uint8, parts)[:, :, 0])
            np.add.at(total, at, unpack(batch["vector"], "<i4", parts))
            np.add.at(count, at, 1)
        part, entry, place = np.indices(books.shape).reshape(3, -1)
        found = pd.DataFrame({"part": part, "entry": entry, "place": place, "total": total.ravel()})
        yield found.assign(n=np.repeat(count.ravel(), width)).query("n > 0")

    sums = state.select("vector", "entries").mapInPandas(add, "part int, entry int, place int, total long, n long")
    rows = sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect()
    return {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows}


def learn_codes(
    rows: DataFrame, run: RunFolder, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Codes of the usable vectors of ``rows`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Components become ``floor(scale * x)`` and vectors are cut into ``parts``
    equal parts.  The codebooks start from the vectors of the ``size`` smallest
    ids (nulls last; fewer if the table has fewer).  Each round assigns every
    part to the nearest entry, the lower index if tied, then moves each entry to
    the rounded-down mean of its parts; unused entries stay.

    Returns ``vec_id``, ``label``, ``code`` (the entries' numbers as bytes) and
    ``error`` (summed squared distances), one row per usable vector, repeated
    rows included, and the codebooks as (parts, entries, width).  Vectors that
    are null, empty, not divisible into the parts, or hold nulls or non-finite
    components are left out, as are those of another length than the first id's.
    Other columns are ignored.  An empty table gives empty results.
    """
    whole = whole_vectors(rows, scale, parts)
    label = rows.schema["label"].dataType.simpleString()
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(size).collect()
    length = len(first[0]["vector"]) if first else parts
    first = [r["vector"] for r in first if len(r["vector"]) == length]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    listed = max(0, min(size // 4, len(first) - 1))

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                some = batch.iloc[k : k + 1000]
                x = np.stack(some["vector"].to_list()).astype("<i4").reshape(len(some), parts, -1)
                entries, bounds = nearest_first(x.astype(np.int64), books, listed)
                packed = dict(vector=pack(x), entries=pack(entries), bounds=pack(bounds), depth=0)
                yield some[["vec_id", "label"]].assign(**packed)

    schema = STATE.format(label=label)
    state = run.save(whole.where(F.size("vector") == length).mapInPandas(start, schema), "round-0")
    for turn in range(1, rounds + 1 if first else 1):
        before, books = books, books.copy()
        for at, (total, n) in entry_sums(state, books).items():
            books[at] = total // n
        moved = np.sqrt(squared(books, before).astype(np.float64)) * (1 + 1e-9)
        # as many entries as 95% of the vectors needed, an eighth of the codebook at least
        needed = state.agg(F.percentile_approx("depth", 0.95)).first()[0] if turn > 1 else listed
        keep = min(listed, max(needed or 0, size // 8))
        state = run.save(state.mapInPandas(next_round(books, moved, keep), schema), f"round-{turn}")
        run.drop(f"round-{turn - 1}")
        listed = keep

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, code = unpack(batch["vector"], "<i4", parts), unpack(batch["entries"], np.uint8, parts)[:, :, 0]
            error = squared(x, books[np.arange(parts)[None], code]).sum(axis=1)
            yield batch[["vec_id", "label"]].assign(code=pack(code), error=error)

    codes = state.select("vec_id", "label", "vector", "entries")
    return codes.mapInPandas(finish, f"vec_id long, label {label}, code binary, error long"), books


def next_round(books: np.ndarray, moved: np.ndarray, listed: int):
    """The task that brings stored parts, entries and bounds up to date with new ``books``."""

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = unpack(batch["vector"], "<i4", len(books)).astype(np.int64)
            entries = unpack(batch["entries"], np.uint8, len(books))
            bounds = move_bounds(entries, unpack(batch["bounds"], np.float32, len(books)), moved)
            entries, bounds, depths = reassign(x, *(a.copy() for a in shorten(entries, bounds, listed)), books)
            yield batch.assign(entries=pack(entries), bounds=pack(bounds), depth=depths.max(axis=1, initial=0))

    return update


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as comma-joined decimals."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all vectors of the same label (nulls are one label)."""
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.withColumnRenamed("label", "_label")
    return codes.join(sums, codes["label"].eqNullSafe(sums["_label"])).drop("_label")
