"""Suffix arrays by induced sorting, with whole buckets handled at a time."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Strings over larger alphabets are sorted by doubling: their buckets are too small to handle one by one.
LARGEST_ALPHABET = 2048


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the empty suffix is the smallest."""
    step = np.append(np.sign(np.diff(text)), -1)
    # inside a run of equal characters the end of the run decides
    deciding = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(deciding[::-1])[::-1]] > 0


def _sweep(
    text: np.ndarray,
    members: np.ndarray,
    characters: Iterable[int],
    others: list[np.ndarray],
    first: list[int],
) -> list[np.ndarray]:
    """Place all suffixes of one type, bucket by bucket in the order of ``characters``.

    A placed suffix puts the one that starts before it next in its bucket.  In
    each bucket the suffixes of the other type follow those of this one.
    """
    placed: list[list[np.ndarray]] = [[] for _ in others]

    def put_before(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[members[before]]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(part):
                placed[text[part[0]]].append(part)

    for suffix in first:
        placed[text[suffix]].append(np.array([suffix]))
    for c in characters:
        done = 0
        while done < len(placed[c]):  # a run of equal characters adds to its own bucket
            turn, done = np.concatenate(placed[c][done:]), len(placed[c])
            put_before(turn)
        put_before(others[c])
    return [np.concatenate(p) if p else np.empty(0, np.int64) for p in placed]


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, alphabet: int) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in theirs, in time linear in the text."""
    heads = text[leftmost]
    order = np.argsort(heads, kind="stable")
    buckets = np.split(leftmost[order], np.searchsorted(heads[order], np.arange(1, alphabet)))
    larger = _sweep(text, ~smaller, range(alphabet), buckets, [len(text) - 1])
    backwards = [part[::-1] for part in larger]
    rest = _sweep(text, smaller, range(alphabet - 1, -1, -1), backwards, [])
    return np.concatenate([part for c in range(alphabet) for part in (larger[c], rest[c][::-1])])


def name_substrings(text: np.ndarray, ordered: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers for the substrings from ``ordered`` to their ``ends``, equal ones alike, in order."""
    a, b = ordered[:-1], ordered[1:]
    length = ends[a] - a
    same = length == ends[b] - b
    left, k = np.flatnonzero(same), 0
    while len(left):
        differ = text[a[left] + k] != text[b[left] + k]
        same[left[differ]] = False
        left, k = left[~differ], k + 1
        left = left[length[left] >= k]
    return np.append(0, np.cumsum(~same))


def sort_by_doubling(rank: np.ndarray) -> np.ndarray:
    """The suffixes of ``rank`` in order, comparing twice as many characters in every turn."""
    n, step = len(rank), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = rank[step:] + 1
        key = rank.astype(np.int64) * (n + 2) + after
        order = np.argsort(key, kind="stable")
        names = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        rank = np.empty(n, np.int64)
        rank[order] = names
        if names[-1] == n - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (numbers below ``alphabet``) in ascending order."""
    text = np.asarray(text, np.int64)
    if len(text) < 2:
        return np.arange(len(text))
    smaller = suffix_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        ends = np.full(len(text), len(text) - 1)
        ends[leftmost[:-1]] = leftmost[1:]
        # sweeping from the unsorted ones sorts the substrings between them
        swept = induce(text, smaller, leftmost, alphabet)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        ordered = swept[is_leftmost[swept]]
        names = np.empty(len(text), np.int64)
        names[ordered] = name_substrings(text, ordered, ends)
        reduced = names[leftmost]
        count = int(reduced.max()) + 1
        if count < len(reduced):
            order = suffix_array(reduced, count) if count <= LARGEST_ALPHABET else sort_by_doubling(reduced)
            leftmost = leftmost[order]
        else:
            leftmost = ordered
    return induce(text, smaller, leftmost, alphabet)


def common_prefixes(text: bytes, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix of ``order`` how many bytes it shares with the one before it, up to ``limit``.

    The first has none.  Eight bytes are compared at a time, and only pairs
    that still agree are compared further.
    """
    padded = text + bytes(limit + 8)
    words = np.ndarray(len(text) + limit, "<u8", padded, strides=(1,))
    shared = np.zeros(len(order), np.int64)
    left = np.arange(1, len(order))
    for k in range(0, limit, 8):
        differ = words[order[left] + k] ^ words[order[left - 1] + k]
        apart = differ != 0
        lowest = differ[apart] & (~differ[apart] + np.uint64(1))
        shared[left[apart]] = k + (np.log2(lowest.astype(np.float64)) // 8).astype(np.int64)
        left = left[~apart]
    shared[left] = limit
    return np.minimum(shared, limit)
