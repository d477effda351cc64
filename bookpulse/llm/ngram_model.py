"""An interpolated modified Kneser-Ney trigram model for scoring texts.

Spark counts words and runs of three words, and from these how many different
words stand before each pair and each word.  The counts are stored as sorted hash arrays in
the cluster's shared folder, cut into shards.  The workers that score texts map
these files into memory and search them, so no worker holds the model and
executors on one machine share its pages.

A pair of words is kept once, as what is known both of the pair and of the words
that follow it.  Its hash names a bucket and can be undone with the second word,
so that only this word is stored.  Nearly all counts are small and take one byte.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder

#: No word holds white space, so this never meets one.
END = np.array([xxhash.xxh64_intdigest(b"\n")], np.uint64)
#: Characters of training text for each shard of the model.
SHARD_CHARACTERS = 16_000_000
#: Characters that a task counts or scores at a time.
COUNTED_CHARACTERS = 16_000_000
SCORED_CHARACTERS = 4_000_000
#: Characters of text that are split into words at a time.
SPLIT_CHARACTERS = 250_000
#: Word pairs from which facts about words are gathered at a time.
PAIRS_TOGETHER = 500_000
#: Shards' files that a worker keeps mapped at a time; each holds a file descriptor.
MAPPED_FILES = 256
#: The place of a pair's first follower is stored for one in so many pairs.
STRIDE = 4
#: Pairs with more followers have the sums over these stored.
MANY_FOLLOWERS = 64


def word_keys(text: str | None) -> np.ndarray:
    """Hashes of the text's words, A-Z lower-cased, and of one end token."""
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), END)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Integer columns of one length, the first ascending, as compressed bytes."""
    table = np.stack([np.asarray(c).astype(np.uint64) for c in columns])
    table[0, 1:] = np.diff(table[0])
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack_columns(data: bytes, columns: int) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    table = np.array(raw.T, order="C").view(np.uint64).reshape(columns, -1)
    table[0] = np.cumsum(table[0], dtype=np.uint64)
    return table


def summed(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several tables (keys first), and the sums of their other columns."""
    table = np.concatenate(parts, axis=1)
    keys, place = np.unique(table[0], return_inverse=True)
    sums = np.stack([np.bincount(place, c.astype(np.float64), len(keys)) for c in table[1:]])
    return keys, sums.astype(np.uint64)


def local_path(path: str) -> str:
    """``path`` as the workers' file system sees it; the shared folder must be mounted there."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme != "file":
        raise ValueError(f"the model is mapped into memory, so {path} must be a mounted folder")
    return "/" + rest.lstrip("/")


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays as one file in one step, so that a repeated task replaces it whole."""
    os.makedirs(folder, exist_ok=True)
    head = json.dumps([(key, a.dtype.str, len(a)) for key, a in arrays.items()]).encode()
    draft = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(draft, "wb") as file:
        for part in (np.int64(len(head)).tobytes(), head, *arrays.values()):
            file.write(part)
            file.write(bytes(-file.tell() % 8))
    os.replace(draft, os.path.join(folder, name))


@lru_cache(MAPPED_FILES)
def mapped(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory."""
    data = np.memmap(os.path.join(folder, name), np.uint8, "r")
    at = 8 + int(data[:8].view(np.int64)[0])
    arrays = {}
    for key, kind, length in json.loads(bytes(data[8:at])):
        at += -at % 8
        end = at + length * np.dtype(kind).itemsize
        arrays[key], at = data[at:end].view(kind), end
    return arrays


def small_counts(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts as bytes; those from 255 on also stand in a table of their own."""
    large = np.flatnonzero(counts >= 255)
    return {
        name: np.minimum(counts, 255).astype(np.uint8),
        f"{name} places": large.astype(np.uint64),
        f"{name} values": counts[large].astype(np.uint64),
    }


def read_counts(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    counts = arrays[name][at].astype(np.int64)
    large = counts == 255
    places = np.searchsorted(arrays[f"{name} places"], at[large].astype(np.uint64))
    counts[large] = arrays[f"{name} values"][places]
    return counts


def find_within(values: np.ndarray, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` is in its own ascending range of ``values``, and whether it is there."""
    low, high = first.astype(np.int64), end.astype(np.int64)
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = values[middle] < wanted[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    known = low < end
    known[known] = values[low[known]] == wanted[known]
    return low, known


def runs_of(shards: np.ndarray):
    """Each value of an ascending array, with where its run starts and ends."""
    found, starts = np.unique(shards, return_index=True)
    yield from zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(shards)])


def before_each(values: np.ndarray, ends: np.ndarray, start) -> np.ndarray:
    """The value before each one, and ``start`` before the first of each text; ``ends`` are the texts' last places."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[np.append(0, ends[:-1] + 1)] = start
    return before


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` (ascending) is in ``keys`` (ascending), and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many entries have counts 1 to 4."""
    n1, n2, n3, n4 = (float(x) for x in n)
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.75, 0.75]) if n1 else np.zeros(4)
    y = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def _count_row(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def sums_by_count(owner: np.ndarray, counts: np.ndarray, owners: int) -> np.ndarray:
    """For each owner the sum of its counts, and how many of them are 1, 2 and more."""
    kinds = (counts, counts == 1, counts == 2, counts > 2)
    return np.stack([np.bincount(owner, k, owners) for k in kinds], axis=1)


def interpolated(counts: np.ndarray, followed: np.ndarray, discount: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Discounted shares of ``counts``; what the discounts free is dealt by the lower order's ``low``.

    ``followed`` holds for each context the sum of its counts and how many are 1, 2 and more.
    """
    total = np.maximum(followed[:, 0], 1)
    high = np.maximum(counts - discount[np.minimum(counts, 3).astype(int)], 0) / total
    return high + np.where(followed[:, 0] > 0, followed[:, 1:] @ discount[1:] / total, 1.0) * low


@dataclass
class TrigramModel:
    """Where the arrays lie, and the totals that every score needs."""

    folder: str
    shards: int
    #: Id of each shard's first word; the last entry is the number of words.
    starts: np.ndarray
    tokens: int
    #: Id of the end token.
    end: int = -1
    triple_discounts: np.ndarray | None = None
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    pair_types: int = 0
    spread: float = 0.0

    @property
    def words(self) -> int:
        return int(self.starts[-1])

    def shard_of_key(self, keys: np.ndarray) -> np.ndarray:
        """Shards are ranges of hashes, so word ids ascend with the hashes."""
        return ((keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    @property
    def base(self) -> np.uint64:
        """How many ids there are: of the words, of any unknown word, and of the start."""
        return np.uint64(self.words + 2)

    def pair_codes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """One number for each pair: its bucket, and within the bucket the second word.

        Both words move the bucket, so the pairs of a frequent word lie in all of them.
        """
        mixed = second * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)
        return (first + mixed % self.base) % self.base * self.base + second

    def shard_of_pair(self, codes: np.ndarray) -> np.ndarray:
        """Shards are ranges of buckets, so they ascend with the codes."""
        return (codes // self.base * np.uint64(self.shards) // self.base).astype(np.int64)

    def first_bucket(self, shard: int) -> int:
        return -(-shard * int(self.base) // self.shards)

    def find_pairs(self, shard: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs are in their shard, and whether they are there."""
        pairs = mapped(self.folder, f"pairs-{shard}")
        bucket = (codes // self.base).astype(np.int64) - self.first_bucket(shard)
        return find_within(pairs["second"], pairs["buckets"][bucket], pairs["buckets"][bucket + 1], codes % self.base)

    def word_ids(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and training counts of words; unknown ones have the id ``words``."""
        wanted, place = np.unique(keys, return_inverse=True)
        ids, counts = np.full(len(wanted), self.words, np.uint64), np.zeros(len(wanted), np.int64)
        for shard, a, b in runs_of(self.shard_of_key(wanted)):
            words = mapped(self.folder, f"words-{shard}")
            at, known = find(words["keys"], wanted[a:b])
            ids[a:b][known] = at[known] + self.starts[shard]
            counts[a:b][known] = read_counts(words, "counts", at[known])
        return ids[place], counts[place]

    def contexts(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Codes of the two words before each word; ``ends`` are the places of the end tokens.

        Two start tokens stand before every text.
        """
        start = np.uint64(self.words + 1)
        before = before_each(ids, ends, start)
        return self.pair_codes(before_each(before, ends, start), before)

    def log_probabilities(self, words: np.ndarray, place: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after the two before it.

        ``words`` are the ids of the different words, and ``place`` says which of them stands where.
        """
        ids = words[place]
        contexts = self.contexts(ids, ends)
        # A word and the one before it are the next word's context; only at a text's end there is none.
        last = self.pair_codes(contexts[ends] % self.base, ids[ends])
        pairs, found = np.unique(np.append(contexts, last), return_inverse=True)
        context, pair = found[: len(ids)], np.append(found[1 : len(ids)], 0)
        pair[ends] = found[len(ids) :]
        triples, back = np.unique(context.astype(np.uint64) << np.uint64(32) | ids, return_inverse=True)
        context, word = (triples >> np.uint64(32)).astype(np.int64), triples & np.uint64(0xFFFFFFFF)
        followed, preceded, counts = np.zeros((len(pairs), 4)), np.zeros(len(pairs)), np.zeros(len(triples))
        for shard, a, b in runs_of(self.shard_of_pair(pairs)):
            at, known = self.find_pairs(shard, pairs[a:b])
            preceded[a:b][known] = read_counts(mapped(self.folder, f"preceded-{shard}"), "counts", at[known])
            first, number = np.zeros((2, b - a), np.int64)
            first[known], number[known] = self.followers(shard, at[known])
            followed[a:b][known] = self.follower_sums(shard, at[known], first[known], number[known])
            i, j = np.searchsorted(context, [a, b])
            first, number = first[context[i:j] - a], number[context[i:j] - a]
            stored = mapped(self.folder, f"pairs-{shard}")
            at, known = find_within(stored["third"], first, first + number, word[i:j])
            counts[i:j][known] = read_counts(stored, "counts", at[known])
        low = np.empty(len(triples))
        low[back] = self.pair_probabilities(words, place, ends, pair, preceded)[pair]
        return np.log10(interpolated(counts, followed[context], self.triple_discounts, low))[back]

    def followers(self, shard: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the followers of pairs start in their shard, and how many there are."""
        pairs = mapped(self.folder, f"pairs-{shard}")
        first = pairs["first followers"][at // STRIDE].astype(np.int64)
        for back in range(1, STRIDE):
            rest = np.flatnonzero(at % STRIDE >= back)
            first[rest] += read_counts(pairs, "followers", at[rest] - back)
        return first, read_counts(pairs, "followers", at)

    def follower_sums(self, shard: int, at: np.ndarray, first: np.ndarray, number: np.ndarray) -> np.ndarray:
        """For pairs, the sum of their followers' counts and how many are 1, 2 and more."""
        pairs = mapped(self.folder, f"pairs-{shard}")
        few = np.where(number > MANY_FOLLOWERS, 0, number)
        owner = np.repeat(np.arange(len(at)), few)
        places = np.arange(len(owner)) + np.repeat(first - np.cumsum(few) + few, few)
        sums = sums_by_count(owner, read_counts(pairs, "counts", places), len(at))
        many = np.flatnonzero(number > MANY_FOLLOWERS)
        sums[many] = pairs["sums"].reshape(-1, 4)[np.searchsorted(pairs["summed"], at[many])]
        return sums

    def pair_probabilities(
        self, words: np.ndarray, place: np.ndarray, ends: np.ndarray, pair: np.ndarray, preceded: np.ndarray
    ) -> np.ndarray:
        """For each pair, its second word's probability after the first, from how many different words precede the pair.

        ``pair`` says which pair each word ends, and ``preceded`` what is stored of the pairs.
        """
        start, words = len(words), np.append(words, np.uint64(self.words + 1))
        facts = self.word_facts(words)
        different = facts[:, 4]
        low = np.maximum(different - self.word_discounts[np.minimum(different, 3).astype(int)], 0)
        low = (low / max(self.pair_types, 1)) + self.spread / (self.words + 1)
        # two starts are a pair that ends with no word
        first, second = np.full((2, len(preceded)), start)
        first[pair], second[pair] = before_each(place, ends, start), place
        counts = np.where(words[second] == self.end, facts[first, 5], preceded)
        return interpolated(counts, facts[first, :4], self.pair_discounts, low[second])

    def word_facts(self, ids: np.ndarray) -> np.ndarray:
        """What is known of words, in six columns.

        The summed counts of the pairs that a word begins, how many of them count
        1, 2 and more, how many words precede it, and the count of its pair with
        the end token.
        """
        wanted, place = np.unique(ids, return_inverse=True)
        out = np.zeros((len(wanted), 6))
        for shard, a, b in runs_of(self.shard_of_id(wanted)):
            at = (wanted[a:b].astype(np.int64) - self.starts[shard])[:, None] * 6 + np.arange(6)
            out[a:b] = read_counts(mapped(self.folder, f"facts-{shard}"), "facts", at)
        return out[place]

    def shard_of_id(self, ids: np.ndarray) -> np.ndarray:
        found = np.searchsorted(self.starts, ids.astype(np.int64), side="right") - 1
        return np.minimum(found, self.shards - 1)


def _portions(texts: pd.Series, characters: int):
    """Slices of a batch with about so many characters, which bounds the arrays made from them."""
    part = texts.str.len().fillna(0).cumsum() // characters
    for _, portion in texts.groupby(part.to_numpy(), sort=False):
        yield portion


def _different_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the different words of many texts, which of them stands where, and how many each text has.

    Each different word is hashed once.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts.fillna(""), pa.large_string())))
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    # white space at either end of a text leaves an empty word there
    real = pc.not_equal(words, "")
    words, text = words.filter(real).dictionary_encode(), text.filter(real).to_numpy()
    keys = word_keys(" ".join(words.dictionary.to_numpy(zero_copy_only=False)))
    lengths = np.bincount(text, minlength=len(texts)) + 1
    place = np.full(lengths.sum(), len(keys) - 1, np.int32)
    place[np.arange(len(text)) + text] = words.indices
    return keys, place, lengths


def _texts_together(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words of many texts, which of them stands where, and where each text ends.

    Texts are split some at a time, and a key comes again for each time that its word is met.
    """
    keys, places, lengths = zip(*(_different_words(t) for t in _portions(texts, SPLIT_CHARACTERS)))
    starts = np.cumsum([0, *map(len, keys[:-1])])
    place = np.concatenate([p + np.int32(start) for p, start in zip(places, starts)])
    return np.concatenate(keys), place, np.cumsum(np.concatenate(lengths)) - 1


def _dealt(shards: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    order = np.argsort(shards, kind="stable")
    found, starts = np.unique(shards[order], return_index=True)
    parts = zip(starts, [*starts[1:], len(order)])
    data = [pack_columns(*(c[order[a:b]] for c in columns)) for a, b in parts]
    return pd.DataFrame({"shard": found, "data": data})


def _counted(parts: pd.DataFrame, **counts: list[int]) -> pd.DataFrame:
    """``parts`` with ``counts`` on the first row, so that they are added up once."""
    first = np.arange(len(parts)) == 0
    return parts.assign(**{name: [row if f else None for f in first] for name, row in counts.items()})


def _added(rows: pd.Series) -> list[int]:
    return np.sum([[0] * 4, *rows.dropna()], axis=0).tolist()


def train(texts: DataFrame, run: RunFolder) -> TrigramModel:
    """Count the column ``text`` of all rows and store the model in the run's folder."""
    folder = local_path(os.path.join(run.path, "model"))
    size = texts.agg(F.sum(F.length("text"))).head()[0] or 0
    shards = 1 + size // SHARD_CHARACTERS
    model = TrigramModel(folder, shards, np.zeros(shards + 1, np.int64), 0)

    def count_words(batches):
        for batch in batches:
            for texts in _portions(batch["text"], COUNTED_CHARACTERS):
                keys, place, _ = _texts_together(texts)
                keys, (counts,) = summed([np.stack([keys, np.bincount(place, minlength=len(keys)).astype(np.uint64)])])
                yield _dealt(model.shard_of_key(keys), keys, counts)

    def store_words(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        keys, (counts,) = summed([unpack_columns(d, 2) for d in parts["data"]])
        save_arrays(folder, f"words-{key[0]}", {"keys": keys, **small_counts("counts", counts)})
        at, known = find(keys, END)
        end = int(at[0]) if known[0] else -1
        return pd.DataFrame({"shard": [key[0]], "types": [len(keys)], "tokens": [int(counts.sum())], "end": [end]})

    def by_shard(parts: DataFrame, columns: int):
        """``parts`` grouped by shard; every shard has a part, so that all its files are written."""
        empty = F.lit(pack_columns(*[np.zeros(0)] * columns))
        every = parts.sparkSession.range(shards).select(F.col("id").alias("shard"), empty.alias("data"))
        return parts.unionByName(every, allowMissingColumns=True).groupBy("shard")

    parts = texts.select("text").mapInPandas(count_words, "shard long, data binary")
    stored = by_shard(parts, 2).applyInPandas(store_words, "shard long, types long, tokens long, end long").collect()
    types = np.zeros(shards, np.int64)
    for row in stored:
        types[row["shard"]] = row["types"]
    model.starts[1:] = np.cumsum(types)
    model.end = next((int(model.starts[r["shard"]]) + r["end"] for r in stored if r["end"] >= 0), -1)
    model.tokens = sum(row["tokens"] for row in stored)
    if model.words >= (1 << 32) - 2:
        raise ValueError("pairs of more than 2^32 different words don't fit into 64 bits")

    def count_triples(batches):
        for batch in batches:
            for texts in _portions(batch["text"], COUNTED_CHARACTERS):
                keys, place, ends = _texts_together(texts)
                ids = model.word_ids(keys)[0][place]
                contexts, place = np.unique(model.contexts(ids, ends), return_inverse=True)
                triples, counts = np.unique(place.astype(np.uint64) << np.uint64(32) | ids, return_counts=True)
                before = contexts[(triples >> np.uint64(32)).astype(np.int64)]
                yield _dealt(model.shard_of_pair(before), before, triples & np.uint64(0xFFFFFFFF), counts)

    def store_triples(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        """Store a shard's pairs with all that follows them; returns the pairs that end its triples."""
        before, word, counts = np.concatenate([unpack_columns(d, 3) for d in parts["data"]], axis=1)
        contexts, place = np.unique(before, return_inverse=True)
        triples, (counts,) = summed([np.stack([place.astype(np.uint64) << np.uint64(32) | word, counts])])
        place, word = (triples >> np.uint64(32)).astype(np.int64), triples & np.uint64(0xFFFFFFFF)
        number = np.bincount(place, minlength=len(contexts))
        many = np.flatnonzero(number > MANY_FOLLOWERS)
        buckets = np.arange(model.first_bucket(key[0]), model.first_bucket(key[0] + 1) + 1, dtype=np.uint64)
        arrays = {
            "buckets": np.searchsorted(contexts, buckets * model.base).astype(np.uint32),
            "second": (contexts % model.base).astype(np.uint32),
            "first followers": (np.cumsum(number) - number)[::STRIDE].astype(np.uint32),
            "summed": many,
            "sums": sums_by_count(place, counts, len(contexts))[many].ravel(),
            "third": word.astype(np.uint32),
        }
        arrays |= small_counts("followers", number) | small_counts("counts", counts)
        save_arrays(folder, f"pairs-{key[0]}", arrays)
        pairs, different = np.unique(model.pair_codes(contexts[place] % model.base, word), return_counts=True)
        return _counted(_dealt(model.shard_of_pair(pairs), pairs, different), triples=_count_row(counts))

    def store_pairs(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        """Store how many words precede each pair of a shard; returns what the pairs say of their words.

        All pairs are there already but those with the end token, which nothing follows.
        """
        codes, (counts,) = summed([unpack_columns(d, 2) for d in parts["data"]])
        at, known = model.find_pairs(key[0], codes)
        preceded = np.zeros(len(mapped(folder, f"pairs-{key[0]}")["second"]), np.uint64)
        preceded[at[known]] = counts[known]
        save_arrays(folder, f"preceded-{key[0]}", small_counts("counts", preceded))
        rows = [pd.DataFrame({"shard": [], "data": []})]
        for i in range(0, len(codes), PAIRS_TOGETHER):
            rows.append(facts_of(codes[i : i + PAIRS_TOGETHER], counts[i : i + PAIRS_TOGETHER]))
        return _counted(pd.concat(rows, ignore_index=True), triples=_added(parts["triples"]), pairs=_count_row(counts))

    def facts_of(codes: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        """What these pairs add to the facts about their first and second words."""
        second = codes % model.base
        shift = model.pair_codes(np.zeros_like(second), second) // model.base
        first = (codes // model.base + model.base - shift) % model.base
        words, place = np.unique(np.append(first, second), return_inverse=True)
        first, after = place[: len(codes)], place[len(codes) :]
        different = np.bincount(after, minlength=len(words))
        ends = np.bincount(first, np.where(second == model.end, counts, 0), len(words))
        return _dealt(model.shard_of_id(words), words, *sums_by_count(first, counts, len(words)).T, different, ends)

    def store_facts(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        words, facts = summed([unpack_columns(d, 7) for d in parts["data"]])
        table = np.zeros((types[key[0]] + 2 * (key[0] == shards - 1), 6), np.uint64)
        table[words.astype(np.int64) - model.starts[key[0]]] = facts.T
        save_arrays(folder, f"facts-{key[0]}", small_counts("facts", table.ravel()))
        preceding = facts[4]
        rows = (_added(parts["triples"]), _added(parts["pairs"]), _count_row(preceding))
        more = int((preceding > 2).sum())
        return pd.DataFrame([(*rows, int(preceding.sum()), more)], columns=["triples", "pairs", "words", "types", "more"])

    if not model.tokens:
        return model
    many = "array<long>"
    parts = texts.select("text").mapInPandas(count_triples, "shard long, data binary")
    pairs = by_shard(parts, 3).applyInPandas(store_triples, f"shard long, data binary, triples {many}")
    facts = by_shard(pairs, 2).applyInPandas(store_pairs, f"shard long, data binary, triples {many}, pairs {many}")
    stored = by_shard(facts, 7).applyInPandas(
        store_facts, f"triples {many}, pairs {many}, words {many}, types long, more long"
    ).collect()
    of_triples, of_pairs, of_words = (np.sum([r[c] for r in stored], axis=0) for c in ("triples", "pairs", "words"))
    model.triple_discounts = discounts(of_triples)
    model.pair_discounts, model.word_discounts = discounts(of_pairs), discounts(of_words)
    model.pair_types = sum(r["types"] for r in stored)
    more = sum(r["more"] for r in stored)
    model.spread = float(np.dot([of_words[0], of_words[1], more], model.word_discounts[1:]) / model.pair_types)
    return model


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """``docs`` with the token counts and scores of its column ``text`` in a struct ``lm``.

    ``n_tokens`` counts words and the end; ``n_known`` those seen in training.
    ``base_score`` is the add-one unigram log10 probability and ``score`` the
    model's.  A null text is empty.  Without training texts every token is
    unknown and scores 0, the only outcome there is.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([score_portion(t) for t in _portions(texts, SCORED_CHARACTERS)], ignore_index=True)

    def score_portion(texts: pd.Series) -> pd.DataFrame:
        keys, place, ends = _texts_together(texts)
        starts = np.append(0, ends[:-1] + 1)
        if model.tokens:
            words, counts = model.word_ids(keys)
            scores = model.log_probabilities(words, place, ends)
        else:
            counts, scores = np.zeros(len(keys), np.int64), np.zeros(len(place))
        base = np.log10((counts + 1) / (model.tokens + model.words + 1))[place]
        return pd.DataFrame(
            {
                "n_tokens": ends - starts + 1,
                "n_known": np.add.reduceat((counts > 0).astype(np.int64)[place], starts),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(scores, starts),
            }
        )

    return docs.withColumn("lm", score("text"))
