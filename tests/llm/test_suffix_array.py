import random

import numpy as np
import pytest

from bookpulse.llm import suffix_array as sa


@pytest.mark.parametrize("alphabet_limit", [2048, 3])
def test_order_matches_sorting(monkeypatch, alphabet_limit):
    monkeypatch.setattr(sa, "LARGEST_ALPHABET", alphabet_limit)
    rng = random.Random(1)
    for _ in range(1500):
        k = rng.choice([1, 2, 3, 20])
        text = [rng.randrange(k) for _ in range(rng.randrange(50))] * rng.choice([1, 1, 3])
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert sa.suffix_array(np.array(text, int), k).tolist() == expected


def test_common_prefixes():
    text = b"banana bandana banana"
    order = sa.suffix_array(np.frombuffer(text, np.uint8), 256)
    found = sa.common_prefixes(text, order, 10)
    for before, at, n in zip(order, order[1:], found[1:]):
        a, b = text[before:], text[at:]
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert n == min(same, 10)
