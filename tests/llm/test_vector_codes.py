import numpy as np

from bookpulse.llm.vector_codes import codebooks_digest, learn_codes, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts=8, size=16, rounds=6):
    """Compares every part with every entry in each round."""
    x = np.floor(4096 * np.array(vectors, np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:size].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = far.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    mine = x[code[:, p] == e, p]
                    if len(mine):
                        books[p, e] = mine.sum(axis=0) // len(mine)
    return code, far.min(axis=2).sum(axis=1), books


def check(spark, run, rows, kept):
    codes, books = learn_codes(spark.createDataFrame(rows, SCHEMA), run)
    code, error, plain = plain_codes([v for _, v, _, _ in kept])
    assert (books == plain).all() and codebooks_digest(books) == codebooks_digest(plain)
    want = sorted((i, bytes(c.astype(np.uint8)), int(e)) for (i, *_), c, e in zip(kept, code, error))
    found = with_label_errors(codes).collect()
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in found) == want
    sums = {}
    for (_, _, label, _), e in zip(kept, error):
        sums[label] = sums.get(label, 0) + int(e)
    assert all(r["label_error"] == sums[r["label"]] for r in found)


def test_equals_plain_k_means(spark, run):
    """Clusters, ties and repeated vectors, so that bounds exclude most but not all comparisons."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 32)) / 6
    vectors = centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 32)) * rng.choice([0, 0.01, 0.1], (3000, 1))
    rows = [(i, v.astype(np.float32).tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    check(spark, run, rows, rows)


def test_odd_rows(spark, run):
    good = [(i, [0.25 * (i % 3), -0.1, *[0.0] * 14], None if i % 2 else 1, None) for i in range(1, 9)]
    good.append((9, good[0][1], 2, None))
    bad = [
        (0, None, 1, None),
        (10, [float("nan")] * 16, 1, None),
        (11, [float("inf")] * 16, 1, None),
        (12, [None] + [0.5] * 15, 1, None),
        (13, [], 1, None),
        (14, [1.0] * 7, 1, None),
        (15, [1.0] * 8, 1, None),
    ]
    check(spark, run, bad + good, good)


def test_empty_table(spark, run):
    codes, books = learn_codes(spark.createDataFrame([(1, None, 1, None)], SCHEMA), run)
    assert with_label_errors(codes).count() == 0 and books.size == 0
