"""Texts are encoded once, within a run and across runs."""

import os

import numpy as np

from bookpulse.operators.encoders import batch_encoder
from bookpulse.operators.vector_store import VectorStore


def test_a_repeated_text_is_encoded_once(spark, tmp_path):
    seen = str(tmp_path / "seen")
    os.makedirs(seen)

    def model():
        def encode(texts):
            for t in texts:
                # a text encoded twice would leave a second line
                with open(os.path.join(seen, f"{len(t)}"), "a") as file:
                    file.write(f"{t}\n")
            return np.array([[len(t), 1.0] for t in texts])

        return encode

    encoder, folder = batch_encoder(lambda: model()), str(tmp_path / "store")
    first = [(1, "aa"), (2, "aa"), (3, None), (4, ""), (5, "bbb")]
    again = [(6, "aa"), (7, "cccc"), (8, "cccc")]
    for rows in (first, again, again):
        df = spark.createDataFrame(rows, "id long, text string")
        found = VectorStore(spark, folder, "lengths 1").encode(df, "text", encoder).collect()
        assert {r["id"]: r["text_embedding"] for r in found} == {i: [len(t or ""), 1.0] for i, t in rows}
    assert {n: open(os.path.join(seen, n)).read() for n in os.listdir(seen)} == {
        "0": "\n", "2": "aa\n", "3": "bbb\n", "4": "cccc\n"
    }
    # another encoder version shares nothing
    assert VectorStore(spark, folder, "lengths 2").vectors().count() == 0
