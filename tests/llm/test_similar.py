"""What the search for near-duplicates promises beyond its comparison with brute force."""

from __future__ import annotations

import numpy as np

from pairscore.llm import similar


def test_similar_sets_share_a_band():
    draw = np.random.default_rng(5)
    for size in (4, 40, 400):
        for _ in range(200):
            # Three quarters of the larger set make a similarity of exactly 0.75.
            large = np.unique(draw.integers(0, 2**64, size, np.uint64))
            small = np.sort(draw.permutation(large)[:3 * size // 4])
            keys = similar.band_keys(np.concatenate([large, small]),
                                     np.array([0, len(large), len(large) + len(small)]))
            assert (keys[0] == keys[1]).any()


def test_groups_of_unusual_rows(spark):
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(1, None, 7), (2, "", 7), (3, words, 7), (3, words, 7), (4, words + " more", None),
            (5, "two words", 7), (6, "Two  WORDS", 7), (None, "no id here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    found = similar.near_duplicates(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 0, 1), (2, 0, 2), (3, 36, 3), (3, 36, 3), (4, 37, 3), (5, 1, 5), (6, 1, 5),
        (None, 1, None)], key=str)
    assert similar.near_duplicates(docs.limit(0)).collect() == []
