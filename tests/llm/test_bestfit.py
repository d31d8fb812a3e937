"""Whole documents in few sequences: every limit holds and every token keeps its place."""

from __future__ import annotations

import numpy as np

from pairscore.llm import bestfit


def test_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    limits = bestfit.Limits(tokens=100, documents=3, attention=6000)
    chosen = bestfit.best_fit(lengths, limits)
    for sequence in range(chosen.max() + 1):
        inside = lengths[chosen == sequence]
        assert 1 <= len(inside) <= 3 and inside.sum() <= 100
        assert (inside ** 2).sum() <= 6000 or len(inside) == 1
    few = bestfit.best_fit(lengths, bestfit.Limits(tokens=100, documents=100, attention=10_000))
    # No packing can use fewer than the tokens need; this comes within a twentieth of that.
    assert few.max() + 1 <= 1.05 * lengths.sum() / 100
