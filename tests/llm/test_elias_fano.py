"""Searches in coded sequences and for smallest neighbours, against plain restatements."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.llm.elias_fano import EliasFano
from orderlens.llm.repeated_text import CACHED, smallest


@pytest.mark.parametrize("largest", [50, 2**20, 2**63])
@pytest.mark.parametrize("n", [0, 1, 3000])
@pytest.mark.parametrize("crowded", [0, 700])
def test_every_number_is_found_at_its_place(largest, n, crowded):
    pick = np.random.default_rng(3)
    near = np.arange(crowded, dtype=np.uint64) + np.uint64(largest // 3)  # many numbers with one upper part
    values = np.unique(np.concatenate([pick.integers(0, largest, n).astype(np.uint64), near]))
    other = np.append(pick.integers(0, largest, 500), 0).astype(np.uint64)
    asked = np.concatenate([values, values + np.uint64(1), other, np.array([2**64 - 1], np.uint64)])
    places = {value: i for i, value in enumerate(values.tolist())}
    assert EliasFano.build(values).find(asked).tolist() == [places.get(value, -1) for value in asked.tolist()]


@pytest.mark.parametrize("width", [1, 33, 64, 337])
@pytest.mark.parametrize("size", [400, CACHED + 336, CACHED + 337, 2 * CACHED + 900])
def test_smallest_neighbours(width, size):
    values = np.random.default_rng(4).integers(0, 2**63, size).astype(np.uint64)
    expected = np.lib.stride_tricks.sliding_window_view(values, width).min(axis=1)
    assert (smallest(values, width) == expected).all()
