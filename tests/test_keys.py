"""Surrogate keys of sparse ids."""

from __future__ import annotations

import random

import pytest

from shelfwise.operators.keys import assign_surrogate_keys


@pytest.mark.parametrize("width", [3, 1 << 21])
def test_sparse_ids_are_numbered_densely_in_order(spark, width):
    draw = random.Random(5)
    spread = [draw.randrange(-(1 << 62), 1 << 62) for _ in range(300)] + list(range(-20, 20))
    rows = [(i, draw.random() < 0.3) for i in dict.fromkeys(spread)]
    found = assign_surrogate_keys(spark.createDataFrame(rows, "id long, again boolean"), "id", "ky", 100, "again", width).collect()
    assert [(r.again, r.id) for r in sorted(found, key=lambda r: r.ky)] == sorted((again, i) for i, again in rows)
    assert sorted(r.ky for r in found) == list(range(101, 101 + len(rows)))
