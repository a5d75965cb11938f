"""Targets of the source mix against handing out the words step by step."""

from __future__ import annotations

import random

import pytest

from flagrank.llm import mixing


def _shared_out(sizes, weights, max_repeats):
    """Share all words by weight; what exceeds a source's limit goes to the others again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, target = set(), {}
    while True:
        left = sum(sizes.values()) - sum(max_repeats * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if target[s] > max_repeats * sizes[s]}
        if not above:
            return target | {s: max_repeats * sizes[s] for s in full}
        full |= above


def test_targets_equal_repeated_sharing(spark):
    pick = random.Random(4)
    cases = [{"a": 10}, {None: 7, "b": 0}, {"a": 1, "B": 1, "é": 1000, None: 3}]
    cases += [{f"s{k}": int(10 ** pick.uniform(0, 6)) for k in range(n)} for n in (2, 5, 9, 14)]
    for sizes in cases:
        totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long").coalesce(1)
        got = {r.source: r.target for r in mixing.source_targets(totals).collect()}
        assert got == pytest.approx(_shared_out(sizes, (5, 2, 1), 3))
