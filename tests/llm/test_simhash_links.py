"""Links between close fingerprints against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from flagrank.llm import simhash


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)  # so that groups are cut into several tiles
    pick = random.Random(radius)
    seeds = [pick.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    prints = set(seeds)
    for seed in seeds[:30] + seeds[:1] * 40:  # one crowded neighbourhood
        prints.add(seed ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))))
    prints = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    table = spark.createDataFrame([(x,) for x in prints], "print long")

    def groups(links):
        group = {x: x for x in prints}
        for _ in prints:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    mask = (1 << 64) - 1
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= radius]
    links = [tuple(r) for r in simhash.fingerprint_links(table, radius).collect()]
    assert groups(links) == groups(close)
