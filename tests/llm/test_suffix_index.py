"""Removal of long repeats against counting every window. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flagrank.llm import suffix_index
from flagrank.llm.suffix_index import remove_long_repeats


def _expected(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    windows = Counter(t[k : k + window] for _, t in texts for k in range(len(t) - window + 1))
    out = []
    for name, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            if windows[text[k : k + window]] > 1:
                gone[k : k + window] = b"\1" * window
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((name, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("group", [1000, 3])
def test_removed_bytes_equal_those_of_counted_windows(spark, monkeypatch, group):
    monkeypatch.setattr(suffix_index, "GROUP_STRETCHES", group)  # 3: most anchors have too many stretches
    monkeypatch.setattr(suffix_index, "PIECE_WINDOWS", 1 << 12)
    pick = random.Random(5)
    text = lambda n: "".join(pick.choice("abcdefgh é\n") for _ in range(n))
    passage, other = text(90), text(45)
    rows = [(k, text(pick.randint(0, 200)) + passage[pick.randint(0, 30) :] + text(pick.randint(0, 200))) for k in range(30)]
    rows += [(100 + k, text(50) + other + text(k)) for k in range(4)]
    rows += [(200, None), (201, ""), (202, "short"), (203, "a" * 300), (204, "abc" * 90), (205, text(9000)), (None, passage)]
    rows += [(300 + k, rows[0][1]) for k in range(5)] + [rows[3], rows[202 - 200 + 34]]
    rows += [(400, rows[39][1][100:8000] if rows[39][1] else "")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int").repartition(4)
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in remove_long_repeats(table, 40, 10).collect()]
    assert sorted(found, key=repr) == sorted(_expected(rows, 40), key=repr)


def test_arrays_of_equal_size_become_one(spark):
    index = suffix_index.SuffixIndex()
    again = [index.add(spark.createDataFrame([(x,) for x in batch], "suffix long")) for batch in ([1, 2, 2], [1, 3], [4], [3, 4, 5], [5])]
    assert [sorted(r.suffix for r in found.collect()) for found in again] == [[2], [1], [], [3, 4], [5]]
    assert [size for size, _ in index.arrays] == [4, 1]


def test_empty_table_keeps_nothing(spark):
    assert remove_long_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
