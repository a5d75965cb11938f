"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

from flagrank.llm import ranked_search
from flagrank.llm.ranked_search import rank_documents


def _terms(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _expected(docs, items, k):
    terms = [(i, Counter(_terms(t))) for i, t in docs]
    terms = [(i, t) for i, t in terms if t]
    n_docs, length = len(terms), sum(sum(t.values()) for _, t in terms)
    having = Counter(w for _, t in terms for w in t)
    out = []
    for item, text in set(items):
        scores = []
        for doc, own in terms:
            m = 25 + 75 * sum(own.values()) * n_docs // length
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * having[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                for w in _terms(text)
                if w in own
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k])]
    return out


def _key(row):
    return str(row[0]), row[1]


def test_ranks_equal_those_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(ranked_search, "TREE_CELLS", 20_000)
    pick = random.Random(7)
    words = [f"w{k}" for k in range(60)] + ["Ünï", "9a", "don't"]
    text = lambda n: " ".join(pick.choice(words[: pick.choice([5, 20, 63])]) for _ in range(n))
    docs = [(k, text(pick.randint(1, 80))) for k in range(600)]
    docs += [(k + 1000, docs[3][1]) for k in range(50)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, ".,;"), (None, docs[5][1]), (2003, "W1 " * 5000), (7, docs[7][1])]
    items = [(k, text(12)) for k in range(25)] + [(90, None), (91, "none-of-these"), (None, "w1 w1 W2"), (92, docs[3][1])]
    found = rank_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame([(*i, "x") for i in items + items[:2]], "item_id long, text string, rank string"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(_expected(docs, items, 10), key=_key)


def test_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 2)
    docs, items = [(1, "a b c"), (2, "c d"), (3, "e")], [(k, w) for k, w in enumerate("abcde")]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(_expected(docs, items, 10), key=_key)


def test_empty_tables_have_no_ranks(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a")]))
    assert rank_documents(none, one).count() == rank_documents(one, none).count() == 0
