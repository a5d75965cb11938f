"""Symbols, repeated lines and verdicts of the quality rules against plain counts."""

from __future__ import annotations

import random

from flagrank.llm import quality_rules

# Texts made up so that each fails one rule, or none.
PROSE = [f"the w{k}ord" for k in range(60)]
TEXTS = {
    "sound": " ".join(PROSE),
    "mean_word_chars": " ".join(f"the {'x' * 40}{k}" for k in range(60)),
    "symbols_per_word": " ".join(f"{w} #$" for w in PROSE),
    "stop_word_share": " ".join(f"w{k}ord" for k in range(120)),
    "dup_line_share": " ".join(PROSE) + "\n" + "\n".join(["again"] * 8 + [" \t", "", "again "]),
    "exclamations_per_word": "! ".join(PROSE) + "!" * 40,
}


def _judged(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r for _, r in sorted((r.doc_id, r) for r in quality_rules.quality_verdicts(rows).collect())]


def test_each_rule_rejects_its_text(spark):
    for name, row in zip(TEXTS, _judged(spark, TEXTS.values()), strict=True):
        assert not row.base_failed
        assert row.failed_rules == ([] if name == "sound" else [name])
        assert row.kept == (name == "sound")


def test_symbols_and_repeated_lines(spark):
    pick = random.Random(5)
    texts = [None, "", "\n\n", "a\na\r\na", "#*$%&|<>^@~\\"]
    texts += ["".join(pick.choices("ab#<>& \n\t\r\x0b\xa0é", k=pick.randrange(80))) for _ in range(200)]
    for text, row in zip(texts, _judged(spark, texts), strict=True):
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert (row.n_lines, row.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
