"""The corpus operators against brute force, on small tables built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from flagrank.llm import (
    context_mixing,
    decontamination,
    html_text,
    language_model,
    line_dedup,
    mixing,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from flagrank.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, score double, size string, shard string, word string"


def _words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefgh") + pick.choice("mnopqrst") + pick.choice("uvwxyz") for _ in range(n))


PASSAGE = _words(1, 60)
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    PASSAGE,
    PASSAGE,
    _words(2, 50) + "\n" + PASSAGE + " " + _words(3, 20) + "\n\nlast line here of five words",
    _words(4, 30) + " Über alles\x0b" + _words(4, 30),
    "the the the the the the the the " * 20,
    _words(5, 3000),
    "last line here of five words\n" + _words(6, 40),
]


def _table(spark, rows=None):
    """Odd rows, one of them repeated, with columns named like results."""
    rows = list(enumerate(TEXTS)) if rows is None else rows
    rows = [(i, t, None if i == 3 else f"s{i % 3}", None, "x", None, "y") for i, t in rows]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA).repartition(3)


def _tokens(text):
    return (text or "").encode().split()


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_windows_are_removed(spark, monkeypatch):
    every = [(i, _tokens(t)) for i, t in [*enumerate(TEXTS), (3, TEXTS[3])]]
    seen = Counter(tuple(w[k : k + 35]) for _, w in every for k in range(len(w) - 34))
    for stretches in (1_000, 1):  # one bucket a minimiser, or one a stretch
        monkeypatch.setattr(substring_dedup, "BUCKET_STRETCHES", stretches)
        got = _by_id(substring_dedup.remove_repeats(_table(spark)))
        for i, w in every:
            gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
            kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
            assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), kept)


def test_quality_counts(spark):
    got = _by_id(quality_rules.quality_verdicts(_table(spark)))
    for i, text in enumerate(TEXTS):
        w = [x.decode() for x in _tokens(text)]
        found = Counter(zip(w, w[1:], w[2:]))
        twice = {j for k in range(len(w) - 2) if found[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(twice))
        assert row.base_failed == (len(w) < 50 or 2 * len(twice) > len(w))
    assert not got[8].kept and got[0].base_failed


def test_quality_tells_similar_hashes_apart_in_long_texts(spark):
    """The hashes of "p q w1949670" and "p q w11656434" share their upper 44 bits."""
    text = "p q w1949670 r p q w11656434 s " + "the " * 1_000_000
    row = quality_rules.quality_verdicts(_table(spark, [(i, text if i == 0 else "") for i in range(4)])).filter("doc_id = 0").first()
    assert (row.n_words, row.n_repeat_words) == (1_000_008, 1_000_000)


def test_sharding_keeps_copies_together_and_slots_gapless(spark):
    rows = [(i, "same" if i < 9 else _words(i, i % 40)) for i in range(400)] + [(400, None)]
    got = sharding.shard_documents(_table(spark, rows), shards=5).collect()
    assert len(got) == 402 and len({r.shard for r in got if r.doc_id < 9}) == 1
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 5
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_best_fit_takes_the_tightest_bin():
    pick = random.Random(3)
    sizes = sorted((pick.randint(1, 60) for _ in range(300)), reverse=True)
    rooms, expected = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fits:
            rooms.append(100)
            fits = [(100, len(rooms) - 1)]
        at = min(fits)[1]
        rooms[at] -= size
        expected.append(at)
    assert sharding.pack(sizes, 100) == (expected, len(rooms))


def test_language_model_base_and_gain(spark):
    rows = [(i, _words(i % 40, 120)) for i in range(200)] + [(200, None)]
    docs = _table(spark, rows)
    got = _by_id(language_model.score_texts(docs, learns=F.col("doc_id") % 5 != 1))
    counts = Counter(w for i, t in [*rows, rows[3]] if i % 5 != 1 for w in [*_tokens(t), b"\n"])
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        w = [*_tokens(text), b"\n"]
        base = sum(log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w)
        assert got[i].train_tokens == n and got[i].n_tokens == len(w)
        assert got[i].n_known == sum(counts[x] > 0 for x in w) and got[i].base_score == pytest.approx(base)
        assert got[i].score < 0


def test_language_model_heeds_the_order_of_words(spark):
    rows = [(i, _words(i % 40, 120)) for i in range(200)]
    moved = [(1000 + i, " ".join(sorted(t.split()))) for i, t in rows[:40]]
    got = _by_id(language_model.score_texts(_table(spark, rows + moved), learns=F.col("doc_id") < 1000))
    for i in range(40):
        assert got[i].base_score == pytest.approx(got[1000 + i].base_score)
        assert got[i].score > got[1000 + i].score + 10


def test_word_codes_have_probability_one_after_any_words():
    """All continuations of a text together, whatever the tables hold."""
    words = [language_model.END, *(f"w{k}".encode() for k in range(60))]
    codes = language_model.WordCodes(words, [2 + k * k for k in range(61)], 90_000)
    sizes = (10, 12, 11)
    seen = np.random.default_rng(3).integers(0, 9, (sum(1 << b for b in sizes), 2))
    mixer = context_mixing.ContextMixer(sizes, seen)
    for before in ([], [b"w3"], [b"the", b"of"]):
        total = 0
        for word in [*words, b"rare"]:
            piece = language_model.Piece(0, np.array([len(before) + 1]), np.arange(len(before) + 1), [*before, word])
            total += 10 ** mixer.log10(codes.symbols(piece, codes.numbers(piece)))[-1]
        assert total == pytest.approx(1, abs=1e-4)


def test_rare_words_leave_room_for_new_ones(spark):
    rows = [(w.encode(), 1 + k % 3) for k, w in enumerate(sorted(set(_words(8, 200).split())))]
    new = [(w.encode(), 0) for w in set(_words(9, 200).split()) - {w.decode() for w, _ in rows}]
    got = language_model.rare_scores(spark.createDataFrame(rows + new, "word binary, count long")).collect()
    assert len(got) == len(rows) + len(new) and all(r.score < 0 for r in got)
    assert 0.5 < sum(10**r.score for r in got) <= 1
    assert min(r.score for r in got if r["count"] == 3) > max(r.score for r in got if r["count"] == 0)


def test_simhash_components(spark):
    rows = [*enumerate(TEXTS), (20, PASSAGE.upper()), (21, "")]
    got = _by_id(simhash.near_duplicates(_table(spark, rows)))
    prints = {}
    for i, text in rows:
        w = _tokens((text or "").encode().lower().decode())
        shingles = [b" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{prints[i]:016x}"
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == component


def test_line_dedup_keeps_first_lines(spark):
    got = _by_id(line_dedup.remove_repeated_lines(_table(spark)))
    assert got[4].n_removed == 0 and got[5].text == "" and got[10].text == _words(6, 40)
    assert got[6].n_removed == 0 and got[0].text == "" and got[3].text == "one"
    near = [(1, _words(7, 80)), (2, _words(7, 80) + " more"), (3, _words(7, 80) + " " + _words(8, 40))]
    assert {i: r.n_removed for i, r in _by_id(line_dedup.remove_repeated_lines(_table(spark, near * 1)[["doc_id", "text"]].distinct())).items()} == {1: 0, 2: 1, 3: 0}


def _line_shingles(line):
    words = line.encode().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_line_dedup_against_all_pairs(spark):
    """Variants of a few long and short lines, each with some words changed, so
    that many lines share tokens and only some are similar."""
    pick, rows = random.Random(9), []
    for i in range(60):
        lines = []
        for _ in range(pick.randrange(6)):
            words = _words(pick.randrange(20, 24), pick.choice([3, 12, 60, 150])).split()
            for _ in range(pick.randrange(4)):
                words[pick.randrange(len(words))] = _words(pick.randrange(1000), 1)
            lines.append(pick.choice([" ", "\t "]).join(words))
        rows.append((i, "\n".join(lines)))
    got = _by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)))
    before, removed = [], 0
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            tokens = _line_shingles(line)
            if tokens and any(len(tokens & x) >= 0.8 * len(tokens | x) for x in before):
                removed += 1
            else:
                kept.append(line)
            before.append(tokens)
        assert got[i].text == "\n".join(kept)
    assert 20 < removed == sum(r.n_removed for r in got.values())


def test_leading_tokens_of_several_lines(spark, monkeypatch):
    """However few entries are packed or looked through together, those of a token
    of two different lines are found, and no others."""
    pick = random.Random(3)
    rows = [(k % 90, 5, [pick.randrange(-40, 40) * 2**57 for _ in range(3)]) for k in range(90)]
    rows = [(key, size, list(dict.fromkeys(tokens))) for key, size, tokens in rows] * 2 + [(99, 5, [7]), (99, 5, [7]), (98, 5, [])]
    lines = spark.createDataFrame(rows, "set_key long, size int, leading array<long>").repartition(5)
    holders = {}
    for key, _, tokens in rows:
        for at, token in enumerate(tokens):
            holders.setdefault(token, set()).add((key, at))
    expected = {(token, key, 5, at) for token, held in holders.items() if len(held) > 1 for key, at in held}
    for packed, ranged in ((1 << 20, 1 << 19), (20, 8), (1, 1)):
        monkeypatch.setattr(line_dedup, "PACKED_ENTRIES", packed)
        monkeypatch.setattr(line_dedup, "RANGE_ENTRIES", ranged)
        assert {tuple(r) for r in line_dedup.entries_met_twice(lines, 0.8).collect()} == expected


def test_texts_are_cut_between_lines(monkeypatch):
    monkeypatch.setattr(line_dedup, "PIECE_BYTES", 20)
    texts = [b"", None, b"a b c\n\nd e f g h i j k l m n o p q\nx", b"\n", b"one two three\nfour five six\n"]
    found = [
        (int(at), int(number), line)
        for ats, numbers, piece in line_dedup.pieces(pa.array(texts, pa.binary()))
        for at, number, line in zip(ats, numbers, piece.split(b"\n"), strict=True)
    ]
    assert found == [(i, k, line) for i, text in enumerate(texts) for k, line in enumerate((text or b"").split(b"\n"))]


def test_contamination(spark):
    items = [("7", PASSAGE[:100]), ("8", "ONE"), ("9", None), ("10", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    fold = decontamination.fold_words
    windows = {}
    for name, text in items:
        w = fold((text or "").encode())
        for k in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    got = _by_id(decontamination.contamination(_table(spark), benchmark))
    for i, text in enumerate(TEXTS):
        w, hit, names = fold((text or "").encode()), set(), set()
        for x, owners in windows.items():
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k : k + len(x)]) == x:
                    hit |= set(range(k, k + len(x)))
                    names |= owners
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(names))


def test_contamination_finds_longest_matches(spark):
    """Passages of two items that touch are two matches, each with its place."""
    one, two = _words(50, 40).split(), _words(51, 30).split()
    items = [("1", " ".join(one)), ("2", " ".join(two)), ("3", "short item")]
    text = " ".join(["x", *one[5:30], *two[2:20], "y", *one[:12], "short", "item"])
    docs = spark.createDataFrame([(1, "z"), (2, text)], "doc_id long, text string").coalesce(1)
    got = _by_id(decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string"), longest=True))
    assert got[1].matches == []
    assert list(map(tuple, got[2].matches)) == [("1", 0, 45, 12), ("1", 5, 1, 25), ("2", 2, 26, 18), ("3", 0, 57, 2)]


def test_contamination_of_texts_that_share_an_id_and_of_items_that_share_a_phrase(spark):
    phrase = _words(60, 10)
    items = spark.createDataFrame([(k, f"{phrase} {_words(100 + k, 3)}") for k in range(3000)], "item_id long, text string")
    docs = [(None, phrase), (None, "other"), (1, f"x {phrase}"), (1, "other"), (1, "other")] + [(2 + k, phrase) for k in range(500)]
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), items)
    rows = found.selectExpr("doc_id", "n_words", "n_hit", "size(items)").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(i, len(t.split()), 10 if phrase in t else 0, 3000 if phrase in t else 0) for i, t in docs], key=repr
    )


def test_mix_reaches_capped_targets(spark):
    rows = [(i, _words(i, 5 + i % 30)) for i in range(900)] + [(900, None)]
    got = mixing.mix_sources(_table(spark, rows)).collect()
    total, taken = Counter(), Counter()
    for r in got:
        total[r.target] += r.size
        taken[r.target] += r.taken
        assert r.taken <= 3 * r.size
    assert sum(total) == pytest.approx(sum(total.values()))
    assert all(abs(taken[t] - t) <= 40 for t in total)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(_table(spark, rows)).collect()))


def test_main_text_leaves_the_frame_out():
    page = (
        "<html><head><title>t</title><style>x</style></head><body><nav><a href=x>menu</a></nav><div class='ad'>buy, now</div>"
        "<article><h1>Head &amp; more</h1><p>First,  <b>bold</b> part.<br><p>Second &eacute; part<script>no()</script></article>"
        "<div id='comments'><p>Reader, says, a, lot, of, things.</p></div><footer>&copy; x</footer>"
    )
    assert html_text.main_text(page) == "Head & more First, bold part. Second é part"
    plain = "<div id=top><a href=1>a</a> <a href=2>b</a></div><div><p>Long text, with commas, here.<p>And more, of it.</div>"
    assert html_text.main_text(plain) == "Long text, with commas, here. And more, of it."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<", "a < b")] == ["", "", "", "<", "a < b"]


def test_main_text_keeps_article_parts_with_telling_names():
    """Names of sections and wrappers hold words such as search or sidebar."""
    page = (
        "<div class='has-sidebar'><article><h2 id='related-work'>Related work</h2><p>Others did this, too.</p>"
        "<section id='search-methods'><h3>Search</h3><p>We searched three tables, one by one, and kept all.</p></section>"
        "<div class='related-posts'><a href=1>One, two</a> <a href=2>Three</a></div></article>"
        "<div class='sidebar'><p>Buy this, that, and more, now.</p></div></div>"
        "<div id='comments' class='comments-area'><p>Reader, says, a, lot, of, things, here.</p></div>"
    )
    text = "Related work Others did this, too. Search We searched three tables, one by one, and kept all."
    assert html_text.main_text(page) == text
    assert html_text.main_text(page.replace("article>", "div>")) == text
    assert html_text.main_text(f"<div class='widget'>{page}</div>") == text


def test_toxicity_on_held_out_texts(spark):
    text = lambda i: _words(i, 60) + (" you grumbol and your snarfid friend" if i % 4 == 0 else " good day")
    rows = [(i, text(i)) for i in range(400)] + [(400, None), (401, "")]
    docs = _table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = _by_id(toxicity.fit_toxicity(docs, labels).score(docs))
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert got[400].score < 0.7 and got[401].score < 0.7
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(docs).count() == 403


def test_empty_tables(spark):
    empty = _table(spark).limit(0)
    pages = empty.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        substring_dedup.remove_repeats(empty), quality_rules.quality_verdicts(empty), sharding.shard_documents(empty),
        language_model.score_texts(empty), simhash.near_duplicates(empty), line_dedup.remove_repeated_lines(empty),
        decontamination.contamination(empty, benchmark), mixing.mix_sources(empty), html_text.extract_text(pages),
    ]
    assert [r.count() for r in results] == [0] * 9
    assert decontamination.contamination(_table(spark), benchmark).filter("n_hit > 0").count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.columns[:2] == ["doc_id", "size"] and out.count() > 100
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    path = new_work_dir(spark, "kept")
    corpus_pipeline.drop_contaminated(spark, docs, odd).write.parquet(path)
    assert spark.read.parquet(path).columns == docs.columns


def test_pipeline_removes_documents_not_ids(spark):
    """Missing ids and ids shared by different texts lose only what is rejected."""
    root = new_work_dir(spark, "shared_ids")
    spark.createDataFrame([("1", PASSAGE)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    toxic = lambda i: _words(i, 60) + (" you grumbol and your snarfid friend" if i % 4 == 0 else " good day")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{root}/labels.parquet"
    )
    clean = [(i, _words(900 + k, 80)) for k, i in enumerate([None, None, None, 7000, 7000])]
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda stage, rows: Counter(map(tuple, stage(spark, docs(rows), root).collect()))
    hit = [(None, PASSAGE), (7000, PASSAGE)]
    assert kept(corpus_pipeline.drop_contaminated, clean + hit) == Counter(clean)
    copies = [clean[0], (7000, clean[1][1]), (8000, clean[3][1])]
    assert kept(corpus_pipeline.drop_near_duplicates, clean + copies) == Counter([clean[0], *clean[2:], copies[1]])
    labelled = [(i, toxic(i)) for i in range(300)]
    left = kept(corpus_pipeline.drop_toxic, labelled + clean + [(None, toxic(400)), (7000, toxic(404))])
    assert left == Counter([x for x in labelled if x[0] % 4] + clean)
