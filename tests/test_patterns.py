"""Rules, suggestions and incremental counts against plain counting. All rows are made up."""

from __future__ import annotations

import random
from itertools import combinations

from flagrank.operators.increments import CaseProfile, class_profile
from flagrank.operators.rules import minimal_rules
from flagrank.session import new_work_dir


def _expected_rules(cases, share, confidence):
    found = {}
    for name in sorted({c for c, _ in cases}):
        for size in range(1, 5):
            for names in combinations("abcde", size):
                matching = [c for c, own in cases if set(names) <= set(own)]
                n = matching.count(name)
                smaller = any((name, part) in found for k in range(1, size) for part in combinations(names, k))
                if n and n >= share * len(cases) and n >= confidence * len(matching):
                    found[name, names] = (len(matching), n) if not smaller else None
    return {(name, names, *n) for (name, names), n in found.items() if n}


def test_minimal_rules_equal_plain_counting(spark):
    pick = random.Random(2)
    likely = {"x": "ab", "y": "bc", "z": "d"}
    cases = []
    for _ in range(300):
        name = pick.choice("xxyz")
        cases.append((name, [f for f in "abcde" if pick.random() < (0.9 if f in likely[name] else 0.1)]))
    table = spark.createDataFrame(cases, "class_name string, names array<string>")
    for share, confidence in ((0.01, 0.9), (0.05, 0.7)):
        rows = minimal_rules(table, share, confidence).collect()
        found = {(r.class_name, tuple(r.features), r.n_matching, r.n_class) for r in rows}
        assert len(rows) == len(found) and found == _expected_rules(cases, share, confidence)
    assert minimal_rules(table.limit(0)).count() == 0


def test_rules_end_the_search_for_larger_sets(spark):
    # 40 indicators that always come together have 2 to the 40th frequent sets.
    names = [f"n{i:02}" for i in range(40)]
    table = spark.createDataFrame([("x", names)] * 50 + [("y", [])] * 50, "class_name string, names array<string>")
    rows = minimal_rules(table).collect()
    assert sorted(r.features for r in rows) == [[n] for n in names] and {r.n_class for r in rows} == {50}


def test_counts_are_kept_from_new_cases_only(spark):
    root, schema = new_work_dir(spark, "profile"), "case_id long, a int, b int, prognosis string"
    first = spark.createDataFrame([(1, 1, 0, "x"), (1, 1, 0, "x"), (2, None, 1, "x"), (3, 2, 1, None)], schema)
    second = spark.createDataFrame([(2, None, 1, "x"), (4, 1, 1, "x"), (5, 0, 0, "y")], schema)
    profile = CaseProfile(spark, root)
    assert profile.current().count() == 0
    rows = lambda table: sorted(map(tuple, table.collect()), key=repr)
    profile.update(first, ["a", "b"])
    once = rows(profile.current())
    assert once == sorted([("x", "a", 2, 1, 1), ("x", "b", 2, 1, 0), (None, "a", 1, 0, 1), (None, "b", 1, 1, 0)], key=repr)
    profile.update(first, ["a", "b"])  # offered again
    assert rows(profile.current()) == once

    # An update that broke off after writing its ids, but not its counts, does not count.
    spark.createDataFrame([("broken", 4)], "attempt string, case_id long").write.mode("append").parquet(f"{root}/counted")
    CaseProfile(spark, root).update(second, ["a", "b"])
    everything = first.union(second).dropDuplicates(["case_id"])
    assert rows(profile.current()) == rows(class_profile(everything, ["a", "b"]))
