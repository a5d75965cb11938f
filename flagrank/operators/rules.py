"""Rules from sets of indicators to a class, by a search for frequent sets.

Sets grow by one indicator at a time. A set is counted only if each of its parts is
frequent in the class and none is a rule, so the search ends early where a few
indicators tell a class. Each size takes one pass over the cases, which stay where
they are; only the sets in question, whose number does not depend on that of the
cases, are sent to the tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets that are looked up in a batch of cases at a time.
SETS_AT_ONCE = 1_000


def _bits(rows, members, kinds: list[str], n_rows: int) -> np.ndarray:
    """One line of bits for each of ``kinds``, with a bit for every row that has it."""
    place = pc.index_in(members, value_set=pa.array(kinds, members.type)).fill_null(-1).to_numpy(zero_copy_only=False)
    flags = np.zeros((len(kinds), -(-n_rows // 64) * 64), bool)
    flags[place[place >= 0], rows[place >= 0]] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _counts(cases: DataFrame, classes: list[str], names: list[str], sets: list[tuple[int, ...]]) -> np.ndarray:
    """For each of ``sets``, the cases that have it and those of them in its class.

    A set is the place of its class in ``classes`` and those of its members in ``names``.
    """
    places = np.array(sets, np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, len(places)), np.int64)
        for batch in batches:
            own, n = batch.column("names"), batch.num_rows
            having = _bits(pc.list_parent_indices(own).to_numpy(), pc.list_flatten(own), names, n)
            in_class = _bits(np.arange(n), batch.column("class_name"), classes, n)
            for start in range(0, len(places), SETS_AT_ONCE):
                part = slice(start, start + SETS_AT_ONCE)
                matching = np.bitwise_and.reduce(having[places[part, 1:]], axis=1)
                found[0, part] += np.bitwise_count(matching).sum(axis=1, dtype=np.int64)
                found[1, part] += np.bitwise_count(matching & in_class[places[part, 0]]).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(places))), *map(pa.array, found)], ["i", "matching", "in_class"])

    counted = cases.select("class_name", "names").mapInArrow(count, "i long, matching long, in_class long")
    totals = np.zeros((len(places), 2), np.int64)
    for row in counted.groupBy("i").agg(F.sum("matching"), F.sum("in_class")).collect():
        totals[row[0]] = row[1:]
    return totals


def _larger(sets: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one more member of which every part with one less is in ``sets``."""
    last = defaultdict(list)
    for own in sorted(sets):
        last[own[:-1]].append(own[-1])
    grown = ((*head, *pair) for head, ends in last.items() for pair in combinations(ends, 2))
    return [own for own in grown if all(own[:i] + own[i + 1 :] in sets for i in range(1, len(own) - 2))]


def minimal_rules(cases: DataFrame, min_share: float = 0.01, min_confidence: float = 0.9) -> DataFrame:
    """The smallest sets of indicators that nearly always mean one class.

    ``cases`` has a ``class_name`` and its distinct set indicators, ``names``. A
    rule's set and class occur together in at least ``min_share`` of all cases and
    in at least ``min_confidence`` of those with the set; no smaller part of the set
    is a rule for that class. Returns ``class_name, features, n_matching, n_class,
    confidence``.
    """
    least = max(1, min_share * cases.count())

    def frequent(values: DataFrame) -> list[str]:
        counts = values.toDF("value").groupBy("value").count()
        return sorted((r.value for r in counts.filter(F.col("count") >= least).collect()), key=str.encode)

    classes, names = frequent(cases.select("class_name")), frequent(cases.select(F.explode("names")))
    rules = []
    sets = [(c, i) for c in range(len(classes)) for i in range(len(names))]
    while sets:
        growing = set()
        for own, (n_matching, n_class) in zip(sets, _counts(cases, classes, names, sets).tolist()):
            if n_class >= least and n_class >= min_confidence * n_matching:
                rules.append((classes[own[0]], [names[i] for i in own[1:]], n_matching, n_class, n_class / n_matching))
            elif n_class >= least:
                growing.add(own)
        sets = _larger(growing)
    schema = "class_name string, features array<string>, n_matching long, n_class long, confidence double"
    return cases.sparkSession.createDataFrame(rules, schema)
