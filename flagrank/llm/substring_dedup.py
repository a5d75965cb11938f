"""Removal of word sequences that occur more than once, by super-k-mers.

A window is a run of consecutive words. Its minimiser is the word run with the
least hash among the shorter ones in it. Neighbouring windows mostly have the
same one, so such a stretch travels as one packed string to the bucket of its
minimiser, where all windows that could equal each other meet. Sorting counts
them there exactly, word for word.

Two things keep this small and even. A minimiser that only one stretch has
cannot hold a repeated window, so its string never travels. And a minimiser
with very many stretches is dealt over several buckets: what repeats within one
is settled there, and one digest per distinct window is compared between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
# Most stretches of one minimiser that are sorted in one bucket.
BUCKET_STRETCHES = 1_000


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value, the first of equal ones, in every run of ``width``."""
    best, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = best[:-step], best[step:]
        best, have = np.where(values[right] < values[left], right, left), have + step
    return best


def stretches(words: list[bytes], window: int, minimiser: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser hash, first window and end of every stretch of windows that
    have their minimiser in the same place. No two windows of one are equal."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-minimiser].tolist()]
    digest = xxhash.xxh64_intdigest
    runs = zip(starts, ends[minimiser - 1 :].tolist())
    hashes = np.fromiter((digest(text[a : b - 1]) for a, b in runs), np.uint64, len(starts))
    places = _least_places(hashes, window - minimiser + 1)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return hashes[places[first]].view(np.int64), first, np.append(first[1:], len(places))


def minimisers(texts: DataFrame, window: int, minimiser: int) -> DataFrame:
    """``(key, minimisers)`` for every text with a window, one entry per stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches((x.as_py() or b"").split(), window, minimiser)[0] for x in batch.column("text")]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            rows = pa.RecordBatch.from_arrays([batch.column("key"), lists], ["key", "minimisers"])
            yield rows.filter(pa.array(np.diff(offsets) > 0))

    return texts.select("key", "text").mapInArrow(run, "key long, minimisers array<long>")


def packed_stretches(texts: DataFrame, window: int, minimiser: int) -> DataFrame:
    """The packed string of every stretch whose minimiser is in ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, repeated in zip(*(batch.column(c) for c in ("key", "text", "repeated"))):
                key, words = key.as_py(), text.as_py().split()
                parts = {x["minimiser"]: x["parts"] for x in repeated.as_py()}
                for least, first, end in zip(*(x.tolist() for x in stretches(words, window, minimiser))):
                    if least in parts:
                        n = parts[least]
                        part = xxhash.xxh32_intdigest(b"%d %d" % (key, first)) % n
                        out.append((least, n, part, key, first, b" ".join(words[first : end + window - 1])))
                if len(out) >= 20_000:
                    yield _batch(out)
                    out = []
            yield _batch(out)

    names = ["minimiser", "parts", "part", "key", "first", "packed"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts.mapInArrow(run, "minimiser long, parts int, part int, key long, first int, packed binary")


def _windows(packed: bytes, window: int) -> Iterator[bytes]:
    lengths = np.fromiter(map(len, packed.split()), np.int64)
    ends = np.cumsum(lengths + 1)
    for a, b in zip([0, *ends.tolist()], (ends[window - 1 :] - 1).tolist()):
        yield packed[a:b]


def repeated_windows(packed: DataFrame, window: int) -> DataFrame:
    """``(place, key, first, last, sure)`` from the buckets.

    Sure rows are runs of repeated windows. The others, from minimisers dealt
    over several buckets, are windows that are single in their bucket, and one
    row without key for each that is repeated there; ``place`` is a digest of
    their words, so equal ones of different buckets can meet.
    """
    group = itemgetter(0, 2)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for _, members in groupby(rows(batches), group):
            found, spread = [], False
            for _, parts, _, key, first, text in members:
                spread = parts > 1
                found += [(w, key, first + k) for k, w in enumerate(_windows(text, window))]
            found.sort()
            repeated = []
            for words, same in groupby(found, itemgetter(0)):
                same = list(same)
                if len(same) > 1:
                    repeated += [x[1:] for x in same]
                if spread:
                    key, at = same[0][1:] if len(same) == 1 else (None, None)
                    out.append((blake2b(words, digest_size=16).digest(), key, at, at, False))
            repeated.sort()
            start = last = None
            for key, at in repeated:
                if last != (key, at - 1):
                    if last:
                        out.append((b"%d %d" % start, start[0], start[1], last[1], True))
                    start = (key, at)
                last = (key, at)
            if last:
                out.append((b"%d %d" % start, start[0], start[1], last[1], True))
            if len(out) >= 20_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    names = ["place", "key", "first", "last", "sure"]

    def _batch(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    bucketed = packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
    return bucketed.mapInArrow(run, "place binary, key long, first int, last int, sure boolean")


def remove_spans(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` without the words that the windows in ``spans`` cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                if spans.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    for span in spans.as_py():
                        covered[span["first"]] += 1
                        covered[span["last"] + window] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(covered)[:-1] == 0).tolist()]
                kept.append(b" ".join(words))
                removed.append(totals[-1] - len(words))
            columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"]
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, text string")


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser: int = MINIMISER_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document without the words in windows that also occur elsewhere.

    Returns ``doc_id, n_words, n_removed, text`` with the kept words joined by
    one space. A window counts as repeated if its words also start at any other
    place of any document, its own included, judged on the input. So copies and
    repeated rows lose all their windows. Texts shorter than a window keep all
    words, null and empty ones have none, an empty table gives no rows, and
    other columns are ignored.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"),
        col(text_col).cast("binary").alias("text"),
        F.xxhash64(col(id_col), col(text_col)).alias("key"),
    )
    lists = stored(minimisers(texts, window, minimiser), "minimisers")
    each = lists.select("key", F.explode("minimisers").alias("minimiser"))
    # Stored, so that both sides of the join are plain shuffles and a hot minimiser can be split.
    shared = stored(each.groupBy("minimiser").agg(F.count("*").alias("n")).filter("n > 1"), "shared_minimisers")
    repeated = stored(
        each.join(shared, "minimiser")
        .groupBy("key")
        .agg(
            F.collect_set(
                F.struct("minimiser", F.ceil(F.col("n") / BUCKET_STRETCHES).cast("int").alias("parts"))
            ).alias("repeated")
        ),
        "repeated_minimisers",
    )
    packed = packed_stretches(texts.join(repeated, "key"), window, minimiser)
    spans = (
        repeated_windows(packed, window)
        .groupBy("place")
        .agg(F.collect_list(F.struct("key", "first", "last", "sure")).alias("at"))
        .filter((F.size("at") > 1) | F.get("at", F.lit(0))["sure"])
        .select(F.explode("at").alias("at"))
        .filter("at.key is not null")
        .groupBy("at.key")
        .agg(F.collect_set(F.struct("at.first", "at.last")).alias("spans"))
    )
    return remove_spans(texts.join(spans, "key", "left"), window)


def document_repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without 35-word sequences that occur more than once."""
    kept = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
