"""Benchmark decontamination with suffix arrays over the training texts.

Each shard of documents (an Arrow batch) becomes an array of word numbers with
a sorted array of its suffixes. Every benchmark suffix is found in it by binary
search; the words its occurrences cover are hits. The benchmark is the query
set: it is sent to the shards in blocks of bounded size, one pass per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
# Item ids in one batch of results, about.
BATCH_NAMES = 1 << 18
MATCH = {"item": pa.string(), "item_start": pa.int64(), "start": pa.int64(), "length": pa.int64()}

# Letters and digits stay, A-Z become a-z, other ASCII characters separate words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def fold_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class BenchmarkBlock:
    """Word numbers and sorted-search prefixes for some benchmark items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.items = [name for name, _ in items]
        prefixes, self.shortest = {}, window
        for number, (_, words) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            length = min(window, len(ids))
            self.shortest = min(self.shortest, length)
            for at in range(len(ids) - length + 1):
                prefixes.setdefault(tuple(ids[at : at + length]), []).append((number, at))
        self.lengths = np.array([len(p) for p in prefixes])
        # Item numbers and positions of each prefix, one prefix after the other.
        self.places = np.array([x for places in prefixes.values() for x in places], np.int64).reshape(-1, 2)
        self.bounds = np.cumsum([0, *map(len, prefixes.values())])
        low = np.zeros((len(prefixes), window), ">u4")
        for row, prefix in zip(low, prefixes):
            row[: len(prefix)] = prefix
        high = np.where(np.arange(window) < self.lengths[:, None], low, np.uint32(0xFFFFFFFF)).astype(">u4")
        self.low, self.high = self._keys(low), self._keys(high)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings, which sort in the same order."""
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Prefix number and positions in ``ids`` for every prefix that occurs.
        Zero stands for words the benchmark lacks, so only suffixes that start
        with enough known words enter the suffix array."""
        padded = np.concatenate([ids, np.zeros(self.window, ids.dtype)])
        known = np.concatenate([[0], np.cumsum(padded != 0)])
        n = len(ids)
        starts = np.flatnonzero(known[self.shortest : self.shortest + n] - known[:n] == self.shortest)
        keys = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.window)[starts].astype(">u4"))
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], starts[order]
        left, right = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        for k in np.flatnonzero(right > left):
            yield int(k), suffixes[left[k] : right[k]]

    def names(self, prefixes: list[int]) -> list[str]:
        """Sorted ids of the items that have one of ``prefixes``."""
        own = np.concatenate([self.places[self.bounds[k] : self.bounds[k + 1], 0] for k in prefixes])
        return sorted({self.items[item] for item in np.unique(own).tolist()})

    def longest(self, found: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Rows ``(start, item, item start, length)`` of the longest matches that
        the prefixes ``found`` make up: those that go on in text and item alike."""
        hits = [np.empty((0, 4), np.int64)]
        for k, starts in found:
            own = self.places[self.bounds[k] : self.bounds[k + 1]]
            both = np.empty((len(starts) * len(own), 4), np.int64)
            both[:, 0], both[:, 1:3] = np.repeat(starts, len(own)), np.tile(own, (len(starts), 1))
            both[:, 3] = self.lengths[k]
            hits.append(both)
        hits = np.concatenate(hits)
        shift = hits[:, 0] - hits[:, 2]
        order = np.lexsort((hits[:, 0], shift, hits[:, 1]))
        hits, shift = hits[order], shift[order]
        goes_on = (np.diff(hits[:, 0]) == 1) & (np.diff(hits[:, 1]) == 0) & (np.diff(shift) == 0)
        first = np.flatnonzero(np.concatenate([[True], ~goes_on])[: len(hits)])
        last = np.concatenate([first[1:], [len(hits)]])[: len(first)] - 1
        runs = hits[first]
        runs[:, 3] += hits[last, 0] - runs[:, 0]
        return runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]


def benchmark_blocks(
    benchmark: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text"
) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, streamed partition by partition."""
    block, size = [], 0
    rows = benchmark.select(col(id_col).cast("string"), col(text_col).cast("binary"))
    for name, text in rows.toLocalIterator():
        if words := fold_words(text):
            block.append((name or "", words))
            size += len(text)
        if size >= BLOCK_BYTES:
            yield BenchmarkBlock(block, window)
            block, size = [], 0
    if block:
        yield BenchmarkBlock(block, window)


def benchmark_hits(texts: DataFrame, block: BenchmarkBlock, longest: bool) -> DataFrame:
    """``(doc_id, row, n_words, spans, items, matches)`` for every document: its words,
    the merged spans of words covered by the block, the items that occur, and, if
    asked for, the ``longest`` matches with each; null if there are none."""
    sent = texts.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        number = block.vocabulary.get
        for batch in batches:
            parts, ends, at = [], [], 0
            for text in batch.column(1):
                words = fold_words(text.as_py())
                parts.append(np.fromiter((number(w, 0) for w in words), np.uint32, len(words)))
                at += len(words) + 1  # a zero between documents
                ends.append(at)
            ids = np.zeros(at, np.uint32)
            for end, part in zip(ends, parts):
                ids[end - 1 - len(part) : end - 1] = part
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            change, matches, windows = np.zeros(at + 1, np.int64), {}, {}
            hits = list(block.find(ids))
            for k, places in hits:
                np.add.at(change, places, 1)
                np.add.at(change, places + block.lengths[k], -1)
                for doc in np.unique(np.searchsorted(starts, places, "right") - 1).tolist():
                    windows.setdefault(doc, []).append(k)
            for start, item, item_start, length in block.longest(hits).tolist() if longest else ():
                doc = int(np.searchsorted(starts, start, "right")) - 1
                match = (block.items[item], item_start, start - int(starts[doc]), length)
                matches.setdefault(doc, []).append(dict(zip(MATCH, match)))
            edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0, append=0))
            spans = edges.reshape(-1, 2)
            of = np.searchsorted(starts, spans[:, 0], "right") - 1
            bounds = np.searchsorted(of, np.arange(len(ends) + 1)).tolist()
            names, first, size = [], 0, 0
            for doc in range(len(ends)):
                names.append(block.names(windows[doc]) if doc in windows else None)
                size += len(names[-1] or ())
                if doc + 1 == len(ends) or size >= BATCH_NAMES:
                    own = range(first, doc + 1)
                    found = [
                        [{"start": a, "end": b} for a, b in (spans[bounds[k] : bounds[k + 1]] - starts[k]).tolist()] or None
                        for k in own
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(batch.column(k).slice(first, len(own)) for k in (0, 2)),
                            pa.array([len(parts[k]) for k in own], pa.int64()),
                            pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                            pa.array(names, pa.list_(pa.string())),
                            pa.array([matches.get(k) for k in own], pa.list_(pa.struct(list(MATCH.items())))),
                        ],
                        ["doc_id", "row", "n_words", "spans", "items", "matches"],
                    )
                    names, first, size = [], doc + 1, 0

    kind = texts.schema["doc_id"].dataType.simpleString()
    match = "item:string,item_start:long,start:long,length:long"
    return texts.mapInArrow(
        run,
        f"doc_id {kind}, row struct<a:long,b:long>, n_words long, spans array<struct<start:long,end:long>>, "
        f"items array<string>, matches array<struct<{match}>>",
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: bool = False,
) -> DataFrame:
    """What every document shares with the benchmark.

    Returns ``doc_id, n_words, n_hit, spans, items, matches``: the document's words,
    those inside an occurrence of ``window`` consecutive item words (or of a
    whole shorter item), their merged spans, the sorted ids of items that
    occur, and, if ``longest``, each longest match ``(item, item_start, start,
    length)``; a phrase of many items gives a match with each of them. Null and
    empty texts have no words and no hits, items without words never match, an item
    without id is named by the empty string. Documents that share an id keep their
    own hits, repeated rows are judged alike, an empty documents table gives no
    rows, and other columns are ignored.
    """
    text = col(text_col).cast("binary")
    row = F.struct(F.xxhash64(col(id_col), text).alias("a"), F.xxhash64(F.lit(1), text, col(id_col)).alias("b"))
    texts = docs.select(col(id_col).alias("doc_id"), text.alias("text"), row.alias("row"))
    passes = [
        stored(benchmark_hits(texts, block, longest), "benchmark_hits") for block in benchmark_blocks(benchmark, window)
    ] or [benchmark_hits(texts, BenchmarkBlock([], window), False)]
    found = reduce(DataFrame.unionByName, passes).filter("items is not null")
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(
            F.greatest(a["end"], x["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("n"),
        ),
    )["n"]
    per_doc = (
        found.groupBy("row")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("matches")))).alias("matches"),
        )
        .withColumn("n_hit", covered)
    )
    return passes[0].select("doc_id", "row", "n_words").join(per_doc, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document against every benchmark item, ten words at a time."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
