"""Removal of byte sequences that occur more than once, by a family of suffix arrays.

A window is a run of consecutive bytes; its anchor is the place in it whose next
bytes have the least hash. Windows with the same bytes have the same anchor text,
so only suffixes that start at an anchor are indexed. They are ordered by the
hash of their first bytes: suffixes that begin alike are neighbours, which is all
that merging needs.

Documents come in batches. Each batch gets its suffix array, which is merged
against the arrays of the batches before it. Beginnings that occur twice may
start a long match. Then arrays of equal size become one, so there are few of
them and an entry is rewritten seldom, however many batches come.

Neighbouring windows mostly share their anchor. Where such a stretch is found
whole in two places, all its windows are repeated. Only at the edges of a match
are windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

WINDOW_BYTES = 400
ANCHOR_BYTES = 100
BATCHES = 4
# Windows of a text that are hashed at a time; a longer text is taken in several pieces.
PIECE_WINDOWS = 1 << 20
# Different stretches of one anchor whose windows are compared in one group.
GROUP_STRETCHES = 1_000

# A document is known by two hashes of its id and text.
ROW = "struct<a:long,b:long>"

MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
PLACE = np.uint64(PIECE_WINDOWS * 2 - 1)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64th."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class Hasher:
    """Hashes of any part of a text of limited length, from running sums."""

    def __init__(self, longest: int) -> None:
        self.powers = _powers(MULTIPLIER, longest + 1)
        self.inverse = _powers(pow(MULTIPLIER, -1, 1 << 64), longest + 1)

    def sums(self, text: bytes) -> np.ndarray:
        values = BYTE_VALUES[np.frombuffer(text, np.uint8)]
        return np.concatenate([[np.uint64(0)], np.cumsum(values * self.powers[: len(text)])])

    def parts(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (sums[ends] - sums[starts]) * self.inverse[starts]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every run of ``width``."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def stretches(text: bytes, hasher: Hasher, window: int, anchor: int, each: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Suffix hash, hash of the whole stretch, first window and end of every
    stretch of windows with one anchor, from ``each`` windows at a time. No two
    windows of a stretch are equal."""
    for at in range(0, len(text) - window + 1, each):
        piece = text[at : at + each + window - 1]
        sums, places = hasher.sums(piece), np.arange(len(piece) - anchor + 1)
        suffixes = hasher.parts(sums, places, places + anchor)
        # The low bits give the place, so of equal suffixes the first is the anchor.
        anchors = _least(suffixes & ~PLACE | places.astype(np.uint64), window - anchor + 1)
        first = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        end = np.append(first[1:], len(anchors))
        whole = hasher.parts(sums, first, end + window - 1)
        yield suffixes[(anchors[first] & PLACE).astype(np.int64)], whole, at + first, at + end


def _lists(sizes: list[int], values: list[np.ndarray]) -> pa.Array:
    offsets = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int64), *values]).view(np.int64)))


def anchored_suffixes(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """``(row, batch, suffixes, wholes, firsts, ends)`` of every text with a window:
    the results of :func:`stretches` as lists."""

    each = PIECE_WINDOWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(each + window)
        for batch in batches:
            pieces = [list(stretches(text.as_py() or b"", hasher, window, anchor, each)) for text in batch.column("text")]
            sizes = [sum(len(piece[0]) for piece in own) for own in pieces]
            lists = [_lists(sizes, [piece[k].view(np.int64) for own in pieces for piece in own]) for k in range(4)]
            names = ["row", "batch", "suffixes", "wholes", "firsts", "ends"]
            rows = pa.RecordBatch.from_arrays([batch.column("row"), batch.column("batch"), *lists], names)
            yield rows.filter(pa.array(np.array(sizes, np.int64) > 0))

    lists = "suffixes array<long>, wholes array<long>, firsts array<long>, ends array<long>"
    return texts.select("row", "batch", "text").mapInArrow(run, f"row {ROW}, batch int, {lists}")


class SuffixIndex:
    """Sorted arrays of suffix beginnings, each of twice as many batches as the next."""

    def __init__(self) -> None:
        self.arrays: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in a batch's ``suffix`` column. Returns the beginnings that occur
        twice in the batch, or in it and an earlier one."""
        own = _sorted_array(suffixes.groupBy("suffix").agg(F.count("*").alias("n")))
        again = own.filter("n > 1")
        for _, earlier in self.arrays:
            again = again.union(own.join(earlier, "suffix", "left_semi"))
        again = stored(again.select("suffix").distinct(), "repeated_beginnings")
        size, merged = 1, own
        while self.arrays and self.arrays[-1][0] == size:
            merged = merged.union(self.arrays.pop()[1])
            size *= 2
        if size > 1:
            merged = _sorted_array(merged.groupBy("suffix").agg(F.sum("n").alias("n")))
        self.arrays.append((size, merged))
        return again


def _sorted_array(suffixes: DataFrame) -> DataFrame:
    return stored(suffixes.sortWithinPartitions("suffix"), "suffix_array")


def edge_stretches(texts: DataFrame) -> DataFrame:
    """``(suffix, parts, group, row, first, stretch)`` with the bytes of every stretch in
    ``edges``. An anchor with too many stretches has them dealt over several groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for row, text, edges in zip(*(batch.column(name) for name in ("row", "text", "edges"))):
                row, text = row.as_py(), text.as_py()
                for edge in edges.as_py() if row != last else ():  # repeated rows come together
                    out.append((edge["suffix"], edge["parts"], row, edge["first"], text[edge["first"] : edge["end"]]))
                last = row
            columns = zip(*out) if out else [()] * 5
            kinds = [pa.int64(), pa.int64(), batch.schema.field("row").type, pa.int64(), pa.binary()]
            columns = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["suffix", "parts", "row", "first", "stretch"])

    found = texts.mapInArrow(run, f"suffix long, parts long, row {ROW}, first long, stretch binary")
    return found.withColumn("group", F.xxhash64("suffix", F.pmod("row.a", "parts")))


def _windows(rows: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, place in the text and hash of every window in ``stretch``."""
    sizes = pc.binary_length(rows.column("stretch")).to_numpy().astype(np.int64)
    counts = sizes - window + 1
    of = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(of)) - (np.cumsum(counts) - counts)[of]
    starts = (np.cumsum(sizes) - sizes)[of] + within
    text = b"".join(rows.column("stretch").to_pylist())
    hasher = Hasher(len(text))
    return of, rows.column("first").to_numpy()[of] + within, hasher.parts(hasher.sums(text), starts, starts + window)


def _equal_neighbours(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the windows, and where in it the next one is equal."""
    order = np.lexsort((hashes, groups))
    return order, (np.diff(hashes[order]) == 0) & (np.diff(groups[order]) == 0)


def _repeated_spans(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Runs of windows that occur twice in their group."""
    of, place, hashes = _windows(rows, window)
    order, equal = _equal_neighbours(rows.column("group").to_numpy()[of], hashes)
    repeated = np.zeros(len(of) + 2, bool)
    repeated[1 + order[:-1][equal]] = repeated[1 + order[1:][equal]] = True
    new = np.diff(of, prepend=-1, append=-1) != 0
    begins = np.flatnonzero(repeated[1:-1] & (new[:-1] | ~repeated[:-2]))
    ends = np.flatnonzero(repeated[1:-1] & (new[1:] | ~repeated[2:]))
    columns = [rows.column("row").take(pa.array(of[begins])), pa.array(place[begins]), pa.array(place[ends] + 1)]
    return pa.RecordBatch.from_arrays(columns, ["row", "first", "end"])


def _distinct_windows(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """One of each window of a group, dealt by hash to where the groups of its
    anchor meet. ``settled`` ones are known to be repeated."""
    of, place, hashes = _windows(rows, window)
    order, equal = _equal_neighbours(rows.column("group").to_numpy()[of], hashes)
    settled, single = np.append(equal, False), ~np.concatenate([[False], equal])
    order, settled = order[single], settled[single]
    suffix, parts = (rows.column(name).to_numpy()[of[order]].view(np.uint64) for name in ("suffix", "parts"))
    meets = (suffix + hashes[order] % parts * np.uint64(MULTIPLIER)).view(np.int64)
    packed = np.argsort(meets, kind="stable")
    order, settled, meets = order[packed], settled[packed], meets[packed]
    first = np.flatnonzero(np.diff(meets, prepend=~meets[:1]))
    offsets = pa.array(np.append(first, len(meets)).astype(np.int32))
    values = [rows.column("row").take(pa.array(of[order])), place[order], hashes[order].view(np.int64), settled]
    lists = [pa.ListArray.from_arrays(offsets, v if isinstance(v, pa.Array) else pa.array(v)) for v in values]
    return pa.RecordBatch.from_arrays([pa.array(meets[first]), *lists], ["group", "row", "first", "hash", "settled"])


def _repeated_singles(lists: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Windows that several groups of their anchor have and that are not settled."""
    sizes = lists.column("row").value_lengths().to_numpy()
    row, first, hashes, settled = (lists.column(name).flatten() for name in ("row", "first", "hash", "settled"))
    order, equal = _equal_neighbours(np.repeat(lists.column("group").to_numpy(), sizes), hashes.to_numpy())
    repeated = np.zeros(len(order), bool)
    repeated[order[:-1][equal]] = repeated[order[1:][equal]] = True
    at = pa.array(np.flatnonzero(repeated & ~settled.to_numpy(zero_copy_only=False)))
    return pa.RecordBatch.from_arrays([row.take(at), first.take(at), pc.add(first.take(at), 1)], ["row", "first", "end"])


def _by_group(rows: DataFrame, compute: Callable[[pa.RecordBatch, int], pa.RecordBatch], window: int, kind: str) -> DataFrame:
    """``compute`` of all rows, those of one group together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in filter(len, batches):
            rows = pa.concat_batches([rest, batch]) if rest else batch
            groups = rows.column("group").to_numpy()
            last = int(np.searchsorted(groups, groups[-1]))  # this group may go on in the next batch
            if last:
                yield compute(rows.slice(0, last), window)
            rest = rows.slice(last)
        if rest:
            yield compute(rest, window)

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, kind)


def repeated_at_edges(compared: DataFrame, window: int) -> DataFrame:
    """``(row, first, end)``: the repeated windows of stretches that share an anchor.

    They are found within each group. An anchor with several groups then has one
    of each different window compared between them."""
    spans = f"row {ROW}, first long, end long"
    lists = f"group long, row array<{ROW}>, first array<long>, hash array<long>, settled array<boolean>"
    between = _by_group(compared.filter("parts > 1"), _distinct_windows, window, lists)
    return _by_group(compared, _repeated_spans, window, spans).unionByName(_by_group(between, _repeated_singles, window, spans))


def without_spans(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` without the bytes of the windows in ``spans``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text, at, kept, runs = text.as_py() or b"", 0, [], 0
                for first, end in sorted((s["first"], s["end"]) for s in spans.as_py() or ()):
                    if first > at or not runs:
                        kept.append(text[at:first])
                        runs += 1
                    at = max(at, end + window - 1)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), runs, kept))
            columns = zip(*out) if out else [()] * 4
            columns = [pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_long_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    anchor: int = ANCHOR_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document without the byte sequences that also occur elsewhere.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the text's UTF-8 bytes,
    those removed and their unbroken runs, and the other bytes. A byte goes if any
    ``window`` consecutive bytes around it also start at another place of any
    document, its own included, judged on the input. So copies and repeated rows of
    that length lose everything. Shorter texts keep all bytes, null and empty ones
    have none, an empty table gives no rows, and other columns are ignored.
    """
    text = col(text_col).cast("binary")
    row = F.struct(F.xxhash64(col(id_col), text).alias("a"), F.xxhash64(F.lit(1), text, col(id_col)).alias("b"))
    texts = docs.select(col(id_col).alias("doc_id"), text.alias("text"), row.alias("row"))
    batched = texts.withColumn("batch", F.pmod("row.a", F.lit(BATCHES)).cast("int"))
    lists = stored(anchored_suffixes(batched, window, anchor), "anchored_suffixes")

    index = SuffixIndex()
    again = [
        index.add(lists.filter(F.col("batch") == k).select(F.explode("suffixes").alias("suffix"))) for k in range(BATCHES)
    ]
    shared = stored(reduce(DataFrame.union, again).distinct(), "shared_beginnings")
    each = lists.select("row", F.explode(F.arrays_zip("suffixes", "wholes", "firsts", "ends")).alias("x"))
    each = each.select(
        F.col("x.suffixes").alias("suffix"), F.col("x.wholes").alias("whole"), "row", F.col("x.firsts").alias("first"), F.col("x.ends").alias("end")
    )
    found = stored(each.join(shared, "suffix"), "shared_stretches")

    # One stretch of each kind, picked by hash, stands for its copies.
    pick = F.xxhash64("row", "first")
    kinds = stored(found.groupBy("suffix", "whole").agg(F.count("*").alias("n"), F.min(pick).alias("pick")), "stretch_kinds")
    variants = stored(kinds.groupBy("suffix").agg(F.count("*").alias("variants")).filter("variants > 1"), "varied_anchors")
    judged = stored(
        found.join(kinds.join(variants, "suffix", "left"), ["suffix", "whole"])
        .withColumn("compare", F.col("variants").isNotNull() & (F.col("pick") == pick))
        .filter("n > 1 or compare")
        .select("row", "first", "end", "n", "compare", "suffix", "variants"),
        "judged_stretches",
    )
    parts = F.ceil(F.col("variants") / GROUP_STRETCHES).alias("parts")
    edge = F.struct("suffix", parts, "first", (F.col("end") + window - 1).alias("end"))
    edges = judged.filter("compare").groupBy("row").agg(F.collect_set(edge).alias("edges"))
    compared = stored(edge_stretches(texts.join(edges, "row").select("row", "text", "edges")), "edge_stretches")
    spans = (
        judged.filter("n > 1")
        .select("row", "first", "end")
        .unionByName(repeated_at_edges(compared, window))
        .groupBy("row")
        .agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    )
    return without_spans(texts.join(spans, "row", "left"), window)


def document_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without 400-byte sequences that occur more than once."""
    kept = remove_long_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
