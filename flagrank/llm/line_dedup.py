"""Removal of repeated lines by an exact set-similarity join.

A line's tokens are its five-word shingles. Tokens are put in one global order,
the rare ones first, so two lines of high Jaccard similarity share a token
among their first few, and only such lines are compared. Length and position
rule out most of these before their whole token sets are.

Every token has a list of the lines it leads. Lists are compared with a few of
their lines at a time, the earliest first. Lines that match leave, and each round
takes more than the one before it, so comparisons grow with the copies of a line
and not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Tokens are counted by hash in this many slots; only their order depends on it.
RARITY_SLOTS = 1 << 18
# Counts are summed in blocks of slots, first over this many tasks each.
BLOCK_SLOTS, SUMMED_PARTS = 1 << 13, 256
# Bytes of text whose lines are hashed together; a longer line is taken whole.
PIECE_BYTES = 1 << 20
# Leading tokens that are looked through together: those a task packs, and those of one range.
PACKED_ENTRIES, RANGE_ENTRIES = 1 << 20, 1 << 19
# Lines of each list that the first round compares the others with, and their growth by round.
FIRST_HEADS, HEADS_GROW = 4, 16

MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2 to the 64th."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Whole lines of about ``PIECE_BYTES``, with the text and the number within
    it of each line."""
    parts, ats, numbers, size = [], [], [], 0
    for at, text in enumerate(texts):
        text, start, number = text.as_py() or b"", 0, 0
        while start <= len(text):
            end = len(text)
            if end - start > PIECE_BYTES:
                end = text.rfind(b"\n", start, start + PIECE_BYTES)
                end = text.find(b"\n", start) if end < 0 else end
                end = len(text) if end < 0 else end
            parts.append(text[start:end])
            lines = parts[-1].count(b"\n") + 1
            ats.append(np.full(lines, at))
            numbers.append(np.arange(number, number + lines))
            start, number, size = end + 1, number + lines, size + end - start
            if size >= PIECE_BYTES:
                yield np.concatenate(ats), np.concatenate(numbers), b"\n".join(parts)
                parts, ats, numbers, size = [], [], [], 0
    if parts:
        yield np.concatenate(ats), np.concatenate(numbers), b"\n".join(parts)


def shingles(piece: bytes, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line of every shingle; a line of fewer words is one shingle."""
    flat = np.frombuffer(piece, np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[flat], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of running sums, moved back to where the text starts.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[flat] * _powers(MULTIPLIER, len(flat))[:-1])])
    words = _mixed((sums[ends] - sums[starts]) * _powers(pow(MULTIPLIER, -1, 1 << 64), len(flat))[starts])
    line = np.searchsorted(np.flatnonzero(flat == 10), starts)
    hashes, whole = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    for k, factor in enumerate(_powers(MULTIPLIER, words_each)[1:]):
        n = max(len(words) - k, 0)
        same = line[k:] == line[:n]
        hashes[:n] += np.where(same, words[k:], np.uint64(0)) * factor
        whole[:n] &= same
        whole[n:] = False
    whole |= np.diff(line, prepend=-1) > 0
    return _mixed(hashes[whole]), line[whole]


def rarity_ranks(texts: DataFrame, words_each: int) -> np.ndarray:
    """The place of each slot when slots are ordered by how many shingles fall in
    them, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, np.int64)
        for batch in batches:
            for _, _, piece in pieces(batch.column("text")):
                tokens, _ = shingles(piece, words_each)
                counts += np.bincount((tokens % np.uint64(RARITY_SLOTS)).astype(np.int64), minlength=RARITY_SLOTS)
        blocks = np.arange(RARITY_SLOTS // BLOCK_SLOTS)
        part = np.full(len(blocks), TaskContext.get().partitionId() // SUMMED_PARTS)
        lists = _lists(np.full(len(blocks), BLOCK_SLOTS), counts)
        yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(part), lists], ["block", "part", "counts"])

    def total(table: pa.Table) -> pa.Table:
        counts = table.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, BLOCK_SLOTS).sum(axis=0)
        return pa.table([table.column("block")[:1], table.column("part")[:1], _lists([BLOCK_SLOTS], counts)], ["block", "part", "counts"])

    kind = "block long, part long, counts array<long>"
    found = texts.select("text").mapInArrow(run, kind)
    for keys in (["block", "part"], ["block"]):  # in two steps, so that no task sums the counts of all others
        found = found.groupBy(*keys).applyInArrow(total, kind)
    counts = np.zeros((RARITY_SLOTS // BLOCK_SLOTS, BLOCK_SLOTS), np.int64)
    for row in found.toArrow().to_batches():  # at most RARITY_SLOTS counts in all
        counts[row.column("block").to_numpy()] = row.column("counts").flatten().to_numpy().reshape(-1, BLOCK_SLOTS)
    ranks = np.empty(RARITY_SLOTS, np.int64)
    ranks[np.argsort(counts.ravel(), kind="stable")] = np.arange(RARITY_SLOTS)
    return ranks


def tokenised_lines(texts: DataFrame, words_each: int, similarity: float) -> DataFrame:
    """``(doc_id, row, line, set_key, size, leading)`` for every line with a word.

    ``size`` counts its different tokens. ``leading`` has those, rarest first, of
    which a similar line must share one; of equal lines that are hashed together,
    only one carries them.
    """
    sent = texts.sparkSession.sparkContext.broadcast(rarity_ranks(texts, words_each))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = sent.value
        for batch in batches:
            for ats, numbers, piece in pieces(batch.column("text")):
                tokens, line = shingles(piece, words_each)
                rank = ranks[(tokens % np.uint64(RARITY_SLOTS)).astype(np.int64)]
                order = np.lexsort((tokens, line * RARITY_SLOTS + rank))
                tokens, line = tokens[order], line[order]
                new = (np.diff(tokens, prepend=np.uint64(0)) != 0) | (np.diff(line, prepend=-1) != 0)
                tokens, line = tokens[new], line[new]
                starts = np.flatnonzero(np.diff(line, prepend=-1))
                if not len(starts):
                    continue
                sizes = np.diff(starts, append=len(line))
                first = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
                set_keys = np.add.reduceat(_mixed(tokens), starts).view(np.int64)
                carries = np.zeros(len(starts), bool)
                carries[np.unique(set_keys, return_index=True)[1]] = True
                leads = np.repeat(carries, sizes) & (np.arange(len(line)) - np.repeat(starts, sizes) < np.repeat(first, sizes))
                columns = [
                    batch.column("doc_id").take(pa.array(ats[line[starts]])),
                    batch.column("row").take(pa.array(ats[line[starts]])),
                    pa.array(numbers[line[starts]].astype(np.int32)),
                    pa.array(set_keys),
                    pa.array(sizes.astype(np.int32)),
                    _lists(first * carries, tokens[leads].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "line", "set_key", "size", "leading"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "row", "text").mapInArrow(
        run, f"doc_id {kind}, row long, line int, set_key long, size int, leading array<long>"
    )


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pa.array(values))


def line_tokens(texts: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """``(set_key, tokens)`` of the lines ``wanted(set_key, row, line)``, 32 bits a token.

    Few lines are ever compared, so their tokens are hashed again from the texts
    and those of all others are never stored or sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            places = batch.column("wanted")
            own = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy(zero_copy_only=False))
            line, key = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
            sought = own << 32 | line
            order = np.argsort(sought)
            sought, key = sought[order], key[order]
            for ats, numbers, piece in pieces(batch.column("text")):
                tokens, of = shingles(piece, words_each)
                found = (ats << 32 | numbers)[of]
                at = np.minimum(np.searchsorted(sought, found), len(sought) - 1)
                hit = sought[at] == found
                distinct = np.unique(at[hit] << 32 | tokens[hit].astype(np.uint32).astype(np.int64))
                at = distinct >> 32
                starts = np.flatnonzero(np.diff(at, prepend=-1))
                lists = _lists(np.diff(starts, append=len(at)), distinct.astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(key[at[starts]]), lists], ["set_key", "tokens"])

    places = wanted.groupBy("row").agg(F.collect_set(F.struct("line", "set_key")).alias("wanted"))
    found = texts.select("row", "text").join(places, "row").select("text", "wanted")
    tokens = found.mapInArrow(run, "set_key long, tokens array<int>")
    return tokens.groupBy("set_key").agg(F.any_value("tokens").alias("tokens"))  # repeated documents give a line again


def entries_met_twice(lines: DataFrame, similarity: float) -> DataFrame:
    """``(token, set_key, size, at)`` for the leading tokens that two different
    lines have.

    Most leading tokens are in one line only. To find the others, entries travel
    once, packed by ranges of tokens. Of the lines that a task sees together, one
    stands for all that share a token, so a token of very many lines fills no range.
    """
    leading = F.greatest(F.ceil(F.col("size") * (1 - similarity)), F.lit(0)) + 1
    n_entries = lines.agg(F.sum(leading)).first()[0] or 0
    width = ((1 << 64) - 1) // (n_entries // RANGE_ENTRIES + 1) + 1
    width = min(width, (1 << 64) - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch.column("leading").flatten())
            if n >= PACKED_ENTRIES:
                yield from packed(held)
                held, n = [], 0
        if n:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table.column("leading").combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        token = lists.flatten().to_numpy().view(np.uint64)
        key, size = (np.repeat(table.column(name).to_numpy(), lengths) for name in ("set_key", "size"))
        entries, first, several = _by_token(token, key, size, at)
        token = entries[0]
        # Numbers from 0 are ranges; what is known to be shared needs none and goes by a number below 0.
        own = -1 - int((token + entries[1].view(np.uint64)).sum() >> np.uint64(1))
        for chosen, ranges in ((first, (token // np.uint64(width)).astype(np.int64)), (several, np.full(len(token), own))):
            if not chosen.any():
                continue
            ranges = ranges[chosen]
            starts = np.flatnonzero(np.diff(ranges, prepend=ranges[0] - 1))
            counts = np.diff(starts, append=len(ranges))
            columns = [_lists(counts, values[chosen]) for values in (token.view(np.int64), *entries[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(ranges[starts]), *columns], ["range", "token", "set_key", "size", "at"])

    def shared(table: pa.Table) -> pa.Table:
        names = ["token", "set_key", "size", "at"]
        token, *others = (table.column(name).combine_chunks().flatten().to_numpy() for name in names)
        entries, _, several = _by_token(token.view(np.uint64), *others)
        chosen = several | (table.column("range")[0].as_py() < 0)
        return pa.table([pa.array(x[chosen]) for x in (entries[0].view(np.int64), *entries[1:])], names)

    ranges = lines.select("set_key", "size", "leading").mapInArrow(
        pack, "range long, token array<long>, set_key array<long>, size array<int>, at array<int>"
    )
    return ranges.groupBy("range").applyInArrow(shared, "token long, set_key long, size int, at int")


def _by_token(
    token: np.ndarray, key: np.ndarray, size: np.ndarray, at: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The different entries in order of token and line, which of them are the first
    of their token, and which have a token of several lines."""
    order = np.lexsort((key, token))
    token, key = token[order], key[order]
    other = np.diff(token, prepend=~token[:1]) != 0
    new = other | (np.diff(key, prepend=key[:1]) != 0)
    first = other[new]
    several = ~(first & np.append(first[1:], True))
    return [token[new], key[new], size[order][new].astype(np.int32), at[order][new].astype(np.int32)], first, several


def shared_leading_tokens(lines: DataFrame, similarity: float) -> DataFrame:
    """``(token, set_key, size, at)`` for the leading tokens over which two
    different lines can match.

    Of two similar lines, the shorter has a shared token so early that as many
    tokens follow as two lines of its size must share. Without such a line, a
    token leads to no match, however many lines it is in.
    """
    entries = stored(entries_met_twice(lines, similarity), "shared_entries")
    early = F.col("size") - F.col("at") >= _least_common(F.col("size"), F.col("size"), similarity)
    shared = entries.groupBy("token").agg(F.max(early).alias("early")).filter("early").select("token")
    return entries.join(shared, "token").select("token", "set_key", "size", "at").distinct()


def _least_common(size: Column, other: Column, similarity: float) -> Column:
    """Tokens that sets of these sizes share at this similarity, at least."""
    return F.lit(similarity / (1 + similarity)) * (size + other) - 1e-9


def lines_with_earlier_match(
    sets: DataFrame, lists: DataFrame, texts: DataFrame, words_each: int, similarity: float
) -> DataFrame:
    """``set_key`` of every line of ``sets(set_key, first)`` that is similar to an earlier one."""
    later = earlier = stored(lists.join(sets, "set_key"), "line_lists")
    wanted = later.select("set_key", "first.row", "first.line").distinct()
    tokens = stored(line_tokens(texts, wanted, words_each), "line_tokens")
    found, at_once = sets.select("set_key").limit(0), FIRST_HEADS
    while not earlier.isEmpty():
        heads = stored(
            earlier.groupBy("token", F.pmod("set_key", F.lit(at_once)).alias("part"))
            .agg(F.min(F.struct("first", "set_key", "size", "at")).alias("head"))
            .select("token", "head"),
            "line_heads",
        )
        needed = _least_common(F.col("size"), F.col("head.size"), similarity)
        pairs = (
            later.join(heads, "token")
            .filter(F.col("head.first") < F.col("first"))
            .filter(F.least("size", "head.size") >= F.lit(similarity) * F.greatest("size", "head.size") - 1e-9)
            .filter(F.least(F.col("size") - F.col("at"), F.col("head.size") - F.col("head.at")) >= needed)
            .select("set_key", F.col("head.set_key").alias("head_key"))
            .distinct()
        )
        common = F.size(F.array_intersect("tokens", "head_tokens"))
        matched = stored(
            pairs.join(tokens, "set_key")
            .join(tokens.toDF("head_key", "head_tokens"), "head_key")
            .filter(common >= _least_common(F.size("tokens"), F.size("head_tokens"), similarity))
            .select("set_key")
            .distinct(),
            "matched_lines",
        )
        found = found.union(matched)
        # Lines without a match go on to the earlier lines that were not heads yet.
        later = later.join(matched, "set_key", "left_anti")
        last = later.groupBy("token").agg(F.max("first").alias("last"))
        done = heads.select("token", F.col("head.set_key").alias("set_key"))
        earlier = stored(
            earlier.join(done, ["token", "set_key"], "left_anti").join(last, "token").filter("first < last").drop("last"),
            "earlier_lines",
        )
        later = stored(later.join(earlier.select("token").distinct(), "token", "left_semi"), "later_lines")
        at_once *= HEADS_GROW
    return found


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words_each: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document without lines that match an earlier one.

    Lines are ordered by document id, then place. A line goes if its shingles'
    Jaccard similarity to any line before it is at least ``similarity``; equal
    lines match. Returns ``doc_id, n_lines, n_removed, text`` with the other
    lines unchanged, those without words included. Null and empty texts have no
    lines with words and an empty text, repeated rows count as one document and
    are all returned, an empty table gives no rows, and other columns are
    ignored.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"),
        col(text_col).cast("binary").alias("text"),
        F.xxhash64(col(id_col), col(text_col)).alias("row"),
    )
    lines = stored(tokenised_lines(texts, words_each, similarity), "tokenised_lines")
    sets = stored(lines.groupBy("set_key").agg(F.min(F.struct("doc_id", "row", "line")).alias("first")), "line_sets")
    lists = shared_leading_tokens(lines, similarity)
    dropped = lines_with_earlier_match(sets, lists, texts, words_each, similarity)
    stays = sets.join(dropped, "set_key", "left_anti").select("first.row", "first.line")
    gone = stored(
        lines.select("row", "line").join(stays, ["row", "line"], "left_anti").groupBy("row").agg(F.collect_set("line").alias("gone")),
        "removed_lines",
    )
    split = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    kept = F.filter(F.col("lines"), lambda x, k: ~F.coalesce(F.array_contains("gone", k), F.lit(False)))
    return (
        texts.join(gone, "row", "left")
        .select("doc_id", "gone", split.alias("lines"))
        .select(
            "doc_id",
            F.size(F.filter("lines", lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")).cast("long").alias("n_lines"),
            F.size(F.coalesce("gone", F.array())).cast("long").alias("n_removed"),
            F.array_join(kept, "\n").alias("text"),
        )
    )


def document_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines that match an earlier line of the corpus."""
    return remove_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
