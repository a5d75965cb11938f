"""SimHash near-duplicates by tiled exact comparison.

Fingerprints are compared as numbers: exclusive-or, then a bit count. If they are
cut into two parts more than bits may differ, two close fingerprints have at least
two equal parts. So only those with two equal parts meet, for each choice of parts,
in tiles of equal population count. Pairs of tiles whose counts differ beyond the
radius are skipped. Neither loses a link. Equal fingerprints meet before that, by
grouping.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.llm.components import connected_components, spanning_links
from flagrank.session import stored
from flagrank.sources.tables import table_path

SEED = 42
TILE_ROWS = 2048
HASH_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A bit is 1 if more than half of the shingles' XXH64 values have it. A text
    of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_intdigest
    n = len(starts)
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, HASH_CHUNK):
        part = hashes[at : at + HASH_CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, print)`` for every row; the fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(col(id_col).alias("doc_id"), col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def _close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``radius`` bits, a few rows at a time."""
    if len(left) * len(right) <= 1 << 18:
        return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)
    found = []
    for at in range(0, len(left), 128):
        i, j = np.nonzero(np.bitwise_count(left[at : at + 128, None] ^ right[None, :]) <= radius)
        found.append((i + at, j))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def part_masks(radius: int) -> list[int]:
    """Masks, as signed numbers, for every choice of two of ``radius + 2`` parts of 64 bits."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(parts, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct fingerprints within
    ``radius`` bits of each other, directly or through others. Each pair of
    tiles returns a spanning set of its links, so a dense cluster gives no more
    links than it has members."""
    parts = [
        F.struct(F.lit(k).alias("part"), F.col("print").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
        for k, mask in enumerate(part_masks(radius))
    ]
    placed = prints.select("print", F.bit_count("print").alias("bits"), F.inline(F.array(*parts)))
    group = ["part", "value"]
    shared = stored(placed.groupBy(*group).agg(F.count("*").alias("n")).filter("n > 1"), "shared_parts")
    tiles = stored(
        placed.join(shared, group)
        .withColumn("block", F.pmod(F.xxhash64("print"), F.ceil(F.col("n") / TILE_ROWS)))
        .groupBy(*group, "bits", "block")
        .agg(F.collect_list("print").alias("prints")),
        "simhash_tiles",
    )
    left = tiles.select(
        *group,
        F.col("bits").alias("left_bits"),
        F.col("block").alias("left_block"),
        F.col("prints").alias("left"),
        F.explode(F.sequence("bits", F.col("bits") + radius)).alias("bits"),
    )
    other = (F.col("left_bits") < F.col("bits")) | (F.col("left_block") < F.col("block"))
    own = (F.col("left_bits") == F.col("bits")) & (F.col("left_block") == F.col("block")) & (F.size("left") > 1)
    pairs = left.join(tiles, [*group, "bits"]).filter(other | own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(k) for k in range(2)]
            values = [x.values.to_numpy().view(np.uint64) for x in lists]
            offsets = [x.offsets.to_numpy().tolist() for x in lists]
            links = [np.empty((0, 2), np.int64)]
            for k in range(batch.num_rows):
                left, right = (v[o[k] : o[k + 1]] for v, o in zip(values, offsets))
                i, j = _close_pairs(left, right, radius)
                if len(i):
                    both, place = np.unique(np.concatenate([left[i], right[j]]).view(np.int64), return_inverse=True)
                    spanning = spanning_links(place[: len(i)], place[len(i) :], len(both))
                    links.append(np.stack([both[x] for x in spanning], axis=1))
            a, b = np.concatenate(links).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.select("left", "prints").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate component of every row.

    Returns ``doc_id, fingerprint, component_id``: 16 hex digits, and the
    smallest id reachable over fingerprints that differ in at most ``radius``
    bits. Null and empty texts have fingerprint zero and are linked like any
    other, repeated rows are each returned, an empty table gives no rows, and
    other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    components = connected_components(fingerprint_links(distinct.select("print"), radius))
    labelled = distinct.join(components, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(labelled.join(smallest, "component").select("print", "component_id"), "fingerprint_classes")
    return prints.join(classes, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash components of all documents: three-word shingles, two bits."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
