"""Sharding by best-fit-decreasing bin packing.

Documents with equal texts form an indivisible group. Groups enter shards in
descending size, each into the shard with the least room that still holds it.
Only a bounded list of items is packed: every group above a four-thousandth of
the data on its own, the rest in a fixed number of parcels keyed by text hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

ROW_OVERHEAD = 16
PARCELS = 4096
SLOT_BLOCKS = 256


class RoomTree:
    """Bins by remaining room in an AVL-balanced search tree."""

    __slots__ = ("root",)

    def __init__(self) -> None:
        self.root = None

    # A node is (left, key, right, height); trees are never changed in place.
    @staticmethod
    def _height(node) -> int:
        return node[3] if node else 0

    @classmethod
    def _node(cls, left, key, right):
        return (left, key, right, 1 + max(cls._height(left), cls._height(right)))

    @classmethod
    def _balanced(cls, left, key, right):
        tilt = cls._height(left) - cls._height(right)
        if tilt > 1:
            a, k, b, _ = left
            if cls._height(a) >= cls._height(b):
                return cls._node(a, k, cls._node(b, key, right))
            return cls._node(cls._node(a, k, b[0]), b[1], cls._node(b[2], key, right))
        if tilt < -1:
            a, k, b, _ = right
            if cls._height(b) >= cls._height(a):
                return cls._node(cls._node(left, key, a), k, b)
            return cls._node(cls._node(left, key, a[0]), a[1], cls._node(a[2], k, b))
        return cls._node(left, key, right)

    @classmethod
    def _with(cls, node, key):
        if node is None:
            return cls._node(None, key, None)
        left, own, right, _ = node
        if key < own:
            return cls._balanced(cls._with(left, key), own, right)
        return cls._balanced(left, own, cls._with(right, key))

    @classmethod
    def _without(cls, node, key):
        left, own, right, _ = node
        if key < own:
            return cls._balanced(cls._without(left, key), own, right)
        if key > own:
            return cls._balanced(left, own, cls._without(right, key))
        if left is None or right is None:
            return left or right
        least = right
        while least[0]:
            least = least[0]
        return cls._balanced(left, least[1], cls._without(right, least[1]))

    def add(self, room: int, bin_no: int) -> None:
        self.root = self._with(self.root, (room, bin_no))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        node, best = self.root, None
        while node:
            if node[1][0] >= size:
                best, node = node[1], node[0]
            else:
                node = node[2]
        if best:
            self.root = self._without(self.root, best)
        return best


def pack(sizes: Sequence[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each item and number of bins, for items in descending size.
    An item above the capacity gets a bin of its own."""
    tree, bins, n = RoomTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, n = (max(capacity, size), n), n + 1
        tree.add(found[0] - size, found[1])
        bins.append(found[1])
    return bins, n


def pack_evenly(sizes: Sequence[int], shards: int) -> list[int]:
    """Best-fit-decreasing bins with the smallest capacity, to one part in
    ten thousand, that needs no more than ``shards`` bins."""
    step = finest = max(1, sum(sizes) // (shards * 10_000))
    low = high = max(math.ceil(sum(sizes) / shards), max(sizes, default=0))
    while (found := pack(sizes, high))[1] > shards:
        low, high, step = high + 1, high + step, 2 * step
    best = found[0]
    while high - low > finest:
        capacity = (low + high) // 2
        bins, n = pack(sizes, capacity)
        if n <= shards:
            best, high = bins, capacity
        else:
            low = capacity + 1
    return best


def shard_documents(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put every row into one of ``shards`` shards of near equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``; slots count from 0
    without gaps within a shard. A row's size is its text's UTF-8 bytes plus
    16; a null text has none and shares a group with other null texts (its
    checksum is that of no bytes). Rows with equal texts share a shard, unless
    they alone outweigh one: such a group is spread over the fewest shards
    that hold it. Repeated rows count as often as they occur, an empty table
    gives no rows, and other columns are ignored.
    """
    text = col(text_col)
    sized = stored(
        docs.select(
            col(id_col).alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
        ),
        "document_sizes",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = sized.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    heavy = F.col("bytes") * PARCELS > total
    parcel = F.pmod(F.col("text_key"), F.lit(PARCELS))
    # At most PARCELS heavy groups and PARCELS parcels exist.
    items = (
        groups.select(F.when(heavy, F.col("text_key")).alias("text_key"), F.when(~heavy, parcel).alias("parcel"), "bytes")
        .groupBy("text_key", "parcel")
        .agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    ideal = total / shards
    pieces = []
    for item in items:
        n = 1 if item.text_key is None or item.bytes <= ideal else math.ceil(item.bytes / ideal)
        pieces += [(item.bytes // n, item.text_key, item.parcel, n, piece) for piece in range(n)]
    pieces.sort(key=lambda x: (-x[0], x[1] is None, x[1] or x[2], x[4]))
    bins = pack_evenly([x[0] for x in pieces], shards) if pieces else []
    spark = docs.sparkSession
    placed = spark.createDataFrame(
        [(key, parcel, n, piece, shard) for (_, key, parcel, n, piece), shard in zip(pieces, bins)],
        "heavy_key long, parcel long, pieces int, piece int, shard int",
    )
    alone = placed.filter("heavy_key is not null").groupBy("heavy_key").agg(
        F.array_sort(F.collect_list(F.struct("piece", "shard"))).alias("places")
    )
    together = placed.filter("parcel is not null").select("parcel", F.col("shard").alias("parcel_shard"))
    piece = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.size("places")).cast("int")
    # Both maps are bounded by PARCELS, whatever the data.
    sharded = (
        sized.join(F.broadcast(alone), F.col("text_key") == F.col("heavy_key"), "left")
        .join(F.broadcast(together), F.when(F.col("places").isNull(), parcel) == F.col("parcel"), "left")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.when(F.col("places").isNull(), F.col("parcel_shard"))
            .otherwise(F.get(F.col("places"), piece)["shard"])
            .alias("shard"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BLOCKS)).cast("int").alias("block"),
        )
    )
    # Slots: number the rows of small blocks, then add what earlier blocks hold.
    counts = sharded.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        sharded.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return with_law(shard_documents(docs))


def with_law(sharded: DataFrame) -> DataFrame:
    """Name the law that the sharding keeps; only a keyed one could grow in place."""
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
