"""Ranked search for items among documents by trees of shared terms.

A document counts only by the terms that any item has, the frequent ones first.
Documents whose lists begin alike share a path of a tree. Every subtree knows
the highest number of occurrences of each term and the least length in it, which
bounds the score of all its documents. An item descends into the most promising
subtree first and leaves out those that cannot reach its results so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagrank.functions.columns import col
from flagrank.llm.decontamination import fold_words
from flagrank.session import stored
from flagrank.sources.tables import table_path

RESULTS = 10
# Different terms of the items that are searched in one pass over the documents.
BLOCK_TERMS = 1 << 14
# Cells (documents times terms) of one tree's table, and documents that a leaf holds at most.
TREE_CELLS = 1 << 23
LEAF_DOCUMENTS = 64


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, dict[bytes, int]]]:
    """Items as ``(id, {term number: occurrences})`` with the numbers of their
    terms, in blocks of about ``BLOCK_TERMS`` terms, streamed partition by partition."""
    block, numbers = [], {}
    for name, text in items.select(col(id_col), col(text_col).cast("binary")).distinct().toLocalIterator():
        block.append((name, Counter(numbers.setdefault(w, len(numbers)) for w in fold_words(text))))
        if len(numbers) >= BLOCK_TERMS:
            yield block, numbers
            block, numbers = [], {}
    if block:
        yield block, numbers


def term_vectors(texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)`` of every document with a term: all its terms
    counted, and those in ``numbers`` with their occurrences."""
    sent = texts.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in filter(len, batches):
            totals, terms, counts = [], [], []
            for text in batch.column("text"):
                words = fold_words(text.as_py())
                found = np.fromiter((number(w, -1) for w in words), np.int32, len(words))
                own, times = np.unique(found[found >= 0], return_counts=True)
                totals.append(len(words))
                terms.append(own)
                counts.append(times.astype(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, terms)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (terms, counts)]
            rows = [batch.column("doc_id"), pa.array(totals, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(rows, ["doc_id", "n", "terms", "counts"]).filter(pa.array(np.array(totals) > 0))

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


def gains(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each occurring term adds per unit of weight: more for more occurrences,
    less in longer documents."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths[:, None])


class TermTree:
    """Documents in the order of their paths, with bounds for every subtree.

    ``counts`` has a row per document and a column per term, the most frequent
    term first."""

    def __init__(self, ids: list, lengths: np.ndarray, counts: np.ndarray) -> None:
        order = np.lexsort(np.packbits(counts > 0, axis=1).T[::-1])[::-1]
        self.ids, self.lengths, self.counts = [ids[k] for k in order], lengths[order], counts[order]
        has = self.counts > 0
        differs = has[1:] != has[:-1]
        splits = np.where(differs.any(axis=1), differs.argmax(axis=1), has.shape[1])
        # Leading terms that a document shares with the one before it.
        shared = np.array([np.count_nonzero(row[:end]) for row, end in zip(has[1:], splits)], np.int64)
        self.spans, self.children = [(0, len(ids))], []
        for start, end in self.spans:  # grows while it is read
            self.children.append([])
            if end - start > LEAF_DOCUMENTS:
                within = shared[start : end - 1]
                cuts = [start, *(start + 1 + np.flatnonzero(within == within.min())).tolist(), end]
                first = start
                for low, high in zip(cuts, cuts[1:]):
                    if high - first > LEAF_DOCUMENTS and low > first:
                        self._add(first, low)
                        first = low
                self._add(first, end)
        self.most = np.empty((len(self.spans), counts.shape[1]), counts.dtype)
        self.shortest = np.empty(len(self.spans), np.int64)
        for node in reversed(range(len(self.spans))):
            below, (start, end) = self.children[node], self.spans[node]
            self.most[node] = (self.most[below] if below else self.counts[start:end]).max(axis=0)
            self.shortest[node] = self.lengths[start:end].min()

    def _add(self, start: int, end: int) -> None:
        self.children[-1].append(len(self.spans))
        self.spans.append((start, end))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """``best``, the first ``k`` of ``(-score, id order, id)``, with this tree's documents."""
        bounds = (gains(self.most[:, terms], self.shortest) * weights).sum(axis=1)
        ahead = [0]
        while ahead:
            node = ahead.pop()
            least = -best[-1][0] if len(best) == k else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                ahead += sorted(self.children[node], key=bounds.__getitem__)
                continue
            start, end = self.spans[node]
            scores = (gains(self.counts[start:end, terms], self.lengths[start:end]) * weights).sum(axis=1)
            hits = np.flatnonzero(scores >= least)
            new = [(-int(scores[h]), self.ids[start + h] is None, self.ids[start + h]) for h in hits]
            best = sorted(best + new, key=_rank)[:k]
        return best


def _rank(result: tuple) -> tuple:
    score, unnamed, name = result
    return (score, unnamed, 0 if unnamed else name)


def best_documents(vectors: DataFrame, block: list, n_terms: int, k: int) -> DataFrame:
    """``(item, score, doc_id)``: from every task, the ``k`` best documents for each item of the block."""
    totals = vectors.agg(F.count("*").alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    having = np.zeros(n_terms, np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = n  # as many rows as the block has terms, at most
    weights = np.array([floor(1000 * log((2 * totals.n + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    columns = np.empty(n_terms, np.int64)
    columns[np.argsort(-having, kind="stable")] = np.arange(n_terms)
    queries = []
    for _, terms in block:
        own = [t for t in terms if having[t]]
        queries.append((columns[own], weights[own] * np.array([terms[t] for t in own], np.int64)))
    sent = vectors.sparkSession.sparkContext.broadcast((queries, columns, totals.n, totals.length))
    most = max(LEAF_DOCUMENTS, TREE_CELLS // max(n_terms, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, columns, n_docs, length = sent.value
        best = [[] for _ in queries]
        for batch in (b.slice(at, most) for b in batches for at in range(0, len(b), most)):
            lengths = np.array([25 + 75 * n * n_docs // length for n in batch.column("n").to_pylist()], np.int64)
            terms, times = (batch.column(name) for name in ("terms", "counts"))
            counts = np.zeros((len(batch), len(columns)), np.int32)
            row = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy(zero_copy_only=False))
            counts[row, columns[terms.flatten().to_numpy()]] = times.flatten().to_numpy()
            tree = TermTree(batch.column("doc_id").to_pylist(), lengths, counts)
            best = [tree.search(*query, found, k) if len(query[0]) else found for query, found in zip(queries, best)]
            kind = batch.schema.field("doc_id").type
        rows = [(item, -score, name) for item, found in enumerate(best) for score, _, name in found]
        if rows:
            kinds = (pa.int32(), pa.int64(), kind)
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "score", "doc_id"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"item int, score long, doc_id {kind}")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = RESULTS,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best.

    Returns ``item_id, rank, doc_id, score``, the highest score first, equal ones by
    ascending id, a missing id last. A term is a run of letters and digits, A-Z in
    lower case. It counts more the fewer documents have it, the more often it
    occurs and the shorter the document is; a term that an item repeats counts as
    often. Documents without any of an item's terms, null and empty texts never
    appear, so an item without terms has no rows. Repeated documents are ranked one
    by one, repeated items once. Empty tables give no rows, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).cast("binary").alias("text"))
    names = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", items.schema[item_col].dataType)])
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = []
    for block, numbers in item_blocks(items, item_col, text_col):
        vectors = stored(term_vectors(texts, numbers), "term_vectors")
        best = best_documents(vectors, block, len(numbers), k)
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        named = spark.createDataFrame([(item, name) for item, (name, _) in enumerate(block)], names)
        found.append(ranked.join(named, "item").select("item_id", "rank", "doc_id", "score"))
    if not found:  # no items
        unnamed = F.lit(None).cast(items.schema[item_col].dataType).alias("item_id")
        return texts.limit(0).select(unnamed, F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs, benchmark)
