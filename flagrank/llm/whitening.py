"""Whitening of embeddings: components of unit variance without correlation.

Vectors are turned into whole numbers, so identical ones can be grouped. The
covariance is a weighted matrix product over the distinct vectors, with their
numbers of rows as weights; each distinct vector is whitened once and joined
back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

STEPS_PER_UNIT, OFFSET = 64, 1_000_000
COMPONENTS = 32
# Entries up to this size have an exact whole number of steps.
LARGEST_ENTRY = 2.0**46
# Directions with less than this share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-10
# A vector with more than one row in so many is joined from memory; there are fewer such vectors than this.
HOT_SHARE = 1000


def step_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, x)`` of the rows whose vector is complete and finite."""
    entries = F.transform(col(vector_col), lambda c: c.cast("double"))
    usable = F.forall("entries", lambda c: c.isNotNull() & (F.abs(c) <= LARGEST_ENTRY))
    return (
        vectors.select(col(id_col).alias("vec_id"), entries.alias("entries"))
        .filter(F.col("entries").isNotNull() & usable)
        .select("vec_id", F.transform("entries", lambda c: F.floor(c * STEPS_PER_UNIT) + OFFSET).alias("x"))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """The equally long lists of a column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, partial: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of an array that ``partial`` computes from vectors and weights.

    ``rows`` are ``(weight, vector)``. Each task sends one array, whose length
    depends on the number of dimensions only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = partial(_matrix(batch.column(1)), batch.column(0).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "part"])

    parts = rows.mapInArrow(run, f"at long, part {kind}")
    return np.array([r.total for r in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()])


def _covariance(rows: DataFrame, n: int, centre: np.ndarray) -> np.ndarray:
    """Weighted covariance; every vector is centred before it is multiplied."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - centre
        return (centred * weights[:, None]).T @ centred

    return _summed(rows, products, "double").reshape(len(centre), len(centre)) / n


def _whitened(distinct: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> DataFrame:
    """``(x, weight, deviation, whitened)`` for every distinct vector.

    The deviation is summed in whole numbers, and null if a long cannot hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column(0)) - OFFSET
            about = (steps - sums / n) @ axes
            apart = n * steps - sums
            fits = (np.square(n * steps.astype(float) - sums)).sum(axis=1) < 2.0**63
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array(np.square(apart).sum(axis=1), mask=~fits),
                pa.array(list(about), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["x", "weight", "deviation", "whitened"])

    return distinct.mapInArrow(run, "x array<long>, weight long, deviation long, whitened array<double>")


def _joined_back(rows: DataFrame, distinct: DataFrame, hot: Column) -> DataFrame:
    """``rows`` with the results of their vectors. Those of the few ``hot`` vectors
    come from memory, so that no task gets all rows of one."""
    results = distinct.select("x", F.struct("deviation", "whitened").alias("result"), hot.alias("hot"))
    few = F.broadcast(results.filter("hot"))
    many = rows.join(few.select("x"), "x", "left_anti").join(results.filter("not hot"), "x")
    return rows.join(few, "x").unionByName(many)


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector in up to ``components`` uncorrelated directions of unit variance.

    Entries count in steps of 1/64. Returns ``vec_id, component, n, deviation,
    whitened, explained, identity_error``: the component's number by falling
    variance, the number of vectors, the vector's squared distance from the
    mean times n squared, its whitened coordinate, the component's share of all
    variance, and how far the covariance of all whitened coordinates is from the
    identity. Rows whose vector is null or holds a null, an infinite entry or one
    beyond 2 to the 46th are left out, as are vectors of another length than most
    rows have. Repeated rows and ids count and return each time. Directions
    without variance have no component, so equal vectors or an empty table give
    no rows. Other columns are ignored.
    """
    rows = step_vectors(vectors, id_col, vector_col)
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("weight")), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    n, length = (usual.n, usual.length) if usual else (1, 0)
    distinct = distinct.filter(F.size("x") == length)

    steps = distinct.select("weight", F.transform("x", lambda x: x - OFFSET).alias("steps"))
    sums = _summed(steps, lambda x, weights: weights @ x, "long") if length else np.empty(0)
    variances, axes = np.linalg.eigh(_covariance(steps, n, sums / n) if length else np.empty((0, 0)))
    total = float(variances.sum())
    order = [k for k in np.argsort(-variances) if variances[k] > LEAST_VARIANCE * variances.max()][:components]
    axes = axes[:, order] / np.sqrt(variances[order])

    distinct = stored(_whitened(distinct, n, sums, axes), "whitened_vectors")
    error = 0.0
    if order:
        own = _covariance(distinct.select("weight", "whitened"), n, np.zeros(len(order)))
        error = float(np.abs(own - np.eye(len(order))).max())
    shares = F.array(*[F.lit(float(variances[k]) / total) for k in order]).cast("array<double>")
    return (
        _joined_back(rows, distinct, F.col("weight") * HOT_SHARE > n)
        .select("vec_id", "result.deviation", F.posexplode("result.whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).cast("int").alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings in their 32 strongest directions."""
    return whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
