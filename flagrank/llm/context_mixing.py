"""A bitwise context-mixing model of coded symbols.

A symbol is a short string of bits, predicted one after the other. Several
predictors look at different hashed contexts of the symbol and keep how often a 0
and a 1 followed. A mixer combines them in the logistic domain, with weights that
are gated by how often the two longest contexts were seen and learned online; a
last table adapts the mixed probability to what was observed at that probability.

Spark counts the contexts of all symbols. Tables have a fixed number of slots, so
they fit in every executor, however long the input is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 8
GATES = LEVELS * LEVELS
STEPS = 49
# Of all rows, one in this many sets the mixing weights, on counts of the others.
WEIGHT_ROWS = 8
# Slots that are summed up together.
BLOCK = 1 << 16
# Added to the counts of 0 and 1; how often an unseen adaptation counts.
PRIOR, ADAPTED_PRIOR = 0.05, 20.0
MIX = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)


class Symbols(NamedTuple):
    """Codes start at the highest of 32 bits. ``contexts`` has one hash per predictor and symbol."""

    codes: np.ndarray
    lengths: np.ndarray
    contexts: list[np.ndarray]


def mixed_hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint32(15)) * MIX[1]
    return x ^ x >> np.uint32(13)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _by_bit(symbols: Symbols, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The next bit of all symbols that go on, the longest first, and its slots."""
    starts = np.cumsum([0, *(1 << b for b in sizes)])
    going = len(symbols.codes) - np.cumsum(np.bincount(symbols.lengths, minlength=1))
    node = np.ones(len(symbols.codes), np.uint32)
    for depth, n in enumerate(going[going > 0]):
        node = node[:n]
        place = node * MIX[0]
        slots = [
            (mixed_hash(c[:n] + place) >> np.uint32(32 - b)).astype(np.int64) + at
            for c, b, at in zip(symbols.contexts, sizes, starts)
        ]
        bit = symbols.codes[:n] >> np.uint32(31 - depth) & np.uint32(1)
        yield bit, slots
        node = node << np.uint32(1) | bit


def _longest_first(symbols: Symbols) -> tuple[np.ndarray, Symbols]:
    order = np.argsort(np.uint8(255) - symbols.lengths, kind="stable")
    return order, Symbols(symbols.codes[order], symbols.lengths[order], [c[order] for c in symbols.contexts])


class ContextMixer:
    """Tables, mixing weights and final adaptation."""

    def __init__(self, sizes: tuple[int, ...], seen: np.ndarray) -> None:
        """``seen`` has how often 0 and 1 followed, for the slots of all predictors."""
        self.sizes = sizes
        self.weights = np.full((len(sizes), GATES), 1 / len(sizes), np.float32)
        self.adapted = np.tile(squash(np.linspace(-12, 12, STEPS)).astype(np.float32), GATES)
        self.use(seen)

    def use(self, seen: np.ndarray) -> None:
        self.table = np.empty(len(seen), np.float32)
        self.level = np.empty(len(seen), np.uint8)
        for at in range(0, len(seen), BLOCK):
            zeros, ones = seen[at : at + BLOCK].T.astype(np.float32)
            self.table[at : at + BLOCK] = np.log((ones + PRIOR) / (zeros + PRIOR))
            self.level[at : at + BLOCK] = np.minimum(np.ceil(np.log2(zeros + ones + 1) / 1.5), LEVELS - 1)

    def _mixed(self, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        inputs = [self.table[s] for s in slots]
        gate = self.level[slots[-2]] * np.uint8(LEVELS) + self.level[slots[-1]]
        mixed = sum(x * w[gate] for x, w in zip(inputs, self.weights))
        return inputs, gate, np.clip(mixed, -12, 12)

    @staticmethod
    def _step(mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return gate.astype(np.int32) * STEPS + np.rint(mixed * 2).astype(np.int32) + STEPS // 2

    def learn(self, symbols: Symbols, hits: np.ndarray, uses: np.ndarray) -> None:
        """Improve the weights online, bit after bit. Adds what was observed at each
        mixed probability to ``hits(2, GATES * STEPS)`` and how often each gate was
        used to ``uses``."""
        _, symbols = _longest_first(symbols)
        for bit, slots in _by_bit(symbols, self.sizes):
            inputs, gate, mixed = self._mixed(slots)
            p = squash(mixed)
            slope = np.stack([np.bincount(gate, x * (bit - p), GATES) for x in inputs])
            bend = np.bincount(gate, sum(x * x for x in inputs) * p * (1 - p), GATES) + 50
            self.weights += (0.5 * slope / bend).astype(np.float32)
            step = self._step(mixed, gate)
            hits += [np.bincount(step, bit, GATES * STEPS), np.bincount(step, minlength=GATES * STEPS)]
            uses += np.bincount(gate, minlength=GATES)

    def log10(self, symbols: Symbols) -> np.ndarray:
        """Log probability of each symbol."""
        order, symbols = _longest_first(symbols)
        total = np.zeros(len(order), np.float32)
        for bit, slots in _by_bit(symbols, self.sizes):
            _, gate, mixed = self._mixed(slots)
            p = np.clip((squash(mixed) + self.adapted[self._step(mixed, gate)]) / 2, 1e-6, 1 - 1e-6)
            total[: len(bit)] += np.log10(np.where(bit == 1, p, 1 - p))
        out = np.empty(len(order))
        out[order] = total
        return out


def _packed(counts: np.ndarray) -> bytes:
    """Most counts are small, so bytes of one weight are put together, which packs them well."""
    return pa.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, size: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, -1).T).view(np.uint32).ravel()


def _context_counts(rows: DataFrame, symbols: Callable[[pa.RecordBatch], Iterator[Symbols]], sizes: tuple[int, ...]) -> np.ndarray:
    """How often 0 and 1 followed each context in all ``rows``. Tables hold whole blocks."""
    slots = sum(1 << b for b in sizes)

    def blocks(seen: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for at, counts in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([_packed(counts)])], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(slots * 2, np.uint32)
        for batch in batches:
            for found in symbols(batch):
                for bit, places in _by_bit(_longest_first(found)[1], sizes):
                    for place in places:
                        np.add.at(seen, place * 2 + bit, np.uint32(1))
        parts = np.split(seen, range(2 * BLOCK, 2 * slots, 2 * BLOCK))
        yield from blocks({at: part for at, part in enumerate(parts) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            for at, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                counts = _unpacked(counts, 2 * BLOCK)
                seen[at] = seen[at] + counts if at in seen else counts
        yield from blocks(seen)

    schema = "block int, counts binary"
    sums = rows.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    seen = np.zeros((slots, 2), np.uint32)
    found = sums.toArrow()  # at most ``slots`` pairs of numbers
    for at, counts in zip(found["block"].to_pylist(), found["counts"]):
        seen[at * BLOCK : (at + 1) * BLOCK] = _unpacked(counts, 2 * BLOCK).reshape(-1, 2)
    return seen


def fit_mixer(
    rows: DataFrame, part: str, symbols: Callable[[pa.RecordBatch], Iterator[Symbols]], sizes: tuple[int, ...]
) -> ContextMixer:
    """A mixer that has learned from the symbols of all ``rows``.

    Column ``part`` has a hash of each row. One part of the rows sets the weights,
    on tables that have only seen the others; then its symbols are counted too.
    """
    chosen = F.pmod(F.col(part), F.lit(WEIGHT_ROWS)) == 0
    seen = _context_counts(rows.filter(~chosen), symbols, sizes)
    mixer = ContextMixer(sizes, seen)
    sent = rows.sparkSession.sparkContext.broadcast(mixer)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ContextMixer.__new__(ContextMixer)
        own.__dict__ = sent.value.__dict__ | {"weights": sent.value.weights.copy()}
        hits, uses = np.zeros((2, GATES * STEPS)), np.zeros(GATES)
        for batch in batches:
            for found in symbols(batch):
                own.learn(found, hits, uses)
        learned = [(own.weights * uses).ravel(), uses, hits.ravel()]
        values = np.concatenate(learned)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    sums = rows.filter(chosen).mapInArrow(learn, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toArrow()  # one row for each weight and adaptation
    values = np.zeros((len(sizes) + 1) * GATES + 2 * GATES * STEPS)
    values[found["at"].to_numpy()] = found["value"].to_numpy()
    weights, uses, hits = np.split(values, np.cumsum([len(sizes) * GATES, GATES]))
    mixer.weights = ((weights.reshape(-1, GATES) + mixer.weights) / (uses + 1)).astype(np.float32)
    ones, total = hits.reshape(2, -1)
    mixer.adapted = ((ones + ADAPTED_PRIOR * mixer.adapted) / (total + ADAPTED_PRIOR)).astype(np.float32)
    mixer.use(seen + _context_counts(rows.filter(chosen), symbols, sizes))
    return mixer
