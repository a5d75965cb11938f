"""Scores whole texts with a language model of the corpus.

Every word is coded in bits, few for a common one, and context mixing predicts each
bit from the words before it. Rare words share one code. Which of them it is follows
from how often each occurs, counted exactly over the whole corpus, and from a second
context-mixing model of how words are spelled, so new words have a probability too.

Codes of common words, of which there can only be so many, are sent to every task,
where texts are scored as they are read. Only rare words travel to their counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import log10
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.llm.context_mixing import MIX, ContextMixer, Symbols, fit_mixer, mixed_hash
from flagrank.session import stored
from flagrank.sources.tables import table_path

# A text leans to the list that most of its words so far are in, the first of equal ones.
KINDS = tuple(
    frozenset(x.encode().split())
    for x in (
        "the of and to in is that it with for",
        "der die und den das von ist nicht mit für",
        "le les des et un une est dans pour qui",
        "el los que en y por con las una para",
    )
)
END = b"\n"
# A word with at least this share of all tokens is common; so at most that many are.
COMMON = 1 << 17
MAX_COMMON_BYTES = 64
# Taken from the count of every rare word and given to spellings.
DISCOUNT = 0.75
# Bytes of text that are worked on together; a longer text is taken whole.
PIECE_BYTES = 2 << 20
# Slots, as powers of two, for the kind of text, the word before and the two words before.
WORD_TABLES = (20, 22, 21)
# The same for the two, three and four bytes before.
SPELLING_TABLES = (18, 20, 20)


class Piece(NamedTuple):
    """Some texts of a batch: where each one's tokens end, and the number of each
    token in the list of different words."""

    first: int
    ends: np.ndarray
    tokens: np.ndarray
    words: list[bytes]


def pieces(texts: pa.Array) -> Iterator[Piece]:
    tokens, ends, size, first = [], [], 0, 0
    for at, text in enumerate(texts):
        text = text.as_py() or b""
        tokens += text.lower().split()
        tokens.append(END)
        ends.append(len(tokens))
        size += len(text)
        if size >= PIECE_BYTES or at == len(texts) - 1:
            coded = pa.array(tokens, pa.large_binary()).dictionary_encode()
            yield Piece(first, np.array(ends), coded.indices.to_numpy(), coded.dictionary.to_pylist())
            tokens, ends, size, first = [], [], 0, at + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, count)`` of every word, counted in the ``texts(text, learns)`` that
    the model learns from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch.column("learns").to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column("text")):
                own = learns[piece.first : piece.first + len(piece.ends)]
                counts = np.bincount(piece.tokens, np.repeat(own, np.diff(piece.ends, prepend=0)), len(piece.words))
                columns = [pa.array(piece.words, pa.binary()), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "count"])

    return texts.mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def code_lengths(weights: list[int]) -> np.ndarray:
    """Bits of each symbol in a Huffman code."""
    heap = [(w, k) for k, w in enumerate(weights)]
    heapq.heapify(heap)
    above, new = {}, len(weights)
    while len(heap) > 1:
        (one, a), (other, b) = heapq.heappop(heap), heapq.heappop(heap)
        above[a] = above[b] = new
        heapq.heappush(heap, (one + other, new))
        new += 1
    depth = np.zeros(new, np.uint8)
    for k in range(new - 2, -1, -1):
        depth[k] = depth[above[k]] + 1
    return depth[: len(weights)]


class WordCodes:
    """Codes of common words; every other word has the last code."""

    def __init__(self, words: list[bytes], counts: list[int], total: int) -> None:
        self.number = {w: k for k, w in enumerate(words)}
        self.counts = np.array([*counts, 0])
        least = total // COMMON + 1
        self.lengths = code_lengths([max(c, least) for c in (*counts, total - sum(counts))])
        order = np.argsort(self.lengths, kind="stable")
        sizes = np.uint64(1) << (np.uint64(32) - self.lengths[order].astype(np.uint64))
        self.codes = np.zeros(len(order), np.uint32)
        self.codes[order] = (np.cumsum(sizes) - sizes).astype(np.uint32)

    def numbers(self, piece: Piece) -> np.ndarray:
        """Number of the code of each different word."""
        rare = len(self.number)
        return np.fromiter((self.number.get(w, rare) for w in piece.words), np.int32, len(piece.words))

    def symbols(self, piece: Piece, numbers: np.ndarray) -> Symbols:
        """All tokens, with hashes of what came before each in its text."""
        coded = numbers[piece.tokens]
        starts = np.concatenate([[0], piece.ends[:-1]])
        hashes = np.fromiter(map(crc32, piece.words), np.uint32, len(piece.words))[piece.tokens]
        start = np.uint32(crc32(END))
        before = np.concatenate([[start], hashes[:-1]])
        before[starts] = start
        second = np.concatenate([[start], before[:-1]])
        second[starts] = start
        kind, most = np.zeros(len(coded), np.uint32), np.zeros(len(coded), np.int64)
        sizes = np.diff(piece.ends, prepend=0)
        for k, listed in enumerate(KINDS, 1):
            hit = np.fromiter((w in listed for w in piece.words), bool, len(piece.words))[piece.tokens]
            so_far = np.cumsum(hit) - hit
            so_far -= np.repeat(so_far[starts], sizes)
            kind[so_far > most] = k
            np.maximum(most, so_far, out=most)
        return Symbols(
            self.codes[coded], self.lengths[coded], [mixed_hash(kind), mixed_hash(before), mixed_hash(before + second * MIX[0])]
        )


def spelled(words: pa.Array) -> tuple[Symbols, np.ndarray]:
    """Every byte of ``words``, the space that ends each included, and where words start."""
    lengths = np.array([len(w) + 1 for w in words.to_pylist()])
    flat = np.frombuffer(b" ".join([*words.to_pylist(), b""]), np.uint8).astype(np.uint32)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(flat)) - np.repeat(starts, lengths)
    context, contexts = np.zeros(len(flat), np.uint32), []
    for back in range(1, 5):
        earlier = np.concatenate([np.zeros(back, np.uint32), flat])[: len(flat)]
        context = mixed_hash(context + np.where(place >= back, earlier, np.uint32(256)) * MIX[0])
        contexts.append(context)
    return Symbols(flat << np.uint32(24), np.full(len(flat), 8, np.uint8), contexts[1:]), starts


def with_spelling(words: DataFrame, mixer: ContextMixer) -> DataFrame:
    """``words(word, count)`` with the log10 probability of each one's spelling."""
    sent = words.sparkSession.sparkContext.broadcast(mixer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            symbols, starts = spelled(batch.column("word"))
            scores = np.add.reduceat(sent.value.log10(symbols), starts)
            yield batch.select(["word", "count"]).append_column("spelling", pa.array(scores))

    return words.select("word", "count").mapInArrow(run, "word binary, count long, spelling double")


def rare_scores(rare: DataFrame) -> DataFrame:
    """``(word, count, score)``: log10 probability of each rare word among all of
    them. Words that were never learned share what is taken from the others."""
    known = rare.filter("count > 0")
    total, distinct = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    mixer = fit_mixer(
        known.select("word", F.xxhash64("word").alias("part")),
        "part",
        lambda batch: (spelled(batch.column("word"))[0] for _ in range(min(1, len(batch)))),
        SPELLING_TABLES,
    )
    scored = with_spelling(rare, mixer)
    if not total:
        return scored.withColumnRenamed("spelling", "score")
    new = F.lit(DISCOUNT * distinct) * F.pow(F.lit(10.0), "spelling")
    return scored.select(
        "word",
        "count",
        F.when(F.col("count") > 0, F.log10((F.col("count") - DISCOUNT + new) / total))
        .otherwise(F.col("spelling") + log10(DISCOUNT * distinct / total))
        .alias("score"),
    )


def score_texts(
    docs: DataFrame, learns: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probabilities of every whole text, its end included.

    ``learns`` tells which rows the model may learn from, by default all.
    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``; the base is a smoothed count of single words, and a text's
    end counts as one byte. Null and empty texts have one token, their end.
    Repeated rows are scored and learned from one by one, an empty table gives no
    rows, and other columns are ignored.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"),
        col(text_col).cast("binary").alias("text"),
        F.coalesce(F.lit(True) if learns is None else learns, F.lit(False)).alias("learns"),
        F.monotonically_increasing_id().alias("row"),
    )
    words = stored(word_counts(texts.select("text", "learns")), "word_counts")
    n, known = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    is_common = (F.col("word") == F.lit(END)) | (
        (F.col("count") > 1) & (F.col("count") * COMMON >= n) & (F.octet_length("word") <= MAX_COMMON_BYTES)
    )
    common = words.filter(is_common).orderBy("word").toArrow()  # at most COMMON + 1 short words
    codes = WordCodes(common["word"].to_pylist(), common["count"].to_pylist(), n)
    context = docs.sparkSession.sparkContext
    sent_codes = context.broadcast(codes)

    def symbols(batch: pa.RecordBatch) -> Iterator[Symbols]:
        for piece in pieces(batch.column("text")):
            yield sent_codes.value.symbols(piece, sent_codes.value.numbers(piece))

    learned = texts.filter("learns").select("text", F.xxhash64("text", "row").alias("part"))
    sent_mixer = context.broadcast(fit_mixer(learned, "part", symbols, WORD_TABLES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for a text, with its common words summed up, and one for each rare word."""
        codes, mixer = sent_codes.value, sent_mixer.value
        for batch in batches:
            sizes = np.array([len(t.as_py() or b"") + 1 for t in batch.column("text")])
            for piece in pieces(batch.column("text")):
                numbers = codes.numbers(piece)
                scores = mixer.log10(codes.symbols(piece, numbers))
                coded = numbers[piece.tokens]
                starts, texts_here = np.concatenate([[0], piece.ends[:-1]]), len(piece.ends)
                is_rare = coded == len(codes.number)
                base = np.where(is_rare, 0, np.log10(codes.counts + 0.5)[coded])
                own = np.repeat(np.arange(texts_here), np.diff(piece.ends, prepend=0))
                pairs, times = np.unique(own[is_rare] * len(piece.words) + piece.tokens[is_rare], return_counts=True)
                at = np.concatenate([np.arange(texts_here), pairs // len(piece.words)]) + piece.first
                rare_words = pa.array(piece.words, pa.binary()).take(pa.array(pairs % len(piece.words)))
                filled = lambda x: pa.array(np.concatenate([x, np.zeros(len(pairs), x.dtype)]))
                columns = [
                    batch.column("doc_id").take(pa.array(at)),
                    batch.column("row").take(pa.array(at)),
                    pa.concat_arrays([pa.nulls(texts_here, pa.binary()), rare_words]),
                    pa.array(np.concatenate([np.diff(piece.ends, prepend=0), times])),
                    filled(np.add.reduceat((codes.counts[coded] > 0).astype(np.int64), starts)),
                    filled(np.add.reduceat(base, starts)),
                    filled(np.add.reduceat(scores, starts)),
                    filled(sizes[piece.first : piece.first + texts_here]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "row", "word", "times", "found", "base", "score", "bytes"]
    schema = "row long, word binary, times long, found long, base double, score double, bytes long"
    id_kind = texts.schema["doc_id"].dataType.simpleString()
    parts = stored(texts.select("doc_id", "row", "text").mapInArrow(run, f"doc_id {id_kind}, {schema}"), "text_scores")
    rare = (
        parts.filter("word is not null")
        .select("row", "word", "times")
        .join(rare_scores(words.filter(~is_common)), "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("count") > 0, F.col("times"))).alias("rare_found"),
            F.sum(F.col("times") * F.log10(F.col("count") + 0.5)).alias("rare_base"),
            F.sum(F.col("times") * F.col("score")).alias("rare_score"),
        )
    )
    both = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return (
        parts.filter("word is null")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            F.col("times").alias("n_tokens"),
            both("found", "rare_found").alias("n_known"),
            F.lit(n).cast("long").alias("train_tokens"),
            (both("base", "rare_base") - F.col("times") * F.lit(log10(n + 0.5 * (known + 1)))).alias("base_score"),
            both("score", "rare_score").alias("score"),
            (both("score", "rare_score") * F.lit(-1 / log10(2)) / F.col("bytes")).alias("bits_per_byte"),
        )
    )


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scores = score_texts(docs, learns=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
