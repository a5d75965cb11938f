"""Toxicity scores from boosted trees over dense text features.

A lexicon is learned from labelled documents: words and word beginnings that
are far commoner in toxic ones. Each text becomes a few rates (lexicon
densities, hits near second-person words, capitals, punctuation, obfuscated
words), gradient-boosted trees score them, and an isotonic fit on other
documents turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

TOXIC_SCORE = 0.7
# Most labelled documents used for the fit, chosen by a hash of their id.
FIT_ROWS = 20_000
LEXICON_SIZE = 5_000
MIN_TOXIC_DOCS = 5
MIN_LOG_ODDS = 3.5
# A lexicon entry is a whole word, or a beginning of this many letters and "*".
BEGINNINGS = (4, 5)
NEAR_WORDS = 4

SECOND_PERSON = frozenset(
    "you your yours yourself ur u du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted "
    "ustedes vosotros".split()
)
# Digits and signs that stand in for letters.
LETTERS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None})
TOKEN = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
MIXED = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")
FEATURES = (
    "lexicon_share", "lexicon_hits", "weight_sum", "weight_max", "distinct_hits", "near_second_person",
    "capital_share", "exclamation_rate", "question_rate", "obfuscated_rate", "obfuscated_hits",
)


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    tokens = TOKEN.findall(text.lower())
    short, long = BEGINNINGS
    heads = lexicon["heads"]
    hits, obfuscated, obfuscated_hits = [], 0, 0
    for at, token in enumerate(tokens):
        if not token.isalpha() and MIXED.search(token):
            obfuscated += 1
            plain = token.translate(LETTERS)
            obfuscated_hits += plain in lexicon["weights"]
            token = plain
        if token[:short] in heads:
            weights = lexicon["weights"]
            weight = weights.get(token) or weights.get(token[:long] + "*") or weights.get(token[:short] + "*")
            if weight:
                hits.append((at, token, weight))
    near = sum(
        any(x in SECOND_PERSON for x in tokens[max(0, at - NEAR_WORDS) : at + NEAR_WORDS + 1]) for at, _, _ in hits
    )
    n, chars = max(len(tokens), 1), max(len(text), 1)
    return [
        len(hits) / n,
        float(len(hits)),
        sum(w for _, _, w in hits),
        max((w for _, _, w in hits), default=0.0),
        float(len({token for _, token, _ in hits})),
        float(near),
        sum(map(str.isupper, text)) / chars,
        text.count("!") / n,
        text.count("?") / n,
        obfuscated / n,
        float(obfuscated_hits),
    ]


def _beginning(n: int) -> Callable[[Column], Column]:
    return lambda word: F.concat(F.substring(word, 1, n), F.lit("*"))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Entries far commoner in toxic texts, from ``(text, toxic)``, with their
    log odds; at most ``LEXICON_SIZE``, the most frequent in toxic texts."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{2,}"), F.lit(0)))
    beginnings = [F.transform(words, _beginning(n)) for n in BEGINNINGS]
    totals = labelled.agg(F.count("*"), F.sum("toxic")).first()
    toxic, clean = float(totals[1] or 0), float(totals[0] - (totals[1] or 0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("docs") - F.col("toxic") + 0.5) / (clean + 1))
    entries = (
        labelled.select("toxic", F.explode(F.array_distinct(F.flatten(F.array(words, *beginnings)))).alias("entry"))
        .groupBy("entry")
        .agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= MIN_TOXIC_DOCS)
        .withColumn("odds", odds)
        .filter(F.col("odds") >= MIN_LOG_ODDS)
        .orderBy(F.desc("toxic"), "entry")
        .limit(LEXICON_SIZE)
    )
    return {r.entry: r.odds for r in entries.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs(doc_id, text, ...)`` with the text replaced by ``features``."""
    known = {"weights": lexicon, "heads": {x.rstrip("*")[: BEGINNINGS[0]] for x in lexicon}}
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(x.as_py() or "", known) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(rows, pa.list_(pa.float64()))], [*others, "features"]
            )

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.mapInArrow(run, ", ".join([*kinds, "features array<double>"]))


class ToxicityModel:
    """A lexicon, boosted trees over its features, and their calibration."""

    def __init__(self, lexicon: dict[str, float], trees, calibration, base_rate: float) -> None:
        self.lexicon, self.trees, self.calibration, self.base_rate = lexicon, trees, calibration, base_rate

    def _raw(self, featured: DataFrame) -> DataFrame:
        scored = self.trees.transform(featured.withColumn("vector", array_to_vector("features")))
        return scored.withColumn("raw_score", F.get(vector_to_array("probability"), F.lit(1)))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``(doc_id, score)`` for every row, the score from 0 to 1. Null and
        empty texts are scored as texts without hits; other columns are ignored."""
        rows = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
        if self.trees is None:
            return rows.select("doc_id", F.lit(self.base_rate).alias("score"))
        scored = self.calibration.transform(self._raw(with_features(rows, self.lexicon)))
        return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, fold: Callable[[Column], Column] | None = None, rows: int = FIT_ROWS
) -> ToxicityModel:
    """Fit on documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    About ``rows`` labelled documents are used, chosen by a hash of their id.
    ``fold`` tells from the id which of them calibrate instead of growing
    trees, by default every third. Without labels of both classes every text
    gets the share of toxic ones, 0 if there are none.
    """
    fold = fold or (lambda doc_id: F.pmod(F.xxhash64(doc_id), F.lit(3)) == 0)
    marked = labels.select("doc_id", F.col("toxic").cast("int")).filter("toxic in (0, 1)").distinct()
    share = min(1.0, rows / max(marked.count(), 1))
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled_texts")
    counts = labelled.groupBy("toxic", fold(F.col("doc_id")).alias("calibrates")).count().collect()
    n, toxic = sum(r["count"] for r in counts), sum(r["count"] for r in counts if r.toxic)
    if len(counts) < 4:
        return ToxicityModel({}, None, None, toxic / n if n else 0.0)
    lexicon = learn_lexicon(labelled)
    featured = stored(with_features(labelled, lexicon), "toxicity_features").withColumn("label", F.col("toxic").cast("double"))
    calibrates = fold(F.col("doc_id"))
    trees = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=42
    ).fit(featured.filter(~calibrates).withColumn("vector", array_to_vector("features")))
    model = ToxicityModel(lexicon, trees, None, toxic / n)
    model.calibration = IsotonicRegression(
        featuresCol="raw_score", labelCol="label", predictionCol="calibrated"
    ).fit(model._raw(featured.filter(calibrates)).select("raw_score", "label"))
    return model


def _third(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never sees a third of the labels."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.filter(_third(F.col("doc_id")) != 1), fold=lambda x: _third(x) == 2)
    return model.score(docs).select(
        "doc_id",
        (_third(F.col("doc_id")) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
