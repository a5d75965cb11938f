"""Quality rules as one table of thresholds, compiled into one projection.

Measures and rules are built from Spark SQL functions only, so a document is
judged where it is read: nothing is shuffled and no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.sources.tables import table_path

SYMBOLS = "#*$%&|<>"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it der die und den das von le la les des et un une est de que el los en por con"
).split()


class Rule(NamedTuple):
    """A document fails the rule if the measure lies outside its bounds."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("mean_word_chars", at_least=2.5, at_most=12.0),
    Rule("symbols_per_word", at_most=0.3),
    Rule("stop_word_share", at_least=0.04),
    Rule("dup_line_share", at_most=0.6),
    Rule("exclamations_per_word", at_most=0.3),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words occurring more than once.

    Every window becomes its hash and its position. After one sort equal windows
    are neighbours, and the union of their spans is summed.
    """

    def covered(w: Column) -> Column:
        windows = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
            lambda x, i: F.struct(
                F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]).alias("hash"), i.cast("long").alias("at")
            ),
        )
        starts = lambda s: F.sort_array(
            F.transform(
                F.filter(
                    s,
                    lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]),
                ),
                lambda x: x["at"],
            )
        )
        gained = lambda p: F.transform(
            p, lambda x, i: F.least(F.lit(width).cast("long"), x - F.coalesce(F.get(p, i - 1), x - width))
        )
        return let(
            F.sort_array(windows),
            lambda s: let(starts(s), lambda p: F.aggregate(gained(p), F.lit(0).cast("long"), lambda a, x: a + x)),
        )

    return let(words, covered)


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    spaced = text
    for space in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_words(w).alias("n_repeat_words"),
    )
    of_lines = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return F.struct(
        let(words, of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
    )


def ratios() -> dict[str, Column]:
    """Ratios of the counts; null where there is nothing to divide by."""
    of = lambda top, bottom: F.try_divide(col(top), col(bottom))
    return {
        "mean_word_chars": of("word_chars", "n_words"),
        "symbols_per_word": of("n_symbols", "n_words"),
        "exclamations_per_word": of("n_exclamations", "n_words"),
        "stop_word_share": of("n_stop_words", "n_words"),
        "dup_line_share": of("n_dup_lines", "n_lines"),
    }


def compiled(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules as one array expression; a null measure passes."""
    values = ratios()
    failed = []
    for rule in rules:
        value = values[rule.measure]
        bad = F.lit(False)
        if rule.at_least is not None:
            bad = bad | (value < rule.at_least)
        if rule.at_most is not None:
            bad = bad | (value > rule.at_most)
        failed.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(rule.measure)))
    return F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")


def quality_verdicts(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row with its counts, base check, failed rules and verdict.

    ``base_failed`` holds for texts under ``min_words`` words, null and empty
    ones included, and for those with more than ``max_repeat_share`` of their
    words in repeated three-word windows. ``kept`` needs that check and every
    rule to pass. Repeated rows are judged alike, an empty table gives no rows,
    and other columns are ignored.
    """
    counts = docs.select(col(id_col).alias("doc_id"), measures(col(text_col)).alias("m")).select(
        "doc_id", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_exclamations"
    )
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeat_share) * F.col("n_words"))
    return (
        counts.withColumn("base_failed", base)
        .withColumn("failed_rules", compiled(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the default quality rules."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return quality_verdicts(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )
