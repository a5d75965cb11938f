"""Prepare a training corpus: five stages from raw documents to shards.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark text go, sources are mixed to their target weights, and what is
left is packed into shards. Each stage gets what the one before it kept; all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.llm.decontamination import contamination
from flagrank.llm.mixing import apply_mix
from flagrank.llm.sharding import shard_documents, with_law
from flagrank.llm.simhash import near_duplicates
from flagrank.llm.toxicity import TOXIC_SCORE, fit_toxicity
from flagrank.session import new_work_dir
from flagrank.sources.tables import table_path

KEY = "__key"


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text. Ids may be missing or shared by
    different texts, so they do not tell documents apart. Keys sort by id, missing
    ids last."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return docs.withColumn(
        KEY, F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    )


def without(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose key is not in ``keys(drop_key)``."""
    return keyed.join(keys, keyed[KEY] == F.col("drop_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    keyed = with_key(docs)
    toxic = fit_toxicity(docs, labels).score(keyed, id_col=KEY).filter(F.col("score") >= TOXIC_SCORE)
    return without(keyed, toxic.select(F.col("doc_id").alias("drop_key"))).drop(KEY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest key of each SimHash component. Of repeated
    rows with that key, one stays."""
    keyed = with_key(docs)
    later = near_duplicates(keyed, id_col=KEY).filter("doc_id <> component_id")
    return without(keyed, later.select(F.col("doc_id").alias("drop_key"))).dropDuplicates([KEY]).drop(KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any text of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    keyed = with_key(docs)
    hit = contamination(keyed, benchmark, id_col=KEY).filter("n_hit > 0")
    return without(keyed, hit.select(F.col("doc_id").alias("drop_key"))).drop(KEY)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return apply_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of every row of the mix."""
    return with_law(shard_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written once."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus_{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
