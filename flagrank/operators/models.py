"""Estimators, pipelines and scoring over case tables (MLlib).

A fitted model is one ``PipelineModel``: a frequency-ordered label indexer, a
vector assembler over the vocabulary in order, and a classifier. Scoring does
not need the class column, so requests and held-out rows are scored the same
way. Probabilities are exposed as ``probs array<double>`` for SQL use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrank.functions.columns import all_binary, col
from flagrank.operators.labels import label_indexer
from flagrank.session import stored

FEATURES = "features"
LABEL = "label"

# A forest keeps about 1 kB for each training row, so a task then holds some 100 MB.
ROWS_PER_TASK = 100_000


def random_forest(num_trees: int = 100, max_depth: int = 5, seed: int = 42) -> RandomForestClassifier:
    """Bootstrapped Gini trees with 32 bins and automatic feature subsets."""
    return RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=32,
        impurity="gini",
        featureSubsetStrategy="auto",
        seed=seed,
    )


def decision_tree(max_depth: int = 5, seed: int = 42) -> DecisionTreeClassifier:
    """One Gini tree with 32 bins."""
    return DecisionTreeClassifier(
        featuresCol=FEATURES, labelCol=LABEL, maxDepth=max_depth, maxBins=32, impurity="gini", seed=seed
    )


def logistic_regression(max_iter: int = 100, reg_param: float = 0.0) -> LogisticRegression:
    """Multinomial, standardised, with intercept, tolerance 1e-6."""
    return LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        family="multinomial",
        standardization=True,
        fitIntercept=True,
        tol=1e-6,
    )


class NoTrainingRows(ValueError):
    """Raised when no usable row is left to fit a model on."""


class IndicatorPacker(
    Transformer, HasInputCols, HasOutputCol, HasHandleInvalid, DefaultParamsReadable, DefaultParamsWritable
):
    """Packs integer indicator columns into one dense vector, in column order.

    It does the job of a vector assembler for wide integer tables, but builds
    the vector from one ``array`` expression, which stays inside generated
    code instead of visiting every column per row. A null indicator fails
    the job (``handleInvalid='error'``) or drops the row (``'skip'``). It is
    saved and loaded with the rest of the pipeline, and its input columns are
    the model's vocabulary.

    Fitted pipelines use ``'skip'``: a failing expression inside a projection
    can be evaluated early by the optimizer (for example when a later filter
    on predictions is pushed down), on rows an earlier filter would have
    removed, so the error mode is only for packing a table on its own.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=FEATURES, handleInvalid="error"):
        super().__init__()
        self._setDefault(outputCol=FEATURES, handleInvalid="error")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = self.getInputCols()
        has_null = F.exists(F.array(*[col(c) for c in inputs]), lambda v: v.isNull())
        # Nulls become NaN inside the array so that the vector conversion can
        # never fail, even where the optimizer evaluates it ahead of a filter.
        values = F.array(*[F.coalesce(col(c).cast("double"), F.lit(float("nan"))) for c in inputs])
        if self.getHandleInvalid() == "skip":
            dataset = dataset.where(~has_null)
        else:
            message = "null indicator value; drop or repair the row before packing"
            values = F.when(has_null, F.raise_error(F.lit(message))).otherwise(values)
        return dataset.withColumn(self.getOutputCol(), array_to_vector(values))


def assembler(features: Sequence[str], handle_invalid: str = "error") -> IndicatorPacker:
    """Packs the indicators into one vector in vocabulary order."""
    return IndicatorPacker(inputCols=list(features), outputCol=FEATURES, handleInvalid=handle_invalid)


def compact_vectors(df: DataFrame, size: int) -> DataFrame:
    """The same ``features`` vectors of ``size`` entries, without their zeros where
    that is shorter."""
    sized = VectorSizeHint(inputCol=FEATURES, size=size, handleInvalid="optimistic").transform(df)
    compact = VectorAssembler(inputCols=[FEATURES], outputCol="_compact").transform(sized)
    return compact.drop(FEATURES).withColumnRenamed("_compact", FEATURES)


def spread_rows(df: DataFrame, n_rows: int, rows_per_task: int) -> DataFrame:
    """``df`` in enough partitions for ``rows_per_task`` rows in each, or as it is if
    it has as many."""
    needed = -(-n_rows // rows_per_task)
    return df.repartition(needed) if needed > df.rdd.getNumPartitions() else df


def _fit_classifiers(
    df: DataFrame, packer: IndicatorPacker, packed: bool, estimators: Sequence, target: str, rows_per_task: int
) -> list[PipelineModel]:
    features = packer.getInputCols()
    if not packed:
        # Wide rows are slow to read and check, so this is done once for all steps below.
        df = packer.transform(df.select(col(target), *[col(f) for f in features]))
        df = stored(compact_vectors(df, len(features)).select(col(target), FEATURES), "packed_cases")
    rows = df.select(col(target), FEATURES)
    indexer = label_indexer(target, LABEL).fit(rows.select(col(target)))
    if not indexer.labels:
        raise NoTrainingRows("no rows to fit on: every row lacks a class or has a null or non-0/1 indicator")
    train = spread_rows(indexer.transform(rows).select(LABEL, FEATURES), rows.count(), rows_per_task)
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [PipelineModel(stages=[indexer, packer, estimator.fit(train)]) for estimator in estimators]
    finally:
        train.unpersist()


def fit_pipelines(
    df: DataFrame,
    features: Sequence[str],
    estimators: Sequence,
    target: str = "prognosis",
    rows_per_task: int = ROWS_PER_TASK,
) -> list[PipelineModel]:
    """Fit several classifiers on the same rows, each as one pipeline model
    of indexer, packer and classifier.

    The input is read once: its rows are packed and stored before the indexer is
    fitted and they are counted. The rows the classifiers see, ``(label, features)``,
    are persisted, because the learners scan them many times.
    They stay in the input's own partitions unless these are too few for
    ``rows_per_task`` rows in each: case files compress so well that one part of a
    file can hold millions.
    """
    return _fit_classifiers(df, assembler(features, "skip"), False, estimators, target, rows_per_task)


def fit_packed(df: DataFrame, features: Sequence[str], estimator, target: str = "prognosis") -> PipelineModel:
    """Like :func:`fit_pipeline`, for rows whose indicators are already packed into a
    ``features`` vector (see :func:`packed_cases`)."""
    return _fit_classifiers(df, assembler(features, "skip"), True, [estimator], target, ROWS_PER_TASK)[0]


def packed_cases(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with one compact ``features`` vector instead of its indicator columns,
    null where an indicator is not 0 or 1."""
    others = [col(c) for c in df.columns if c not in set(features)]
    values = F.array(*[F.coalesce(col(f).cast("double"), F.lit(0.0)) for f in features])
    packed = df.select(*others, all_binary(features).alias("_usable"), array_to_vector(values).alias(FEATURES))
    vector = F.when(F.col("_usable"), F.col(FEATURES))
    return compact_vectors(packed, len(features)).withColumn(FEATURES, vector).drop("_usable")


def fit_pipeline(df: DataFrame, features: Sequence[str], estimator, target: str = "prognosis") -> PipelineModel:
    """Fit indexer, packer and classifier as one model (see :func:`fit_pipelines`)."""
    return fit_pipelines(df, features, [estimator], target)[0]


def model_labels(model: PipelineModel) -> list[str]:
    """The class names of a fitted pipeline, by index."""
    return list(indexer_of(model).labels)


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return stage
    raise ValueError("pipeline has no label indexer")


def model_features(model: PipelineModel) -> list[str]:
    """The indicator names a fitted pipeline reads, in vector order."""
    for stage in model.stages:
        if isinstance(stage, (IndicatorPacker, VectorAssembler)):
            return list(stage.getInputCols())
    raise ValueError("pipeline has no feature packing stage")


def packer_of(model: PipelineModel) -> IndicatorPacker:
    """The feature packing stage of a fitted pipeline."""
    for stage in model.stages:
        if isinstance(stage, IndicatorPacker):
            return stage
    raise ValueError("pipeline has no indicator packer")


def classifier_of(model: PipelineModel):
    """The fitted classifier: the last stage of the pipeline."""
    return model.stages[-1]


def skipping_unseen(model: PipelineModel) -> PipelineModel:
    """The same model, but rows whose class the indexer never saw are skipped
    (for evaluating on tables that may hold new classes)."""
    stages = [
        s.copy({s.handleInvalid: "skip"}) if isinstance(s, StringIndexerModel) else s for s in model.stages
    ]
    return PipelineModel(stages)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows; adds ``prediction`` and ``probs`` (class order of the model)."""
    scored = model.transform(df)
    return scored.withColumn("probs", vector_to_array(F.col("probability")))


def score_vectors(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows that already hold a ``features`` vector in the model's
    vocabulary order, skipping the indexer and the packer."""
    scored = classifier_of(model).transform(df)
    return scored.withColumn("probs", vector_to_array(F.col("probability")))


def assembled_features(df: DataFrame, features: Sequence[str], id_col: str = "case_id") -> DataFrame:
    """``(id, features array<double>)``, skipping rows with a null indicator."""
    packed = assembler(features, handle_invalid="skip").transform(df.select(col(id_col), *[col(f) for f in features]))
    return packed.select(col(id_col), vector_to_array(F.col(FEATURES)).alias("features"))
