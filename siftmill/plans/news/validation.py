"""Tune the regularization of a fake-news pipeline with cross-validation, and save the best pipeline for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from siftmill.functions.labels import binarize_label, class_name, threshold_class
from siftmill.models.categorizer import HASH_BITS
from siftmill.operators.classes import ClassCounts
from siftmill.operators.metrics import loss_and_auc
from siftmill.operators.splits import grouped_folds
from siftmill.plans.news.jobs import CLASSES
from siftmill.session import repartition_small_scan, materialize_as_parquet
from siftmill.sources.inputs import DataLocation, read_cleaner, read_input
from siftmill.sources.outputs import JobOutput, saved_model
from siftmill.sources.schemas import NEWS
from siftmill.stages.preparation import TextCleaner, WordsAndPairs
from siftmill.stages.validation import FoldModels


@dataclass(frozen=True)
class _SaveablePipeline:
    """Adapter that lets ``JobOutput`` save a ``PipelineModel``."""

    model: PipelineModel

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.save(folder)


def news_cross_validation(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    folds: int = 3,
    passes: int = 10,
    hash_bits: int = HASH_BITS,
    seed: int = 1,
) -> DataFrame:
    """Return out-of-fold scores for every labelled training article and L2 penalty.

    Articles with the same cleaned words share a fold, since leakage from duplicates would favour the weakest
    penalty. Texts are cleaned and hashed once for all fits. The penalty with the lowest overall log loss is selected,
    with ties going to the larger one. Its pipeline is refitted on all folds and saved for
    ``score_news_with_saved_pipeline``.

    Writes ``predictions``, ``metrics`` per penalty and fold, and ``choice.json``. Null text is treated as empty.
    Raises ``ValueError`` unless the training data contains both classes.
    """
    if not (penalties := sorted(set(map(float, penalties)))):
        raise ValueError("at least one penalty is needed")
    out = JobOutput(spark, "news_cross_validation", output)
    feature_stages = [
        TextCleaner(
            inputCol="text",
            outputCol="words",
            stopWords=list(read_cleaner(spark, data).stop_words),
        ),
        WordsAndPairs(inputCol="words", outputCol="terms"),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=2**hash_bits,
            binary=True,
        ),
    ]
    articles = repartition_small_scan(read_input(spark, data, NEWS), "article_id")
    train_df = articles.filter(
        (col("source_file") == "train") & col("label").isin(*CLASSES)
    )
    folds_df = grouped_folds(
        PipelineModel(feature_stages).transform(train_df), "words", folds, seed
    )
    label = binarize_label(col("label"), CLASSES[0]).alias("label")
    folds_df = materialize_as_parquet(
        folds_df.select("article_id", "fold", label, "features")
    )
    ClassCounts.of(folds_df).require_both()
    if folds_df.select("fold").distinct().count() < 2:
        raise ValueError(
            "all training articles fall into one fold, which leaves nothing to learn from"
        )

    lr_params = {"family": "binomial", "maxIter": passes, "standardization": False}
    estimators = {
        penalty: LogisticRegression(regParam=penalty, **lr_params)
        for penalty in penalties
    }
    models = FoldModels.fit(
        [Pipeline(stages=[estimator]) for estimator in estimators.values()],
        folds_df,
        folds,
    )
    scored_df = models.scores(folds_df, "article_id", "label").withColumn(
        "penalty", lit(penalties)[col("chain")]
    )
    predictions = out.table(
        "predictions",
        scored_df.select("penalty", "article_id", "fold", "label", "score"),
    )

    metrics = out.table("metrics", loss_and_auc(predictions, by=["penalty", "fold"]))
    loss_by_penalty = metrics.groupBy("penalty").agg(
        expr("sum(loss * n_rows) / sum(n_rows) AS loss")
    )
    best = loss_by_penalty.sort("loss", desc("penalty")).first()
    out.document("choice", best.asDict())
    out.model(
        "model",
        _SaveablePipeline(
            PipelineModel([*feature_stages, estimators[best.penalty].fit(folds_df)])
        ),
    )
    return predictions


def score_news_with_saved_pipeline(
    spark: SparkSession, data: DataLocation, *, model: str
) -> DataFrame:
    """Classify all raw articles with the pipeline in ``model``, the output directory of ``news_cross_validation``."""
    if not (folder := saved_model(spark, model, "model")):
        raise FileNotFoundError(f"{model} holds no saved pipeline")
    articles = repartition_small_scan(
        read_input(spark, data, NEWS), "article_id"
    ).select("article_id", "source_file", "text")
    score = vector_to_array(col("probability"))[1].alias("fake_score")
    scored_df = (
        PipelineModel.load(folder)
        .transform(articles)
        .select("article_id", "source_file", score)
    )
    return scored_df.withColumn(
        "prediction", class_name(threshold_class(col("fake_score")), CLASSES)
    )
