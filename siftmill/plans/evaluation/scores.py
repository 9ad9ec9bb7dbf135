"""Compute evaluation metrics for the logged predictions of each scoring run.

A run logs either ``score``, the probability of class 1, or ``class_scores``, one probability per class. Cases
with a missing or out-of-range label or score are excluded from all metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, isnotnull, size, when

from siftmill.functions.labels import (
    is_valid_score_array,
    argmax_class,
    class_name,
    is_probability,
    threshold_class,
)
from siftmill.operators import metrics
from siftmill.operators.classes import decode_classes, fit_class_codes
from siftmill.plans.news.jobs import CLASSES as NEWS_CLASSES
from siftmill.session import run_in_parallel
from siftmill.sources.exports import read_label_files, write_label_files
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import FOOD_MANIFEST, SCORED_CASES
from siftmill.streaming.arrivals import open_stream
from siftmill.streaming.keyed_table import KeyedTable
from siftmill.streaming.runner import upsert_to_table

BY_RUN = ["run_id"]


def _read_binary_cases(spark: SparkSession, data: DataLocation) -> DataFrame:
    return metrics.prepare_binary_predictions(read_input(spark, data, SCORED_CASES))


def _read_predicted_cases(spark: SparkSession, data: DataLocation) -> DataFrame:
    scores = col("class_scores")
    score = col("score")
    prediction = when(is_valid_score_array(scores), argmax_class(scores)).when(
        is_probability(score), threshold_class(score)
    )
    cases = (
        read_input(spark, data, SCORED_CASES)
        .filter(col("label") >= 0)
        .withColumn("prediction", prediction)
    )
    return cases.filter(isnotnull("prediction"))


def score_binary_metrics(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each run's confusion counts, accuracy and F1, treating scores above 0.5 as positive."""
    return metrics.confusion_metrics(_read_binary_cases(spark, data), BY_RUN)


def score_log_loss(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each run's mean binary cross-entropy, which penalizes confident misclassifications."""
    return metrics.log_loss(_read_binary_cases(spark, data), BY_RUN)


def score_roc_curve(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each run's false and true positive rates at every distinct score, for threshold selection."""
    return metrics.roc_curve(_read_binary_cases(spark, data), BY_RUN)


def score_precision_recall_curve(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each run's precision, recall and F1 at every distinct score, for comparing thresholds."""
    return metrics.precision_recall_curve(_read_binary_cases(spark, data), BY_RUN)


def score_roc_auc(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each run's exact ROC AUC for scores and 0/1 predictions; the difference is the cost of thresholding."""
    run_metrics = metrics.score_metrics(_read_binary_cases(spark, data), BY_RUN)
    return run_metrics.select(
        *BY_RUN, "n_positive", "n_negative", "auc_scores", "auc_predictions"
    )


def score_average_precision(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each run's exact average precision for scores and 0/1 predictions. Useful when positives are rare."""
    run_metrics = metrics.score_metrics(_read_binary_cases(spark, data), BY_RUN)
    return run_metrics.select(*BY_RUN, "n_positive", "ap_scores", "ap_predictions")


def approx_roc_auc(
    spark: SparkSession, data: DataLocation, *, thresholds: int = 200
) -> DataFrame:
    """Estimate each run's ROC AUC from a fixed grid of thresholds, which avoids sorting the scores."""
    return metrics.binned_roc_auc(_read_binary_cases(spark, data), BY_RUN, thresholds)


def score_multiclass_evaluation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute accuracy and cross-entropy for runs that log per-class probabilities."""
    return metrics.multiclass_metrics(read_input(spark, data, SCORED_CASES), BY_RUN)


def score_classification_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each run, plus summary rows.

    Predictions use ``class_scores`` when valid and fall back to ``score`` otherwise.
    """
    return metrics.classification_report(_read_predicted_cases(spark, data), BY_RUN)


def score_confusion_matrix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each run's cases by true and predicted class, to show which classes are confused."""
    return metrics.confusion_matrix(_read_predicted_cases(spark, data), BY_RUN)


def score_argmax_decode(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Decode each case's argmax to a class name: real or fake for two scores, otherwise a food manifest class."""
    scores = col("class_scores")
    cases = read_input(spark, data, SCORED_CASES).filter(is_valid_score_array(scores))
    predictions = cases.select(
        "case_id",
        argmax_class(scores).alias("class_code"),
        array_max(scores).alias("top_score"),
        (size(scores) == len(NEWS_CLASSES)).alias("is_news"),
    )
    dish_codes = fit_class_codes(
        read_input(spark, data, FOOD_MANIFEST).filter(col("source_file") == "train")
    )
    name = when(col("is_news"), class_name(col("class_code"), NEWS_CLASSES)).otherwise(
        col("class_name")
    )
    return (
        decode_classes(predictions, dish_codes, ["case_id"])
        .withColumn("class_name", name)
        .drop("is_news")
    )


def submission_file_write(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write each real/fake run's predictions as a label-only CSV file in case order, and return the lines read back.

    ``submissions`` has one directory per run, whose part files form the CSV when concatenated in name order. Cases
    with a null or NaN in either score are omitted and written to ``left_out``.
    """
    out = JobOutput(spark, "submission_file_write", output)
    scores = col("class_scores")
    cases = read_input(spark, data, SCORED_CASES).filter(
        size(scores) == len(NEWS_CLASSES)
    )
    predictions = cases.filter(is_valid_score_array(scores)).withColumn(
        "label", class_name(argmax_class(scores), NEWS_CLASSES)
    )
    run_in_parallel(
        spark,
        lambda: write_label_files(out, "submissions", predictions, "case_id", BY_RUN),
        lambda: out.table(
            "left_out",
            cases.filter(~is_valid_score_array(scores)).select(
                "run_id", "case_id", scores
            ),
        ),
    )
    return read_label_files(spark, out.path("submissions"), "run_id")


def stream_run_metrics(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each run's cumulative confusion counts, accuracy and F1 into the ``metrics`` table.

    Rerunning with the same ``output`` resumes from the checkpoint. Set the trigger interval ``every`` to keep running.
    """
    out = JobOutput(spark, "stream_run_metrics", output)
    run_metrics = metrics.confusion_metrics(
        metrics.prepare_binary_predictions(open_stream(spark, data, SCORED_CASES, out)),
        BY_RUN,
    )
    return upsert_to_table(
        run_metrics, out, KeyedTable(out, "metrics", run_metrics.schema, BY_RUN), every
    )
