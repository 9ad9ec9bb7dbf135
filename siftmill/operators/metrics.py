"""Classification metrics, computed globally or grouped by the ``by`` columns.

Inputs need a ``label`` column and, depending on the metric, ``prediction``, ``score`` (the probability of class 1)
or ``class_scores``. All metrics aggregate before shuffling, and none requires a group to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    get,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from siftmill.functions.labels import (
    is_valid_score_array,
    argmax_class,
    cross_entropy,
    is_binary,
    is_probability,
    threshold_class,
)
from siftmill.operators.ordering import add_running_totals


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _accuracy_and_f1() -> list[Column]:
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return [
        try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def prepare_binary_predictions(df: DataFrame) -> DataFrame:
    """Filter to rows with a 0/1 label and a score in [0, 1], and add a ``prediction`` column."""
    score = col("score")
    return df.filter(is_binary(col("label")) & is_probability(score)).withColumn(
        "prediction", threshold_class(score)
    )


def confusion_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy`` and positive-class ``f1`` from 0/1 predictions.

    Uses a single aggregation, so ``df`` may be a streaming DataFrame.
    """
    actual = col("label") == 1
    predicted = col("prediction") == 1
    counts = df.groupBy(*by).agg(
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    )
    return counts.select("*", *_accuracy_and_f1())


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each ``(label, prediction)`` pair and its ``share`` of that label's rows."""
    counts = df.groupBy(*by, "label", "prediction").agg(count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*by, "label"))
    )


def classification_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows.

    Metrics with a zero denominator are reported as 0.
    """
    stack_expr = "stack(2, label, 1, 0, INT(label = prediction), prediction, 0, 1, 0) AS (class, actual, predicted, hit)"
    support = F.sum("actual")
    predicted = F.sum("predicted")
    correct = F.sum("hit")
    class_metrics = (
        df.select(*by, expr(stack_expr))
        .groupBy(*by, "class")
        .agg(
            _ratio_or_zero(correct, predicted).alias("precision_value"),
            _ratio_or_zero(correct, support).alias("recall_value"),
            _ratio_or_zero(2 * correct, support + predicted).alias("f1"),
            support.alias("support"),
        )
    )
    metric_cols = ["precision_value", "recall_value", "f1"]

    def weighted_avg(metric: str) -> Column:
        return try_divide(F.sum(col(metric) * col("support")), F.sum("support"))

    def build_summary_row(entry: str, values: list[Column]) -> Column:
        fields = (
            value.alias(metric)
            for value, metric in zip(values, metric_cols, strict=True)
        )
        return struct(
            lit(entry).alias("entry"), *fields, F.sum("support").alias("support")
        )

    summary_rows = array(
        build_summary_row(
            "accuracy", [weighted_avg("recall_value")] * len(metric_cols)
        ),
        build_summary_row("macro avg", [avg(metric) for metric in metric_cols]),
        build_summary_row(
            "weighted avg", [weighted_avg(metric) for metric in metric_cols]
        ),
    )
    summaries = (
        class_metrics.groupBy(*by)
        .agg(summary_rows.alias("lines"))
        .select(*by, inline("lines"))
    )
    per_class = class_metrics.select(
        *by, col("class").cast("string").alias("entry"), *metric_cols, "support"
    )
    return per_class.unionByName(summaries.filter(col("support").isNotNull()))


def _label_counts(df: DataFrame, by: Sequence[str], score: Column) -> DataFrame:
    label = col("label")
    counts = count_if(label == 1).alias("pos"), count_if(label == 0).alias("neg")
    return df.groupBy(*by, score.alias("score")).agg(*counts)


def _area_under_roc() -> Column:
    """Build the ROC AUC aggregate from label counts accumulated by descending score. Tied pairs count as half."""
    concordant_pairs = F.sum(col("neg") * (col("pos_running") - col("pos") / 2))
    return try_divide(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve: the origin (``point_no`` 0), then one point per distinct score, descending.

    Groups that contain only one class are omitted.
    """
    counts = _label_counts(df, by, col("score")).withColumn("point", lit(1))
    counts = add_running_totals(counts, by, [desc("score")], ["pos", "neg", "point"])
    point = struct(
        col("point_running").alias("point_no"),
        col("score").alias("threshold"),
        try_divide("neg_running", "neg_total").alias("fpr"),
        try_divide("pos_running", "pos_total").alias("tpr"),
    )
    origin = expr(
        "named_struct('point_no', 0L, 'threshold', DOUBLE(NULL), 'fpr', 0D, 'tpr', 0D)"
    )
    points = when(col("point_running") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return counts.filter((col("pos_total") > 0) & (col("neg_total") > 0)).select(
        *by, inline(points)
    )


def precision_recall_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 using each distinct score as an inclusive decision ``threshold``.

    Groups with no positive labels are omitted.
    """
    counts = add_running_totals(
        _label_counts(df, by, col("score")), by, [desc("score")], ["pos", "neg"]
    )
    tp = col("pos_running")
    predicted_pos = col("pos_running") + col("neg_running")
    actual_pos = col("pos_total")
    return counts.filter(actual_pos > 0).select(
        *by,
        col("score").alias("threshold"),
        (tp / predicted_pos).alias("precision_value"),
        (tp / actual_pos).alias("recall_value"),
        (2 * tp / (predicted_pos + actual_pos)).alias("f1"),
    )


def score_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, F1, and exact ROC AUC and average precision for scores and 0/1 predictions.

    AUC is null if either class is absent. Average precision is null if there are no positive labels.
    """
    counts = add_running_totals(
        _label_counts(df, by, col("score")), by, [desc("score")], ["pos", "neg"]
    )
    pos = col("pos")
    neg = col("neg")
    prediction = threshold_class(col("score"))
    precision = try_divide("pos_running", col("pos_running") + col("neg_running"))
    totals = counts.groupBy(*by).agg(
        F.sum(pos).alias("n_positive"),
        F.sum(neg).alias("n_negative"),
        F.sum(pos * prediction).alias("tp"),
        F.sum(neg * prediction).alias("fp"),
        F.sum(pos * (1 - prediction)).alias("fn"),
        F.sum(neg * (1 - prediction)).alias("tn"),
        _area_under_roc().alias("auc_scores"),
        try_divide(F.sum(pos * precision), F.sum(pos)).alias("ap_scores"),
    )
    recall = try_divide("tp", "n_positive")
    prediction_precision = _ratio_or_zero(col("tp"), col("tp") + col("fp"))
    prevalence = try_divide("n_positive", col("n_positive") + col("n_negative"))
    return totals.select(
        "*",
        ((recall + try_divide("tn", "n_negative")) / 2).alias("auc_predictions"),
        (recall * prediction_precision + (1 - recall) * prevalence).alias(
            "ap_predictions"
        ),
        *_accuracy_and_f1(),
    )


def binned_roc_auc(
    df: DataFrame, by: Sequence[str] = (), n_thresholds: int = 200
) -> DataFrame:
    """Approximate ROC AUC using evenly spaced thresholds on [0, 1]. Scores in the same bin count as ties.

    Each group is aggregated to at most ``n_thresholds`` rows before sorting.
    """
    if n_thresholds < 2:
        raise ValueError("at least two thresholds are needed")
    bins = _label_counts(df, by, floor(col("score") * (n_thresholds - 1)))
    bins = bins.withColumn(
        "pos_running", F.sum("pos").over(Window.partitionBy(*by).orderBy(desc("score")))
    )
    return bins.groupBy(*by).agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        _area_under_roc().alias("auc_estimate"),
    )


def log_loss(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count (``n_cases``) and mean binary cross-entropy (``log_loss``) of the scores."""
    probability = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    return df.groupBy(*by).agg(
        count("*").alias("n_cases"), avg(cross_entropy(probability)).alias("log_loss")
    )


def loss_and_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, log loss (``loss``) and exact ROC AUC (``auc``) in one pass over the scores."""
    counts = add_running_totals(
        _label_counts(df, by, col("score")), by, [desc("score")], ["pos"]
    )
    pos, neg, score = map(col, ("pos", "neg", "score"))
    loss = F.sum(pos * cross_entropy(score) + neg * cross_entropy(1 - score)) / F.sum(
        pos + neg
    )
    return counts.groupBy(*by).agg(
        F.sum(pos + neg).alias("n_rows"),
        loss.alias("loss"),
        _area_under_roc().alias("auc"),
    )


def multiclass_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_cases``, ``accuracy`` and ``log_loss`` for rows with valid ``class_scores`` and an in-range label."""
    scores = col("class_scores")
    label = col("label")
    valid_df = df.filter(
        is_valid_score_array(scores) & (label >= 0) & (label < size(scores))
    )
    return valid_df.groupBy(*by).agg(
        count("*").alias("n_cases"),
        avg((argmax_class(scores) == label).cast("double")).alias("accuracy"),
        avg(cross_entropy(get(scores, label))).alias("log_loss"),
    )
