"""Small test cases with hand-computed expected results."""

import math
from datetime import datetime

from pyspark.sql.functions import col

from siftmill.functions.labels import binarize_label, category_flags
from siftmill.operators.metrics import confusion_matrix, precision_recall_curve
from siftmill.operators.profile import (
    ColumnSummary,
    length_stats,
    missing_profile,
    summarize_with_subset,
    value_distribution,
)
from siftmill.operators.trials import best_learning_rates
from siftmill.operators.words import top_words
from siftmill.plans.news.jobs import news_encoded_dataset
from siftmill.session import create_local_df
from siftmill.sources.schemas import NEWS
from tests.support import collect_sorted_rows


def test_top_words_break_ties_by_code_point(spark):
    counts = create_local_df(
        spark,
        [("é", 2), ("a", 2), ("B", 2), ("z", 8), ("A", 1)],
        "word string, n bigint",
    )
    assert collect_sorted_rows(top_words(counts, 3)) == [
        ("B", 2, 2, 0.25),
        ("a", 3, 2, 0.25),
        ("z", 1, 8, 1.0),
    ]


def test_length_stats_count_empty_arrays_and_skip_nulls(spark):
    df = create_local_df(
        spark, [(["a", "b", "c"],), ([],), (None,)], "words array<string>"
    )
    assert collect_sorted_rows(length_stats(df, ["words"])) == [("words", 2, 3, 3, 1.5)]
    assert collect_sorted_rows(length_stats(df.limit(0), ["words"])) == [
        ("words", 0, 0, None, None)
    ]


def test_value_distribution_compares_exactly_and_skips_nulls(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "X"), ("a", ""), ("a", None), ("b", None)]
    distribution = value_distribution(
        create_local_df(spark, rows, "file string, label string"), "file", "label"
    )
    assert collect_sorted_rows(distribution) == [
        ("a", "", 1, 25.0),
        ("a", "X", 1, 25.0),
        ("a", "x", 2, 50.0),
    ]


def test_missing_profile_counts_null_nan_and_sentinel_values(spark):
    df = create_local_df(
        spark,
        [(-1.0, 0), (None, -1), (math.nan, -1), (-2.0, 5)],
        "x double, kind_cat int",
    )
    assert collect_sorted_rows(missing_profile(df, df.columns)) == [
        ("kind_cat", 4, 2, 2, 50.0),
        ("x", 4, 1, 3, 75.0),
    ]


def test_summarizes_table_and_subset_in_one_pass(spark):
    rows = [(1.0, 7, True), (3.0, 2, True), (None, 7, False), (8.0, None, None)]
    df = create_local_df(spark, rows, "x double, code int, chosen boolean")
    full_stats, subset_stats = summarize_with_subset(df, ["x"], ["code"], col("chosen"))
    assert (full_stats["x"], subset_stats["x"]) == (
        ColumnSummary(4, 3, 4.0, 1.0, 8.0),
        ColumnSummary(2, 2, 2.0, 1.0, 3.0),
    )
    assert (full_stats["code"][-2:], subset_stats["code"][-2:]) == ((7, 2), (2, 1))


def test_label_flags_and_binarization_require_exact_match(spark):
    labels = create_local_df(spark, zip([None, "Real", "fake", "real"]), "label string")
    flags = category_flags(col("label"), {"REAL": "real", "FAKE": "fake"})
    assert collect_sorted_rows(
        labels.select(
            "label", binarize_label(col("label"), "real"), flags["REAL"], flags["FAKE"]
        )
    ) == [
        *(
            (None, 1, False, False),
            ("Real", 1, False, False),
            ("fake", 1, False, True),
            ("real", 0, True, False),
        )
    ]


def test_confusion_matrix_is_normalized_by_true_label(spark):
    predictions = create_local_df(
        spark, [(0, 0), (0, 0), (0, 0), (0, 2), (1, 0)], "label int, prediction int"
    )
    assert collect_sorted_rows(confusion_matrix(predictions)) == [
        (0, 0, 3, 0.75),
        (0, 2, 1, 0.25),
        (1, 0, 1, 1.0),
    ]


def test_precision_recall_curve_has_one_point_per_distinct_score(spark, many_slices):
    rows = [(1, 1, 0.9), (1, 1, 0.5), (1, 0, 0.5), (1, 0, 0.1), (2, 0, 0.7)]
    curve = precision_recall_curve(
        create_local_df(spark, rows, "run int, label int, score double"), ["run"]
    )
    assert collect_sorted_rows(curve) == [
        (1, 0.1, 1 / 2, 1.0, 2 / 3),
        (1, 0.5, 2 / 3, 1.0, 4 / 5),
        (1, 0.9, 1.0, 1 / 2, 2 / 3),
    ]


def test_best_learning_rate_uses_earliest_min_loss_epoch_of_latest_logs(spark):
    early = datetime(2024, 3, 1)
    late = datetime(2024, 3, 2)
    sweep = [
        (0, early, 0.1, 0.2),
        (0, late, 0.1, 0.9),
        (1, early, 0.2, 0.5),
        (2, early, 0.4, 0.5),
    ]
    sweep.append((3, late, 0.8, math.nan))
    rows = [(1, *row) for row in sweep] + [
        (2, 0, early, 0.1, 0.3),
        (2, 1, early, 0.1, 0.1),
    ]
    logs = create_local_df(
        spark,
        rows,
        "trial_id int, epoch int, logged_at timestamp, learning_rate double, loss double",
    )
    assert collect_sorted_rows(best_learning_rates(logs)) == [(1, 3, 1, 0.2, 0.5)]


def test_news_encoding_is_fitted_on_training_split_only(spark, tmp_path):
    articles = [
        (1, "train", "The cat, the dog", "real"),
        (2, "train", "dog bird", "fake"),
        (3, "train", None, "fake"),
        (4, "train", "fish fish fish cat", "Real"),
        (5, "test", "bird " * 30, None),
    ]
    create_local_df(spark, articles, NEWS.schema).write.parquet(
        f"{tmp_path}/news.parquet"
    )
    (tmp_path / "stop_words.csv").write_text("word\nthe\n")
    assert [
        row[2:] for row in collect_sorted_rows(news_encoded_dataset(spark, tmp_path))
    ] == [
        ([3, 2] + [0] * 23, 0, 1.5),
        ([2, 4] + [0] * 23, 1, 0.75),
        ([0] * 25, 1, 0.75),
        ([1, 1, 1, 3] + [0] * 21, 1, None),
        ([4] * 25, None, None),
    ]
