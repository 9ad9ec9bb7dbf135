"""Load, clean, encode and classify articles from the training, validation and test splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, when

from siftmill.functions.labels import (
    binarize_label,
    category_flags,
    class_name,
    threshold_class,
)
from siftmill.functions.text import split_words
from siftmill.models.categorizer import HASH_BITS, Categorizer
from siftmill.operators.classes import ClassCounts
from siftmill.operators.dedupe import keep_first
from siftmill.operators.metrics import roc_curve, score_metrics
from siftmill.operators.profile import null_profile, value_distribution
from siftmill.operators.tokens import mean_vectors
from siftmill.operators.vocabulary import Vocabulary
from siftmill.operators.words import frequent_words
from siftmill.session import run_in_parallel, repartition_small_scan
from siftmill.sources.csv_files import write_csv
from siftmill.sources.exports import (
    merge_part_files,
    write_label_files,
    write_single_csv,
)
from siftmill.sources.inputs import (
    NEWS_FILES,
    DataLocation,
    read_cleaner,
    read_file_set,
    read_input,
)
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import ARTICLES, NEWS, WORD_VECTORS
from siftmill.sources.split_csv import read_split_csv
from siftmill.streaming.arrivals import open_stream
from siftmill.streaming.runner import append_to_table

CLASSES = ("real", "fake")


def _read_articles(spark: SparkSession, data: DataLocation) -> DataFrame:
    return repartition_small_scan(read_input(spark, data, NEWS), "article_id")


def _is_in_split(part: str) -> Column:
    return col("source_file") == part


def _is_training() -> Column:
    return (
        _is_in_split("train") & col("label").isNotNull() & col("label").isin(*CLASSES)
    )


def _label_code() -> Column:
    return when(~_is_in_split("test"), binarize_label(col("label"), CLASSES[0]))


def _fit_categorizer(
    articles: DataFrame,
    data: DataLocation,
    drop_repeats: bool = False,
    hash_bits: int = HASH_BITS,
) -> Categorizer:
    train_df = articles.filter(_is_training()).withColumn("label", _label_code())
    if drop_repeats:
        train_df = train_df.select("label", "text").distinct()
    return Categorizer.fit(
        train_df,
        "text",
        read_cleaner(articles.sparkSession, data),
        CLASSES,
        hash_bits=hash_bits,
    )


def _prediction_columns() -> list[Column]:
    score = col("score")
    return [
        score.alias("fake_score"),
        class_name(threshold_class(score), CLASSES).alias("prediction"),
    ]


def news_csv_load(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Export the articles as ``train.csv``, ``val.csv`` and ``test.csv``, then read them back.

    Line breaks, quotes and whitespace are preserved, but empty strings are read back as null. The test file has no
    label column. The output directory can be used as the ``news`` input of any other job.
    """
    out = JobOutput(spark, "news_csv_load", output)
    articles = read_input(spark, data, NEWS)

    def export_split(part: str) -> None:
        columns = (
            ["article_id", "text"]
            if part == "test"
            else ["article_id", "text", "label"]
        )
        write_csv(
            out, f"{part}.csv", articles.filter(_is_in_split(part)).select(*columns)
        )

    run_in_parallel(spark, *(partial(export_split, part) for part in NEWS_FILES))
    return read_file_set(spark, out.folder, NEWS, NEWS_FILES)


def news_single_file_read(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    portion_bytes: int | None = None,
) -> DataFrame:
    """Export all articles in id order, but without ids, as the one file ``articles.csv``, and read that in parallel.

    Every character survives; only an empty string comes back as null.
    """
    out = JobOutput(spark, "news_single_file_read", output)
    path = write_single_csv(
        out, "articles", read_input(spark, data, NEWS).drop("source_file"), "article_id"
    )
    return read_article_file(spark, data, path=path, portion_bytes=portion_bytes)


def read_article_file(
    spark: SparkSession,
    data: DataLocation,
    *,
    path: str,
    portion_bytes: int | None = None,
) -> DataFrame:
    """Read ``text`` and ``label`` from a CSV file of any size, and number its records in file order.

    Each task reads about ``portion_bytes`` bytes, even when records span multiple lines.
    """
    return ARTICLES.conform(read_split_csv(spark, path, ARTICLES.types, portion_bytes))


def news_dedupe(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate each file's articles on exact text and label, keeping the first and adding ``n_copies``."""
    return keep_first(read_input(spark, data, NEWS), "article_id")


def news_label_distribution(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each raw label value per file, to reveal class imbalance and misspelled labels."""
    return value_distribution(read_input(spark, data, NEWS), "source_file", "label")


def news_label_encoding(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Encode training and validation labels as one-hot flags and as a binary code that is 0 only for ``real``."""
    flags = category_flags(col("label"), {name: name for name in CLASSES})
    labelled_df = read_input(spark, data, NEWS).filter(
        _is_in_split("train") | _is_in_split("val")
    )
    return labelled_df.select(
        "article_id",
        *(flags[name].alias(f"is_{name}") for name in CLASSES),
        _label_code().alias("label_code"),
    )


def news_clean_letters_only(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Normalize full article text to words of the letters a-z, removing short words and stop words."""
    cleaner = read_cleaner(spark, data, letters_only=True)
    return _read_articles(spark, data).select(
        "article_id", cleaner.text("text").alias("clean_text")
    )


def approx_frequent_words(
    spark: SparkSession, data: DataLocation, *, one_in: int = 1000
) -> DataFrame:
    """Find raw words with a relative frequency of at least ``1 / one_in``, without counting rare words."""
    return frequent_words(_read_articles(spark, data), split_words("text"), one_in)


def news_document_vectors(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Mean-pool pretrained embeddings over each article's cleaned words. Out-of-vocabulary words count as zeros."""
    cleaned_words = read_cleaner(spark, data).words(coalesce("text", lit("")))
    tokenized = _read_articles(spark, data).select(
        "article_id", cleaned_words.alias("words")
    )
    pooled = mean_vectors(
        tokenized,
        "article_id",
        "words",
        read_input(spark, data, WORD_VECTORS),
        count_unknown=True,
    )
    return pooled.select(
        "article_id", size("words").alias("n_words"), "n_known", "vector"
    )


def news_encoded_dataset(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Encode all articles as padded token ids with label codes and class weights, for a sequence model.

    The vocabulary and weights are fitted only on training articles with valid labels, to avoid data leakage from the
    other splits. Writes ``articles``, partitioned by source file, and ``vocabulary``.
    """
    out = JobOutput(spark, "news_encoded_dataset", output)
    cleaner = read_cleaner(spark, data, min_length=1)
    articles = _read_articles(spark, data).withColumn("label_code", _label_code())
    train_df = articles.filter(_is_training())
    vocabulary, class_counts = run_in_parallel(
        spark,
        lambda: Vocabulary.fit(train_df, "article_id", "text", cleaner.terms),
        lambda: ClassCounts.of(train_df, "label_code"),
    )
    weight = when(_is_training(), class_counts.weight_of(col("label_code")))
    ids = vocabulary.encode(spark, cleaner.terms(coalesce("text", lit(""))))
    encoded = articles.select(
        "article_id",
        "source_file",
        ids.alias("ids"),
        "label_code",
        weight.alias("weight"),
    )
    out.table("vocabulary", vocabulary.table(spark))
    return out.table("articles", encoded, partition_by=["source_file"])


def news_submission(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    drop_repeats: bool = False,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Train a fake-news categorizer, evaluate it on the validation split and predict labels for the test split.

    ``submission.csv`` has one label per test article in file order; the ``submission`` directory holds the same
    lines as part files. Validation produces ``metrics`` and ``roc_curve``. The job also writes ``predictions``,
    ``null_profile``, ``label_shares``, ``training.json`` and the ``unusable`` training rows. ``model.json``
    points to the saved categorizer's directory, which ``stream_news_scoring`` can load. With ``drop_repeats``,
    training articles are deduplicated on text and label.
    """
    out = JobOutput(spark, "news_submission", output)
    articles = _read_articles(spark, data)
    categorizer, _ = run_in_parallel(
        spark,
        lambda: _fit_categorizer(articles, data, drop_repeats, hash_bits),
        lambda: out.tables(
            null_profile=null_profile(articles),
            label_shares=value_distribution(articles, "source_file", "label"),
            unusable=articles.filter(_is_in_split("train") & ~_is_training()),
        ),
    )
    out.document("training", {"losses": categorizer.losses})
    scored = categorizer.transform(
        articles.filter(_is_in_split("val") | _is_in_split("test")), "text"
    )
    classified = scored.select(
        "article_id",
        "source_file",
        _label_code().alias("label_code"),
        *_prediction_columns(),
    )
    predictions = out.table("predictions", classified)

    val_df = predictions.filter(_is_in_split("val")).selectExpr(
        "label_code AS label", "fake_score AS score"
    )
    submission_df = predictions.filter(_is_in_split("test")).selectExpr(
        "article_id", "prediction AS label"
    )
    run_in_parallel(
        spark,
        lambda: out.table("metrics", score_metrics(val_df)),
        lambda: out.table("roc_curve", roc_curve(val_df)),
        lambda: write_label_files(out, "submission", submission_df, "article_id"),
        lambda: out.model("model", categorizer),
    )
    merge_part_files(out, "submission", "submission.csv")
    return predictions


def stream_news_scoring(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a real/fake prediction for each incoming article to the ``predictions`` table.

    ``model`` is the directory of a saved categorizer. If omitted, the first run trains and saves one, and runs
    that resume with the same ``output`` reuse it. Set the trigger interval ``every`` to keep running.
    """
    out = JobOutput(spark, "stream_news_scoring", output)
    model = (
        model
        or out.saved_model("model")
        or out.model("model", _fit_categorizer(_read_articles(spark, data), data))
    )
    scored = Categorizer.load(spark, model).transform(
        open_stream(spark, data, NEWS, out), "text"
    )
    return append_to_table(
        scored.select("article_id", "source_file", *_prediction_columns()),
        out,
        "predictions",
        every,
    )
