"""A naive Bayes text classifier trained in one pass. The vocabulary is a DataFrame, so it has no size limit."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, log, when

from siftmill.functions.labels import sigmoid
from siftmill.functions.text import TextCleaner
from siftmill.operators.classes import ClassCounts
from siftmill.operators.tokens import mean_vectors
from siftmill.session import run_in_parallel, materialize
from siftmill.sources import files


@dataclass(frozen=True)
class WordOddsClassifier:
    """Classify text by adding the ``log_odds`` of each distinct ``vocabulary`` word in it to the ``prior`` log odds."""

    cleaner: TextCleaner
    vocabulary: DataFrame
    prior: float

    @classmethod
    def fit(
        cls, df: DataFrame, text: str, cleaner: TextCleaner, smoothing: float = 10.0
    ) -> WordOddsClassifier:
        """Fit on rows with a 0/1 ``label``. Each word gets ``smoothing`` pseudocounts, split by class frequency."""
        label = col("label")
        occurrences = df.select(
            label, explode(array_distinct(cleaner.words(text))).alias("word")
        )
        word_counts = occurrences.groupBy("word").agg(
            F.sum(label).alias("positive"), F.sum(1 - label).alias("negative")
        )
        class_counts, word_counts = run_in_parallel(
            df.sparkSession,
            lambda: ClassCounts.of(df),
            lambda: materialize(word_counts),
        )
        n_negative, n_positive = class_counts.require_both()
        smoothing_term = smoothing / (n_negative + n_positive)
        log_odds = log(
            (col("positive") / n_positive + smoothing_term)
            / (col("negative") / n_negative + smoothing_term)
        )
        return cls(
            cleaner,
            word_counts.select("word", log_odds.alias("log_odds")),
            math.log(n_positive / n_negative),
        )

    def transform(
        self, df: DataFrame, key: str, text: str, score: str = "score"
    ) -> DataFrame:
        """Add the probability of label 1 as the column ``score``; null if the text is null."""
        tokenized = df.withColumn("_words", array_distinct(self.cleaner.words(text)))
        word_vectors = self.vocabulary.select(
            col("word").alias("token"), array("log_odds").alias("vector")
        )
        probability = sigmoid(self.prior + col("n_known") * col("vector")[0])
        pooled = mean_vectors(tokenized, key, "_words", word_vectors, width=1)
        return pooled.select(
            *df.columns, when(col(text).isNotNull(), probability).alias(score)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary, cleaner settings and prior. ``folder`` must not already contain a classifier."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        files.write_json(
            spark,
            f"{folder}/classifier.json",
            {"cleaner": asdict(self.cleaner), "prior": self.prior},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WordOddsClassifier:
        """Load a saved classifier."""
        metadata = files.read_json(spark, f"{folder}/classifier.json")
        vocabulary = spark.read.schema("word string, log_odds double").parquet(
            f"{folder}/vocabulary"
        )
        return cls(TextCleaner(**metadata["cleaner"]), vocabulary, metadata["prior"])
