"""Compute n-gram counts over documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftmill.models.ngram_counts import NgramCounting, read_ngrams
from siftmill.session import repartition_small_scan
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import DOCUMENTS


def language_model_counts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    order: int = 3,
) -> DataFrame:
    """Count n-grams across all documents, save them as a language model, and return the n-gram table."""
    out = JobOutput(spark, "language_model_counts", output)
    ngram_counts = NgramCounting(
        repartition_small_scan(read_input(spark, data, DOCUMENTS), "doc_id"),
        order=order,
    )
    return read_ngrams(spark, out.model("model", ngram_counts))
