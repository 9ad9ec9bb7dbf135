"""Build a training corpus from raw documents: toxicity filtering, deduplication, decontamination and data mixing.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. The data folder contains the tables
``documents``, ``labels`` and ``benchmark``. Each stage writes its output as Parquet, which the next stage reads.

Every stage treats null text as an empty string, passes other nulls and extra columns through, and returns an
empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, lit, when

from siftmill.llm.decontamination import drop_contaminated
from siftmill.llm.domains import DomainClassifier
from siftmill.llm.jobs import LANGUAGE_WEIGHTS
from siftmill.llm.mixing import Mixture
from siftmill.llm.repeats import remove_repeats
from siftmill.llm.rows import expand_row_struct, to_row_struct
from siftmill.llm.simhash import drop_near_duplicates
from siftmill.llm.tables import BENCHMARK, TEXTS, training_labels
from siftmill.llm.toxicity import ToxicityModel
from siftmill.session import build_session, repartition_small_scan
from siftmill.sources.inputs import read_input
from siftmill.sources.outputs import JobOutput


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop documents that score 0.5 or more.

    Duplicate rows are kept or dropped together. Empty texts are kept unless most labelled texts are toxic
    without any features that explain the label.
    """
    model = ToxicityModel.fit(
        repartition_small_scan(read_input(spark, sf_dir, TEXTS), "doc_id"),
        training_labels(spark, sf_dir),
    )
    return model.drop_toxic(repartition_small_scan(docs, "doc_id"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a smaller id.

    Modified documents have ``n_chars`` updated, if present, and are dropped if only whitespace remains.
    All other documents pass through unchanged.
    """
    row_without_text = to_row_struct(docs).withField("text", lit("")).alias("row")
    input_df = docs.select(
        "doc_id", "text", col("text").isNotNull().alias("has_text"), row_without_text
    )
    deduped_df = remove_repeats(input_df, min_bytes=50, whole_characters=True)
    text = when(col("has_text"), col("kept").cast("string"))
    is_modified = array_size("removed_spans") > 0
    n_chars = when(is_modified, length(text)).otherwise(col("row.n_chars"))
    row = col("row").withField("text", text)
    row = row.withField("n_chars", n_chars) if "n_chars" in docs.columns else row
    return expand_row_struct(
        deduped_df.filter(~is_modified | text.rlike(r"\S")).select(row.alias("row"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text overlaps a benchmark item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, BENCHMARK))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents, with or without a ``lang``, to match each language's target token share.

    Columns added by ``Mixture.sample`` overwrite input columns of the same name.
    """
    return Mixture.fit(
        docs, DomainClassifier.fit(docs, "lang"), LANGUAGE_WEIGHTS
    ).sample(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each result to ``output`` under its stage name, and return the last."""
    job_output = JobOutput(spark, "corpus_pipeline", output)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = job_output.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
