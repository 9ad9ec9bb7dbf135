"""Jobs that run each corpus operator on its full input table with production defaults."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
)

from siftmill.llm.backoff import backoff_scores
from siftmill.llm.decontamination import SpacedSeeds, flag_contaminated
from siftmill.llm.domains import DomainClassifier
from siftmill.llm.frames import streamed_sha256, decode_frames
from siftmill.llm.infilling import Infilling
from siftmill.llm.minhash import MinHashDedup
from siftmill.llm.mixing import Mixture
from siftmill.llm.negatives import NegativeMining
from siftmill.llm.neighbours import CollisionSearch, nearest_neighbours
from siftmill.llm.ngram_model import NgramModel
from siftmill.llm.quality import QualityModel
from siftmill.llm.repeats import remove_repeats
from siftmill.llm.simhash import near_duplicate_groups
from siftmill.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELLED_EMBEDDINGS,
    LABELS,
    PAGES,
    TEXTS,
    is_held_out,
    training_labels,
)
from siftmill.llm.token_counts import Tokenizer
from siftmill.llm.token_ledger import TokenLedger, count_document_tokens
from siftmill.llm.toxicity import ToxicityModel
from siftmill.llm.url_rules import (
    validate_rules,
    filter_urls,
    fixed_verdict,
    mine_rules,
    extract_path,
)
from siftmill.operators.joins import salted_join
from siftmill.plans.documents import jobs as document_jobs
from siftmill.session import materialize, repartition_small_scan
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput, saved_model

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
# Verdicts keyed by host and path prefix. These take precedence over mined rules.
FIXED_URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _read_texts(spark: SparkSession, data: DataLocation) -> DataFrame:
    return repartition_small_scan(read_input(spark, data, TEXTS), "doc_id")


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def benchmark_contamination(
    spark: SparkSession, data: DataLocation, *, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for a few word substitutions."""
    docs = read_input(spark, data, TEXTS)
    benchmark = read_input(spark, data, BENCHMARK)
    return flag_contaminated(docs, benchmark, seeds=seeds).drop("text")


def domain_mixture_rates(
    spark: SparkSession,
    data: DataLocation,
    *,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
) -> DataFrame:
    """Compute each document's sampling rate and copy count so the corpus matches the target ``weights``.

    ``domain`` is the label column used to train the domain classifier. ``target_gap`` is the largest deviation from a
    target weight, as a fraction of all tokens; it exceeds 0.0001 only if the targets are infeasible.
    """
    docs = repartition_small_scan(read_input(spark, data, DOCUMENTS), "doc_id").select(
        "doc_id", "text", "lang", "source"
    )
    mixture = Mixture.fit(docs, DomainClassifier.fit(docs, domain), weights)
    return (
        mixture.assign(docs)
        .drop("text")
        .withColumn("target_gap", lit(mixture.target_gap))
    )


def repeated_passage_removal(
    spark: SparkSession, data: DataLocation, *, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that occur in an earlier document; return removal stats and a hash of the remaining text."""
    deduplicated = remove_repeats(read_input(spark, data, TEXTS), min_bytes=min_bytes)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(
    spark: SparkSession,
    data: DataLocation,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data), shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(
    spark: SparkSession, data: DataLocation, *, threshold: float = 0.5
) -> DataFrame:
    """Score documents for toxicity after normalizing obfuscated spellings. Training excludes held-out labels."""
    docs = _read_texts(spark, data)
    scored = ToxicityModel.fit(docs, training_labels(spark, data)).with_scores(docs)
    return _build_predictions(scored, col("score"), threshold)


def language_model_scores(
    spark: SparkSession, data: DataLocation, *, order: int = 3, backoff: float = 0.4
) -> DataFrame:
    """Score each document with a leave-one-out n-gram model built from all other documents."""
    return backoff_scores(read_input(spark, data, TEXTS), order=order, backoff=backoff)


def language_model_counts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    order: int = 3,
) -> DataFrame:
    """Count the n-grams of all documents, save them as a language model, and return the counts table."""
    return document_jobs.language_model_counts(spark, data, output, order=order)


def score_with_saved_language_model(
    spark: SparkSession, data: DataLocation, *, model: str, backoff: float = 0.4
) -> DataFrame:
    """Score each document using the counts in ``model``, the output directory of ``language_model_counts``."""
    if not (model_dir := saved_model(spark, model, "model")):
        raise FileNotFoundError(f"{model} holds no saved language model")
    return NgramModel.load(spark, model_dir).score(
        _read_texts(spark, data), backoff=backoff
    )


def quality_scores(
    spark: SparkSession, data: DataLocation, *, threshold: float = 0.3
) -> DataFrame:
    """Score document quality, using high-quality labels as positives and the whole corpus as the unlabelled set."""
    docs = _read_texts(spark, data)
    positives = training_labels(spark, data).filter("quality = 1")
    return _build_predictions(
        docs, QualityModel.fit(docs, positives).score(), threshold
    )


def token_totals(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    batch: str,
    deleted: str = "",
    vocabularies: Sequence[str] = VOCABULARIES,
    vocabulary_folder: str = "",
) -> DataFrame:
    """Upsert document token counts as one ``batch`` into the ledger in the output directory and return its totals.

    ``deleted`` is the path of a Parquet table of ``doc_id`` values to delete. Rerunning a committed batch is a
    no-op. ``vocabulary_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_dir = vocabulary_folder or f"file://{os.environ['TOKENIZER_DIR']}"
    tokenizers = [Tokenizer.load(spark, f"{vocab_dir}/{name}") for name in vocabularies]
    counts = count_document_tokens(
        repartition_small_scan(read_input(spark, data, DOCUMENTS), "doc_id"), tokenizers
    )
    ledger = TokenLedger(spark, JobOutput(spark, "token_totals", output).path("ledger"))
    ledger.commit(batch, counts, spark.read.parquet(deleted) if deleted else None)
    return ledger.totals()


def url_verdicts(
    spark: SparkSession,
    data: DataLocation,
    *,
    fixed_rules: Mapping[str, str] = FIXED_URL_RULES,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Allow or block each page by URL using the fixed rules, falling back to rules mined from labelled pages.

    A page's label comes from its matching fixed rule. If none matches, the first number in its path is treated as a
    document id, and the page is labelled as blocked if that document is labelled toxic or low quality. A fifth of the
    labelled URLs is held out from mining, and only rules that pass validation on this holdout set are applied.
    """
    pages = read_input(spark, data, PAGES)
    labels = read_input(spark, data, LABELS)
    labels = labels.groupBy("doc_id").agg(
        expr("bool_or(toxic = 1 OR quality = 0) AS is_bad")
    )
    doc_id = regexp_extract(extract_path(col("url")), r"\d+", 0).try_cast("bigint")
    blocked = coalesce(
        fixed_verdict(col("url"), fixed_rules) == "block", "is_bad"
    ).alias("blocked")
    labelled = salted_join(
        pages.withColumn("doc_id", doc_id), labels, "doc_id", ["page_id"]
    ).select("url", blocked)
    labelled = materialize(labelled.dropna())
    is_validation = crc32("url") % 5 == 0
    mined_rules = mine_rules(
        labelled.filter(~is_validation), min_confidence=min_confidence
    )
    rules = validate_rules(
        mined_rules, labelled.filter(is_validation), min_confidence=min_confidence
    )
    return filter_urls(pages, rules, fixed_rules).drop("url")


def embedding_neighbours(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = 5,
    query_step: int = 50,
    search: CollisionSearch = CollisionSearch(),
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_step``."""
    embeddings = read_input(spark, data, EMBEDDINGS)
    return nearest_neighbours(
        embeddings,
        embeddings.filter(col("vec_id") % query_step == 0),
        k,
        settings=search,
    )


def fill_in_middle_digests(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    infilling: Infilling = Infilling(),
) -> DataFrame:
    """Save the texts as compressed ``frames`` and return metadata and digests for each fill-in-the-middle example.

    ``restored_sha256`` hashes the text reconstructed from the example alone, to verify a lossless round trip.
    """
    job_output = JobOutput(spark, "fill_in_middle_digests", output)
    examples = infilling.transform(
        job_output.table("frames", infilling.pack(_read_texts(spark, data)))
    )
    example = col("output")
    digest_inputs = {
        "output_sha256": example,
        "restored_sha256": infilling.restored(example, col("form")),
    }
    return examples.withColumns(
        {name: streamed_sha256(frames) for name, frames in digest_inputs.items()}
    ).drop("output")


def fill_in_middle_texts(
    spark: SparkSession,
    data: DataLocation,
    *,
    frames: str,
    infilling: Infilling = Infilling(),
) -> DataFrame:
    """Generate fill-in-the-middle examples as text from the ``frames`` table written by an earlier job."""
    examples = infilling.transform(spark.read.parquet(frames))
    return examples.withColumn("text", decode_frames(col("output"))).drop("output")


def similar_document_groups(
    spark: SparkSession,
    data: DataLocation,
    *,
    dedup: MinHashDedup = MinHashDedup(shingle_words=4),
) -> DataFrame:
    """Group near-duplicate documents by word shingle similarity and flag the one to keep in each group."""
    return dedup.groups(_read_texts(spark, data))


def hard_negatives(
    spark: SparkSession,
    data: DataLocation,
    *,
    anchors: str,
    mining: NegativeMining = NegativeMining(),
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings for rows matching the SQL predicate ``anchors``."""
    return mining.mine(read_input(spark, data, LABELLED_EMBEDDINGS), expr(anchors))
