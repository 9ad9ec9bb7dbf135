"""Score documents for toxicity using their restored (deobfuscated) text.

Scoring uses a noisy-OR model: each word or stem has an independent probability of making a document toxic. A single
insult is therefore enough, regardless of how much benign text surrounds it.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from siftmill.arrays import HashIndex, list_lengths
from siftmill.llm.deobfuscation import (
    Deobfuscator,
    character_ngrams,
    collect_ngrams,
    restore_by_join,
)
from siftmill.llm.ragged import run_bounds
from siftmill.llm.rows import (
    broadcast_if_small,
    column,
    expand_row_struct,
    text_or_empty,
    to_row_struct,
)
from siftmill.memory import release_memory
from siftmill.operators.joins import fits_broadcast, lookup_join
from siftmill.session import materialize, small_batches

STEM_LENGTH = 5
_EM_STEPS = 200
_BATCH_BYTES = 2**21


def _derive_from_restored_text(
    ngrams: Broadcast | None,
    text: str,
    compute: Callable[[pa.Array], pa.Array],
    dtype: str,
) -> Column:
    """Apply ``compute`` to the restored texts in chunks of a few megabytes, returning a column of type ``dtype``.

    If ``ngrams`` is None, the texts are assumed to be restored already.
    """

    @arrow_udf(dtype)
    def from_restored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = Deobfuscator(ngrams.value).restore if ngrams else lambda texts: texts
        for texts in batches:
            chunk_bounds = run_bounds(
                np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
            )
            yield pa.concat_arrays(
                [
                    compute(restore(texts[start:end]))
                    for start, end in pairwise(chunk_bounds)
                ]
            )
        # The decoder and its caches form a reference cycle, so only garbage collection can free them.
        restore = texts = None
        gc.collect()
        release_memory()

    # Mark the UDF nondeterministic so that a filter on its result does not decode every text a second time.
    return from_restored.asNondeterministic()(text_or_empty(text))


def _replace_text_with_derived(
    ngrams: Broadcast | DataFrame,
    df: DataFrame,
    name: str,
    compute: Callable[[pa.Array], pa.Array],
    dtype: str,
) -> DataFrame:
    """Replace ``text`` with column ``name`` from ``_derive_from_restored_text``, using a broadcast or joined model."""
    if isinstance(ngrams, DataFrame):
        df, ngrams = restore_by_join(df, ngrams), None
    return df.withColumn(
        name, _derive_from_restored_text(ngrams, "text", compute, dtype)
    ).drop("text")


def _extract_terms(restored: pa.Array, known: HashIndex | None = None) -> pa.ListArray:
    """Return the distinct words and stems of each text, or their indices in the ``known`` vocabulary if given."""
    word_lists = pc.split_pattern(restored, " ")
    words = word_lists.flatten().dictionary_encode()
    stems = pc.utf8_replace_slice(words.dictionary, STEM_LENGTH, 2**31, "-")
    has_stem = pc.greater(pc.utf8_length(words.dictionary), STEM_LENGTH)
    terms = pa.concat_arrays(
        [words.dictionary, pc.if_else(has_stem, stems, words.dictionary)]
    ).dictionary_encode()
    vocab_ids = (
        known.find(terms.dictionary) if known else np.arange(len(terms.dictionary))
    )
    vocab_ids[pc.binary_length(terms.dictionary).to_numpy() == 0] = -1
    word_term_ids = (
        vocab_ids[terms.indices.to_numpy()]
        .reshape(2, -1)
        .take(words.indices.to_numpy(), axis=1)
    )
    pairs = np.sort(
        (pc.list_parent_indices(word_lists).to_numpy() << 32 | word_term_ids)[
            word_term_ids >= 0
        ]
    )
    pairs = pairs[run_bounds(pairs)[:-1]]
    offsets = np.searchsorted(pairs, np.arange(len(restored) + 1) << 32)
    term_ids = pairs.astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), term_ids if known else terms.dictionary.take(term_ids)
    )


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``text`` and label, with the text's hash as ``example``.

    The canonical row for each set of duplicates is selected by hash and id. Full texts are compared only when that
    row is itself duplicated.
    """
    hashed = texts.withColumn("example", xxhash64("text"))
    counts = (
        hashed.select("id", "example")
        .join(labels.distinct(), "id")
        .groupBy("id", "example", "toxic")
        .count()
    )
    canonical = counts.groupBy("example", "toxic").agg(
        F.min(struct("count", "id")).alias("first")
    )
    canonical = materialize(canonical.select("example", "toxic", "first.*"))
    unique, duplicated = (
        hashed.join(
            broadcast_if_small(canonical.filter(condition)), ["id", "example"]
        ).select("example", "text", "toxic")
        for condition in ("count = 1", "count > 1")
    )
    return (
        unique
        if canonical.filter("count > 1").isEmpty()
        else unique.union(duplicated.distinct())
    )


def _fit_hazards(
    examples_by_term: pa.Array, clean_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit each term's hazard, ``-log(1 - p)``, by EM from the toxic examples containing it and its count in clean ones.

    Terms compete to explain each example, so those that only co-occur with an insult end up with a hazard near zero.
    """
    examples, example_indices = np.unique(
        examples_by_term.flatten().to_numpy(), return_inverse=True
    )
    term_ids = np.repeat(
        np.arange(len(examples_by_term)), list_lengths(examples_by_term)
    )
    exposure = (
        np.bincount(term_ids, minlength=len(clean_counts)) + clean_counts + penalty
    )
    hazards = np.full(len(clean_counts), 1e-3)
    for _ in range(_EM_STEPS):
        probabilities = -np.expm1(
            -np.bincount(example_indices, hazards[term_ids], len(examples))
        )
        hazards *= (
            np.bincount(term_ids, 1 / probabilities[example_indices], len(hazards))
            / exposure
        )
    return hazards


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier consisting of a character language model, per-term hazards and a baseline hazard.

    The language model is broadcast if it fits within the broadcast limit. Otherwise it is joined as a DataFrame.
    """

    ngrams: Broadcast | DataFrame
    hazards: Mapping[str, float]
    base_hazard: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        key: str = "doc_id",
        text: str = "text",
        max_toxic_examples: int = 50_000,
        penalty: float = 0.25,
    ) -> ToxicityModel:
        """Fit the language model on all of ``docs``, and the term hazards on those labelled 0 or 1 in ``labels``.

        Terms are counted across all labelled texts. A term is a candidate if it occurs in at least two toxic texts
        and in no more clean texts than toxic ones. Hazards are fitted on a sample of about ``max_toxic_examples``
        toxic texts, each with all its candidate terms. Duplicate texts count once, and null ids and labels are
        ignored. If there are no toxic examples, every score is 0.
        """
        ngrams = materialize(character_ngrams(docs, text))
        if fits_broadcast(ngrams):
            ngrams = docs.sparkSession.sparkContext.broadcast(collect_ngrams(ngrams))
        binary_labels = (
            labels.select(column(key), column(label).cast("int") == 1)
            .toDF("id", "toxic")
            .dropna()
        )
        texts = docs.select(column(key), text_or_empty(text)).toDF("id", "text")
        examples = _deduplicate_examples(texts, binary_labels)

        # Add the empty term to every text as an intercept: it counts the examples and provides the base hazard.
        example_terms = _replace_text_with_derived(
            ngrams, examples, "terms", _extract_terms, "array<string>"
        )
        counts = (
            example_terms.select(
                "toxic", explode(array_prepend("terms", "")).alias("term")
            )
            .groupBy("term")
            .agg(
                count_if("toxic").alias("n_toxic"),
                count_if(~col("toxic")).alias("n_clean"),
            )
            .filter("term = '' OR n_toxic >= greatest(2, n_clean)")
        )
        with small_batches(docs.sparkSession):
            candidates = materialize(counts)
        n_toxic = candidates.agg(F.max("n_toxic")).first()[0]
        if not n_toxic:
            return cls(ngrams, {}, 0.0)

        fraction = min(max_toxic_examples / n_toxic, 1.0)
        sample = examples.filter("toxic").select("example", "text")
        sample = sample.filter(pmod("example", 2**32) < fraction * 2**32)
        sample_terms = _replace_text_with_derived(
            ngrams, sample, "terms", _extract_terms, "array<string>"
        )
        sample_terms = sample_terms.select(
            "example", explode(array_prepend("terms", "")).alias("term")
        )
        stats = (
            lookup_join(sample_terms, candidates, "term", ["example"], "inner")
            .groupBy("term", "n_clean")
            .agg(sort_array(collect_list("example")).alias("holders"))
            .toArrow()
            .sort_by("term")
        )
        hazards = _fit_hazards(
            stats["holders"].combine_chunks(),
            fraction * stats["n_clean"].to_numpy(),
            penalty,
        ).tolist()
        terms = stats["term"].to_pylist()
        return cls(
            ngrams,
            {term: h for term, h in zip(terms, hazards) if term and h > 1e-4},
            hazards[0],
        )

    def _chances(self) -> Callable[[pa.Array], pa.Array]:
        vocab = HashIndex(pa.array(self.hazards.keys(), pa.string()))
        hazards = np.fromiter(self.hazards.values(), float)
        base_hazard = self.base_hazard

        def predict_proba(restored: pa.Array) -> pa.Array:
            terms = _extract_terms(restored, vocab)
            row_indices = pc.list_parent_indices(terms).to_numpy()
            term_ids = terms.flatten().to_numpy()
            return pa.array(
                1
                - np.exp(
                    -base_hazard
                    - np.bincount(row_indices, hazards[term_ids], len(restored))
                )
            )

        return predict_proba

    def _scored(self, docs: DataFrame, text: str) -> DataFrame:
        rows = docs.select(to_row_struct(docs), text_or_empty(text).alias("text"))
        return _replace_text_with_derived(
            self.ngrams, rows, "score", self._chances(), "double"
        )

    def with_restored(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``restored`` column with the deobfuscated text that the model scores."""
        rows = docs.select(to_row_struct(docs), text_or_empty(text).alias("text"))
        restored_df = _replace_text_with_derived(
            self.ngrams, rows, "restored", lambda restored: restored, "string"
        )
        return expand_row_struct(restored_df, {"restored": col("restored")})

    def with_scores(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column with the toxicity probability. Null and empty texts get the baseline score."""
        return expand_row_struct(self._scored(docs, text), {"score": col("score")})

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Keep rows scoring below ``threshold``, preserving all columns. Duplicate rows are all kept or all dropped."""
        return expand_row_struct(
            self._scored(docs, text).filter(col("score") < threshold)
        )
