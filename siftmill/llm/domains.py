"""A softmax classifier that predicts the probability that a text belongs to each domain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, xxhash64

from siftmill.arrays import to_list_array
from siftmill.llm.rows import bytes_or_empty, column, document_key
from siftmill.memory import run_and_release_memory
from siftmill.session import cached, create_local_df

MAX_DOMAINS = 1000
_FEATURE_BITS = 9


def _extract_trigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte trigrams for each text."""
    features = np.zeros((len(texts), 2**_FEATURE_BITS), np.float32)
    for vector, text in zip(features, texts):
        data = np.frombuffer(text.as_buffer(), np.uint8).astype(np.uint32)
        buckets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
            0x9E3779B1
        ) >> 32 - _FEATURE_BITS
        vector[:] = np.sqrt(
            np.bincount(buckets, minlength=len(vector)) / max(len(buckets), 1)
        )
    return features


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on byte trigrams, with one row of ``weights`` for each of the ``domains``."""

    domains: Sequence[str]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        domain: str,
        key: str = "doc_id",
        text: str = "text",
        rows_per_domain: int = 5000,
        reg_param: float = 1e-4,
    ) -> DomainClassifier:
        """Fit on a stratified sample of about ``rows_per_domain`` texts per domain, reweighted to each domain's size.

        Rows with a null domain are ignored. With a single domain, the classifier always predicts it with
        probability 1. With no domains, the posteriors are empty.
        """
        uniform_hash = pmod(xxhash64(document_key(key, text)), 2**32) / 2**32
        df = labelled.select(
            column(domain).cast("string"), bytes_or_empty(text), uniform_hash
        ).toDF("domain", "text", "draw")
        df = df.dropna(subset="domain")
        domain_sizes = sorted(
            df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
        )
        domains = [name for name, _ in domain_sizes]
        if len(domains) > MAX_DOMAINS:
            raise ValueError(f"there may be at most {MAX_DOMAINS} domains")
        if len(domains) < 2:
            return cls(
                domains,
                np.zeros((len(domains), 2**_FEATURE_BITS)),
                np.zeros(len(domains)),
            )

        strata = [
            (name, label, max(size / rows_per_domain, 1.0))
            for label, (name, size) in enumerate(domain_sizes)
        ]
        strata = create_local_df(
            labelled.sparkSession, strata, "domain string, label int, weight double"
        )
        sample = df.join(broadcast(strata), "domain").filter(
            col("draw") * col("weight") < 1
        )

        @arrow_udf("array<float>")
        def featurize(texts: pa.Array) -> pa.Array:
            return to_list_array(
                run_and_release_memory(_extract_trigram_features, texts)
            )

        label = col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(domains)}}
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=30,
            tol=1e-3,
        )
        with cached(
            sample.select(
                label, "weight", array_to_vector(featurize("text")).alias("features")
            )
        ) as train_df:
            model = estimator.fit(train_df)
        return cls(
            domains, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each of the ``domains`` for every text in a batch."""
        logits = (
            np.einsum("if,df->id", _extract_trigram_features(texts), self.weights)
            + self.intercepts
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def posteriors(self, text: str = "text") -> Column:
        """Return an array column of probabilities in the order of ``domains``. Null texts are treated as empty."""

        @arrow_udf("array<double>")
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return to_list_array(run_and_release_memory(self.predict, texts))

        return predict_probabilities(bytes_or_empty(text))
