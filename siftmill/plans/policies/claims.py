"""Fitted claim models bundled with their preprocessing steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from siftmill.functions.labels import threshold_class
from siftmill.functions.sequences import feature_array
from siftmill.models.logistic import LogisticModel
from siftmill.operators.columns import sentinel_to_null
from siftmill.operators.preparation import Preparation
from siftmill.sources import files
from siftmill.sources.schemas import SchemaError


@dataclass(frozen=True)
class ClaimModels:
    """Claim models, one per stage. The first uses all preprocessed features and later ones use progressively fewer."""

    preparation: Preparation
    stages: Sequence[LogisticModel]

    def transform(self, policies: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score raw policies, returning ``id``, preprocessed ``features``, and per-stage ``scores`` and ``predictions``.

        ``passthrough_cols`` are also included in the output.
        """
        required_cols = list(self.preparation.fills)
        if missing_cols := [
            name for name in required_cols if name not in policies.columns
        ]:
            raise SchemaError(f"policies: the models need {', '.join(missing_cols)}")
        scored_df = self.preparation.transform(
            sentinel_to_null(policies, required_cols)
        ).select(
            "id",
            *passthrough_cols,
            feature_array(list(self.stages[0].coefficients)).alias("features"),
            array(*(stage.score() for stage in self.stages)).alias("scores"),
        )
        return scored_df.withColumn(
            "predictions", F.transform("scores", lambda score: threshold_class(score))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the preprocessing steps and each stage's model, with coefficients keyed by feature name."""
        files.write_json(spark, f"{model_dir}/claims.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClaimModels:
        """Load the models saved in ``model_dir``."""
        payload = files.read_json(spark, f"{model_dir}/claims.json")
        return cls(
            Preparation(**payload["preparation"]),
            [LogisticModel(**stage) for stage in payload["stages"]],
        )
