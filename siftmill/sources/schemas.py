"""Input schemas and schema validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from siftmill.functions.literals import quoted


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or has a column of the wrong type."""


@dataclass(frozen=True)
class InputSpec:
    """An input's name and schema. ``has_features`` allows any number of additional numeric feature columns."""

    name: str
    columns: str
    has_features: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}

    @property
    def has_text(self) -> bool:
        """Whether any column is a string. Strings may contain newlines, making it unsafe to split a CSV by line."""
        return StringType() in self.types.values()

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and cast it to the declared schema, with any features last. Report all errors at once."""
        schema = self.schema
        dtypes = {field.name: field.dataType for field in df.schema}
        features = (
            [name for name in dtypes if name not in schema.names]
            if self.has_features
            else []
        )
        errors = [
            f"{name} is not numeric"
            for name in features
            if not isinstance(dtypes[name], NumericType)
        ]
        for field in schema:
            if field.name not in dtypes:
                errors.append(f"{field.name} is missing")
            elif not _is_readable_as(dtypes[field.name], field.dataType):
                actual = dtypes[field.name].simpleString()
                declared = field.dataType.simpleString()
                errors.append(f"{field.name} is {actual}, not {declared}")
        if errors:
            raise SchemaError(f"{self.name}: " + "; ".join(errors))
        if df.columns == schema.names + features and all(
            dtypes[field.name] == field.dataType for field in schema
        ):
            return df
        casts = (
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
        return df.selectExpr(*casts, *map(quoted, features))


def _is_readable_as(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, NullType):
        return True
    if isinstance(declared, ArrayType):
        return isinstance(actual, ArrayType) and _is_readable_as(
            actual.elementType, declared.elementType
        )
    if isinstance(declared, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(declared, FractionalType):
        return isinstance(actual, NumericType)
    if isinstance(declared, TimestampType):
        return isinstance(actual, TimestampType | TimestampNTZType)
    return actual == declared


TWEETS = InputSpec("tweets", "id bigint, label int, tweet string")
TWEET_FILES = InputSpec(
    "tweet_files", "file_name string, exported_at timestamp, content string"
)
NEWS = InputSpec(
    "news", "article_id bigint, source_file string, text string, label string"
)
ARTICLES = InputSpec("articles", "record_no bigint, text string, label string")
POLICIES = InputSpec("policies", "id bigint, target int", has_features=True)
NEW_POLICIES = InputSpec("policies", "id bigint", has_features=True)
FOOD_MANIFEST = InputSpec(
    "food_manifest",
    "row_no bigint, source_file string, image_id string, class_name string",
)
FOOD_IMAGES = InputSpec("food_images", "file_name string, content binary")
DOCUMENTS = InputSpec("documents", "doc_id bigint, text string")
DOCUMENT_LABELS = InputSpec("labels", "doc_id bigint, toxic int")
SCORED_CASES = InputSpec(
    "scored_cases",
    "case_id bigint, run_id bigint, label int, score double, class_scores array<double>",
)
EPOCH_LOGS = InputSpec(
    "epoch_logs",
    "trial_id bigint, epoch int, logged_at timestamp, learning_rate double, "
    "loss double, val_loss double, val_auc double",
)
STOP_WORDS = InputSpec("stop_words", "word string")
LEMMAS = InputSpec("lemmas", "form string, word_class string, lemma string")
WORD_VECTORS = InputSpec("word_vectors", "token string, vector array<float>")
IMAGE_FILTERS = InputSpec(
    "image_filters", "filter_no bigint, bias float, weights array<float>"
)
IMAGE_NETWORK = InputSpec("image_network", "feature_layer string, content binary")
