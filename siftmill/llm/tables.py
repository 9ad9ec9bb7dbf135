"""Input table definitions for the corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.schemas import InputSpec

TEXTS = InputSpec("documents", "doc_id bigint, text string")
DOCUMENTS = InputSpec(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputSpec("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputSpec("benchmark", "item_id bigint, text string")
PAGES = InputSpec("pages", "page_id bigint, url string")
EMBEDDINGS = InputSpec("embeddings", "vec_id bigint, embedding array<double>")
LABELLED_EMBEDDINGS = InputSpec(
    "embeddings", "vec_id bigint, embedding array<double>, label bigint"
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_input(spark, location, LABELS).filter(~is_held_out())
