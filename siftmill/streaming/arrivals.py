"""Stream an input directly from its source location, using its declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from siftmill.sources import files
from siftmill.sources.csv_files import read_csv, with_file_metadata
from siftmill.sources.inputs import (
    CATALOG_PREFIX,
    NEWS_FILES,
    DataLocation,
    detect_storage_format,
    resolve_input_location,
    read_input,
)
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import NEWS, TWEET_FILES, InputSpec

BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


class ChangedInputError(RuntimeError):
    """Raised when a file has been modified after a stream read it."""


def open_stream(
    spark: SparkSession,
    data: DataLocation,
    source: InputSpec,
    output: JobOutput,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream an input, processing the backlog of existing files in about ``batches`` micro-batches.

    Catalog tables and folders are watched, so later runs pick up new files. A single file is read as one batch, and
    resuming after it has changed raises ``ChangedInputError``. News files must already contain article ids.
    """
    location = resolve_input_location(spark, data, source)
    fmt = detect_storage_format(spark, location)
    n_files = files.count_scanned_files(read_input(spark, data, source))

    def new_reader() -> DataStreamReader:
        files_per_batch = min(max(-(-n_files // batches), 1), MAX_FILES_PER_BATCH)
        # By default Spark would skip a file that is a week older than the newest one.
        return spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )

    def stream_csv(path: str) -> DataFrame:
        return read_csv(
            spark,
            _resolve_watch_path(output, path),
            source.types,
            multi_line=source.has_text,
            reader=new_reader(),
        )

    if fmt == "catalog":
        stream = new_reader().table(location.removeprefix(CATALOG_PREFIX))
    elif fmt == "parquet":
        stream = (
            new_reader()
            .schema(spark.read.parquet(location).schema)
            .parquet(_resolve_watch_path(output, location))
        )
    elif source == TWEET_FILES:
        stream = with_file_metadata(
            new_reader().text(_resolve_watch_path(output, location), wholetext=True)
        )
    elif source == NEWS and not location.endswith(".csv"):
        streams = (
            stream_csv(f"{location}/{name}.csv").withColumn("source_file", lit(name))
            for name in NEWS_FILES
        )
        stream = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )
    else:
        stream = stream_csv(location)
    return source.conform(stream)


def _resolve_watch_path(output: JobOutput, path: str) -> str:
    """Return the path to watch: a folder as is, or a glob for a single file after checking that it is unchanged."""
    spark = output.spark
    if files.is_folder(spark, path):
        return path
    version_path = output.path(f"read-{path.rpartition('/')[2]}.json")
    version = files.get_file_version(spark, path)
    if not files.exists(spark, version_path):
        files.write_json(spark, version_path, version)
    elif files.read_json(spark, version_path) != version:
        raise ChangedInputError(
            f"{path} has changed since it was streamed; deliver new rows as new files in a folder"
        )
    return f"{path[:-1]}[{path[-1]}]"
